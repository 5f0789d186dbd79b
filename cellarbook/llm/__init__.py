"""Prepare text corpora for training language models.

Each module implements one DataFrame operator, and ``jobs`` applies them to stored tables. Nothing
else in the library depends on this package.

Unless its docstring says otherwise, an operator that adds columns preserves every row, including
duplicates, passes all other columns through, overwrites any input column with the same name as an
output column, and returns an empty DataFrame for empty input.
"""
