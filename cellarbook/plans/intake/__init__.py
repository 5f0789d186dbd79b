"""Ingestion, validation and conversion of exports delivered as workbooks or CSV files."""
