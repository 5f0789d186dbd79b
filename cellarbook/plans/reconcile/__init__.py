"""Revenue reconciliation: clean, join and aggregate the raw exports."""
