"""Data quality checks between pipeline stages, and profiling of the raw exports."""
