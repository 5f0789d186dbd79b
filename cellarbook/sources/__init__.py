"""Sources and sinks: Parquet tables, CSV, workbooks and databases."""
