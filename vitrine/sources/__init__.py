"""Sources and sinks: parquet tables, CSV files and the table catalog."""
