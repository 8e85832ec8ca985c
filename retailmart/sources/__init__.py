"""Sources and sinks: Parquet tables, CSV extracts, landing folders and the warehouse."""
