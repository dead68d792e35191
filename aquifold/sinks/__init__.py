"""Output sinks: directories of Parquet tables, catalog tables, relational databases and CSV exports."""
