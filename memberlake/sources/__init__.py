"""Sources and sinks: Parquet and CSV tables, and relational databases over JDBC."""
