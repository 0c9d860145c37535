"""Table schemas, readers (Parquet, JDBC, retry) and sinks."""
