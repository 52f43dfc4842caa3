"""Data sources and sinks: Parquet, zipped CSV, the warehouse and JDBC databases."""
