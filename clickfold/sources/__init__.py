"""Reading and writing tables: Parquet, JSON documents, JDBC, parameterized SQL."""
