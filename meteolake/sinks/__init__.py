"""Writers: Parquet tables, partition overwrites, CSV exports and JDBC."""
