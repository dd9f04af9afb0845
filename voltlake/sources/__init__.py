"""Readers and writers: landing files, Parquet tables, JDBC, exports and the warehouse."""
