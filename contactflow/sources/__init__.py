"""Readers and writers: Parquet tables, workbooks, CSV files and JDBC databases."""
