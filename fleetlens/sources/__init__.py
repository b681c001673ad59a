"""Readers: declared table schemas, Parquet exports, JDBC tables and forge JSON exports."""
