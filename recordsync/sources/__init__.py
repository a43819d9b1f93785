"""Readers: tables by path or catalog name, JDBC, delimited text, documents."""
