"""Readers and writers: landed filings (Parquet, CSV), search pages, issuer documents, JDBC, sinks."""
