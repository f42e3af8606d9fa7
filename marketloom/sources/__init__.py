"""Readers and writers: table layouts, Parquet merges, symbol lists, exports and SQL views."""
