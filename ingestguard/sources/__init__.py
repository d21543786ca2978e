"""Readers and writers: landed tables, catalog tables, JDBC, HTTP, topics, wide-column tables."""
