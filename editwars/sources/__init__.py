"""Readers and writers: raw tables, dump XML pages, dump listings, JDBC,
and stored-table sinks."""
