"""Column-level building blocks. Every function maps Columns to a Column and
runs inside the JVM (no Python UDFs)."""
