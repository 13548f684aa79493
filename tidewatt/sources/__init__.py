"""Declared schemas, table and file readers, and sinks."""
