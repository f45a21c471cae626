"""Declared schemas, table readers and report writers."""
