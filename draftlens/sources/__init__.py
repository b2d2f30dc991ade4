"""Declared table schemas, readers, raw-line parsing and writers."""
