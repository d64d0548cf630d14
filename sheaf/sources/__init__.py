"""Readers and writers: delimited text, nested records, packed binary, catalog tables."""
