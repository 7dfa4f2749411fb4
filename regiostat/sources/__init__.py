"""Readers and writers: declared-schema table scans, lookups, pages and files."""
