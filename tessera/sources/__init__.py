"""Readers and writers: declared-schema table scans, raw-line parsers, TSV and keyed tables."""
