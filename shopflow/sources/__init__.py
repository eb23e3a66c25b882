"""Readers and writers: declared-schema table scans, stream sources and sinks."""
