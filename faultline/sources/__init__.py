"""Readers and writers: message tables, interchange records, report sinks."""
