"""Readers and writers: the stored tables with explicit schemas, CSV and JSON sinks."""
