"""Readers and writers: explicit schemas, saved pages, message files, sinks."""
