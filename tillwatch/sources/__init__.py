"""Readers and writers: input tables, JSON records, model tables and output sinks."""
