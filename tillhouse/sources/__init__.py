"""Readers and writers: input tables, CSV files, the lake and the document store."""
