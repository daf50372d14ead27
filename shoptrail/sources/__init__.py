"""Readers and writers: project tables, raw landed files, clean tables, results."""
