"""Readers and writers: broker records, balance terms, line-protocol points."""
