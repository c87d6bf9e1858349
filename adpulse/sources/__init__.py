"""Readers and writers: input tables, delimited text and line archives, result tables."""
