"""Structured Streaming sources and jobs over the message archive."""
