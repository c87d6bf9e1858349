"""Column builders: text labels and cleanup, time parsing and buckets, JSON line checks."""
