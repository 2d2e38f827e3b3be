"""Readers and writers: stored tables, day extract, CSV landing and loading, the day-partitioned table."""
