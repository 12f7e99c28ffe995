"""Readers and writers: stored tables, landing archives, market and capacity files."""
