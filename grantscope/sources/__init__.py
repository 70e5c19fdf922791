"""Readers and writers: stored tables, typed exports, CSV files, XML documents, snapshots."""
