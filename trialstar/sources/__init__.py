"""Readers and writers: landed pages, registry shards, staging store, JDBC."""
