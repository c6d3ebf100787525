"""Data sources and sinks: data directories, stored tables, JSON documents and SQL databases."""
