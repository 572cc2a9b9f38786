"""Data sources and sinks: hot tables, the archive store and their files."""
