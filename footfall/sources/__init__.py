"""Event sources and sinks: files, tables and SQL databases."""
