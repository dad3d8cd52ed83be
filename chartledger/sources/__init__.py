"""Data sources and sinks: API responses, files, tables, databases and the warehouse."""
