"""Data sources and sinks: the lake, raw exports, CSV directories, databases and the catalog service."""
