"""Ingestion of file drops, the order database and the catalog service into source tables and bronze snapshots."""
