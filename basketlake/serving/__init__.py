"""Catalog service responses, computed for batches of requests or precomputed as exports."""
