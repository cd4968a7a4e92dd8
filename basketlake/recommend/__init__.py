"""Recommenders and their evaluation. Recommendation lists are ``(user_id, rank, product_id)`` rows with a score."""
