"""Gold tables for machine learning: reorder features, the interaction matrix and product content vectors."""
