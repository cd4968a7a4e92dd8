"""Reorder prediction: data splits, gradient-boosted trees, evaluation, explainability and champion model selection."""
