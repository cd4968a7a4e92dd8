"""Data drift monitoring against the models' training data."""
