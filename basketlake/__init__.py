"""PySpark data lake, reorder models and recommenders for grocery order, catalog and clickstream data."""

__version__ = "0.1.0"
