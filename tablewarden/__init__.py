"""Data-quality checks on Spark: derive them from declared models, run them, keep their history."""

__version__ = "0.1.0"
