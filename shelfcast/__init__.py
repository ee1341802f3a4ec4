"""Feature engineering, cross-validated models and ensembles for product listings, on Spark."""

__version__ = "0.1.0"
