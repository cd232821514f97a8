"""Spark ML models trained on the catalog."""
