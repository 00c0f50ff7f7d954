"""Regression and clustering on Spark MLlib, with evaluation metrics and model explanations."""
