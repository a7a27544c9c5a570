"""Boosted-tree forecasting models and their training on Spark."""
