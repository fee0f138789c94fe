"""Predictive and statistical models, fitted with Spark ML and distributed aggregations."""
