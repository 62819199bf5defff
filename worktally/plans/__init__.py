"""Batch jobs. Each takes a SparkSession and an export folder, and returns a DataFrame."""
