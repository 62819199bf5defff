"""Spark ML models that impute missing values in the project plan or summarise it."""
