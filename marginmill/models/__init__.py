"""Statistical models for values that business rules cannot determine. All training runs on Spark."""
