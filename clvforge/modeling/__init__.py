"""Lifetime-value regression with Spark ML, and probabilistic purchase/spend models."""
