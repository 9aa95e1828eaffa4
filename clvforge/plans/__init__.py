"""Composite jobs: each reads the input tables and returns a result DataFrame."""
