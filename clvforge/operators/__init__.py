"""Relational operators of the cleaning and feature stages."""
