"""Schemas, readers, cleaning and validation for the raw source tables."""
