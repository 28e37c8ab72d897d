"""Yearly panels and data mart tables built from the raw sources."""
