"""Generic DataFrame operators with no wage- or price-specific logic."""
