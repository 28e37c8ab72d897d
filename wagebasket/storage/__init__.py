"""Storage layer: scratch directories, table overwrites and incrementally updated tables."""
