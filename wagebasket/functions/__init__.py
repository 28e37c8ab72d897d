"""Column expressions for exact decimal arithmetic, calendar period indexes and text comparison."""
