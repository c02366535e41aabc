"""Column expressions with pandas-like null and infinity rules."""
