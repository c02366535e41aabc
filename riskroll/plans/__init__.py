"""Named jobs over the source tables, each a function of (spark, root)."""
