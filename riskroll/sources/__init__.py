"""Reading the source tables, lookups and table sinks."""
