"""Data sources and sinks: input directories, the warehouse, scratch space and databases."""
