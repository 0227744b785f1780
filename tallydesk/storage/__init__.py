"""Storage layer: scratch space, atomically committed Parquet tables and the catalog."""
