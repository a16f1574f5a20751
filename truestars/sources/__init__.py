"""I/O for Parquet tables, JSON Lines dumps and the shared workspace."""
