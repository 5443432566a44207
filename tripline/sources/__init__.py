"""Reading and writing: delivered files, Parquet and stored layer tables."""
