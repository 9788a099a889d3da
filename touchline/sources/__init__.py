"""Feed readers, and result storage in Parquet or a relational database."""
