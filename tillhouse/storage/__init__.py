"""Storage backends for job output: a Parquet warehouse, scratch space and relational databases."""
