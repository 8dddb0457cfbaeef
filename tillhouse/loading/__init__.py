"""Warehouse load jobs: staging, type casting, full refresh, delivery ingestion and database export.

Every job takes a source and a `target_dir`, the warehouse directory. If no target is given, the job
writes to a new directory in the cluster's scratch space, which is useful for trial runs.
"""
