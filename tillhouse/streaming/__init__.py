"""Streaming versions of the loads and summaries, reading Parquet files as they arrive in the source folder.

Late data is never dropped, so there are no watermarks. A stream restarted with the same
`target_dir` resumes from its checkpoint.
"""
