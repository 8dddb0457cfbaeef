"""Command-line entry point for the corpus jobs: `python -m tillhouse.llm JOB SOURCE [options]`."""

from tillhouse.llm import queries

JOBS = [
    queries.archive_pages,
    queries.page_verdicts,
    queries.document_languages,
    queries.without_repeated_lines,
    queries.without_repeated_passages,
    queries.similar_documents,
    queries.near_duplicate_documents,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.token_checksums,
]
