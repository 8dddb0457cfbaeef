"""Jobs that run the corpus operators on a source directory containing `documents`, `pages` and `embeddings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    hamming_search,
    language_id,
    line_dedup,
    minhash,
    mixing,
    simhash,
    span_dedup,
    url_filter,
    warc,
)
from tillhouse.storage.scratch import create_scratch_folder

# Built-in URL filter rules, as (verdict, host, path).
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (3, 1, 2)
# One of these folds is held out from training to evaluate the language model.
NUM_FOLDS = 5
# Vectors whose id is divisible by this are used as queries.
QUERY_SPACING = 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, checksums of its token ids and decoded text, and `token_ids`."""
    tokenized = bpe.round_trip(
        documents.select("doc_id", "text"), bpe.load_codec(tokenizer_file)
    )
    count = F.size("token_ids").cast("bigint")
    checksum = F.sha2("decoded", 256)
    return tokenized.select(
        "doc_id",
        count.alias("n_tokens"),
        "ids_sha256",
        checksum.alias("decoded_sha256"),
        "token_ids",
    )


def token_checksums(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums for verifying the encode/decode round trip."""
    return tokenize_documents(
        read_table(spark, source_dir, "documents"), tokenizer_file
    ).drop("token_ids")


def without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    return line_dedup.remove_repeated_chunks(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate sentence spans across the corpus, keeping the first occurrence of each."""
    return span_dedup.remove_repeated_spans(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def similar_documents(
    spark: SparkSession, source_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents at a Jaccard similarity `threshold` and map each to the first document in its cluster."""
    return minhash.near_duplicate_classes(
        read_table(spark, source_dir, "documents"), threshold
    )


def nearest_embeddings(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Find the `k` nearest neighbours of every twentieth vector by Hamming distance between sign bits."""
    vectors = read_table(spark, source_dir, "embeddings")
    num_bits = vectors.agg(F.max(F.array_size("embedding"))).first()[0] or 1
    codes = vectors.select(
        "vec_id", hamming_search.sign_code("embedding", num_bits).alias("code")
    )
    return hamming_search.nearest_codes(
        codes, codes.filter(F.col("vec_id") % QUERY_SPACING == 0), k, num_bits
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, source_dir, "documents"))


def archive_pages(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back the record metadata.

    A corrupt record fails the job. Without `target_dir`, the archives are temporary and last only for the session.
    """
    target_dir = (
        target_dir
        or f"{create_scratch_folder(spark, 'pages', temporary=True)}/archives"
    )
    warc.write_archives(read_table(spark, source_dir, "pages"), target_dir)
    corrupt_record_error = F.raise_error(
        F.format_string("%s at byte %d: %s", "archive", "offset", "error")
    )
    return warc.read_archives(spark, target_dir).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.when(F.isnull("error"), F.col("record_type"))
        .otherwise(corrupt_record_error)
        .alias("record_type"),
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL using `SITE_RULES`. URLs that match no rule are allowed."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(
        pages, url_filter.create_rules_table(spark, SITE_RULES)
    ).drop("url")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", "source"
    )
    mix_plan = mixing.plan_mix(
        documents, mixing.assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not `held_out`.

    A document with a null id belongs to no fold: its `held_out` is null, and it is also excluded from training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = language_id.fit_language_model(documents.filter("NOT held_out"))
    return language_id.identify_languages(documents.drop("lang"), model).drop("text")
