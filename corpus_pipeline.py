"""Prepare a training corpus: language filtering, line and near-duplicate removal, source mixing, tokenization.

Each stage consumes the previous stage's output. All stages except the last preserve their input columns.
Null IDs and sources, duplicate rows and texts of any length are supported, and empty input produces
empty output. See the operators in `tillhouse.llm` for tie-breaking rules.

    python corpus_pipeline.py SOURCE_DIR TARGET_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import language_id, line_dedup, mixing, simhash
from tillhouse.llm.carrying import ColumnPacker
from tillhouse.llm.queries import SOURCE_WEIGHTS, read_table, tokenize_documents
from tillhouse.session import start_session
from tillhouse.storage.scratch import create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents, drop those matching no language, and label the rest.

    Texts that are null or contain no letters are dropped. If no document is labelled, the rest are unchanged.
    """
    packer = ColumnPacker(docs, text="text", lang="lang")
    predictions_df = language_id.identify_languages(
        packer.rows, language_id.fit_language_model(docs)
    )
    predicted_lang = F.nullif("lang_pred", F.lit(language_id.UNDETERMINED))
    return packer.restore(
        predictions_df.filter("NOT rejected").withColumn(
            "lang", F.coalesce(predicted_lang, "lang")
        )
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines and recompute `n_chars`. Drop documents that become blank as a result.

    Null and empty texts have no lines to remove and are retained.
    """
    packer = ColumnPacker(docs, doc_id="doc_id", text="text", n_chars="n_chars")
    deduped_df = line_dedup.remove_repeated_chunks(packer.rows, drop_emptied=True)
    return packer.restore(
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and empty texts form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Copies keep their ID; texts with no words are dropped."""
    return mixing.mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ID, tokens and token checksums. Null and empty texts produce no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage is written to a new subdirectory of `target_dir` named after the stage. If no target is given,
    output goes to the shared scratch directory and is kept only for the lifetime of the session.
    """
    target_dir = target_dir or create_scratch_folder(spark, "corpus", temporary=True)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target_dir}/{name}")
        docs = spark.read.parquet(f"{target_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir")
    parser.add_argument("target_dir")
    arguments = parser.parse_args()
    run(start_session(), arguments.source_dir, arguments.target_dir).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()
