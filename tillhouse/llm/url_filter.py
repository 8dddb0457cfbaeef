"""URL allow/block filtering by host and path. Scales to rule lists of any size and uses only column expressions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import collection_literal
from tillhouse.llm.carrying import ColumnPacker
from tillhouse.llm.prefix_sweep import join_prefixes
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import Materializer, materialize, working_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for `classify_urls` from (verdict, host, path) tuples."""
    records = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    rules_array = collection_literal(
        records, "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(rules_array))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` (host + path) and its `verdict`, or `default` if none matches.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path runs from
    there to `?` or `#`. If the URL is null or has no `://`, both are empty and no rule matches.

    `rules` has the columns verdict, host and path. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path; a null path matches any path. The longest rule takes precedence,
    then the longer host, then block over allow. Rules with no host or an unknown verdict are ignored.

    Every row is returned, including duplicates, and URLs are never truncated. Either input may be
    empty. Other columns pass through unless an output column has the same name.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}")
    packer = ColumnPacker(pages, url=url_column)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = packer.rows.withColumns({"host": _lower_ascii(host), "path": path})
    parsed = parsed.withColumn("address", F.concat("host", "path"))
    with working_tables(pages.sparkSession, "urls") as store:
        addresses = store(parsed.filter("host != ''").select("host", "path").distinct())
        matches = materialize(
            _match_rules(addresses, store(_normalize_rules(rules)), store)
        )
    classified = lookup_join(
        parsed, matches, "address", "left", scatter_by=["url"]
    ).fillna({"verdict": default})
    return packer.restore(classified, "host", "path", "rule", "verdict")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules to one verdict per host and path, dropping invalid rules that can never match a URL."""
    normalized = ColumnPacker(rules, verdict="verdict", host="host", path="path").rows
    normalized = normalized.withColumns(
        {"host": _lower_ascii(F.col("host")), "path": F.coalesce("path", F.lit(""))}
    )
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & F.col("host").rlike(r"\A[^/?#]+\z")
        & ~F.col("path").rlike("[?#]")
    )
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return (
        normalized.filter(is_valid)
        .groupBy("host", "path")
        .agg(verdict.alias("verdict"))
    )


def _match_rules(
    addresses: DataFrame, rules: DataFrame, store: Materializer
) -> DataFrame:
    """Return (address, rule, verdict) for each address that matches at least one rule.

    One prefix join finds the rule hosts that match each address, and a second finds the longest matching path per host.
    """
    by_host = addresses.select(
        F.concat(_reverse_host("host"), "path").alias("key"),
        F.struct("*").alias("point"),
    )
    host_prefixes = rules.select(
        _reverse_host("host").alias("key"), F.col("host").alias("prefix")
    ).distinct()
    host_matches = store(join_prefixes(by_host, host_prefixes))

    # Append the address's host to keep join keys unique within each rule host.
    by_path = host_matches.selectExpr(
        "concat(prefix, '?', point.path, '#', point.host) AS key", "point"
    )
    path_prefixes = rules.selectExpr(
        "concat(host, '?', path) AS key", "struct(host, path, verdict) AS prefix"
    )
    path_matches = join_prefixes(by_path, path_prefixes, longest_only=True).selectExpr(
        "concat(point.host, point.path) AS address",
        "concat(prefix.host, prefix.path) AS rule",
        "prefix.*",
    )
    best_match = F.max(
        F.struct(F.length("rule"), F.length("host"), "rule", "verdict")
    ).alias("best")
    return (
        path_matches.groupBy("address")
        .agg(best_match)
        .select("address", "best.rule", "best.verdict")
    )


def _reverse_host(host_column: str) -> Column:
    """Reverse the host's labels (`www.example.net` to `net.example.www.`) so that parent domains become prefixes."""
    return F.concat(
        F.concat_ws(".", F.reverse(F.split(host_column, r"\."))), F.lit(".")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
