"""Test URL filter verdicts against brute-force rule matching. Hosts and rules are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.builders import table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)
from tillhouse.llm.prefix_sweep import join_prefixes
from tillhouse.llm.queries import SITE_RULES, page_verdicts
from tillhouse.llm.sql import PAGE_VERDICTS
from tillhouse.llm.url_filter import classify_urls, create_rules_table


def test_verdicts_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(page_verdicts(spark, sample_dir), PAGE_VERDICTS, sample_dir)


def test_applies_longest_match_among_nested_rules(spark):
    rng = random.Random(8)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(min_labels, 4))
        )
        return host, "".join(
            ["/", *rng.choices(["/", "a", ".", "\U0010ffff"], k=4)][: rng.randint(0, 5)]
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(150)
    ] + [("block", "a", "/a")]
    expected = []
    for host, path in (generate_host_and_path(1) for _ in range(1500)):
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        expected.append(
            (
                f"x://{host}{path}",
                host,
                path,
                *max(matching_rules, default=(None, "block"))[-2:],
            )
        )
    pages_df = table(spark, "url string", [row[:1] for row in expected])
    assert_same_rows(
        classify_urls(pages_df, create_rules_table(spark, rules), default="block"),
        expected,
    )


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/en/" + "x" * 500_000
    expected = [
        (None, "", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("HTTP://WWW.Éxample.NET/EN/?a#b", "www.Éxample.net", "/EN/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("file:///net/://b.net/", "", "/net/://b.net/", None, "allow"),
        ("a://any.example", "any.example", "", "any.example", "block"),
        *[
            (
                f"http://example.net{long_path}",
                "example.net",
                long_path,
                "example.net/en/",
                "allow",
            )
        ]
        * 2,
    ]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "example.net", ""),
        ("maybe", "example.net", ""),
    ]
    rules_df = create_rules_table(
        spark,
        [
            *SITE_RULES,
            *invalid_rules,
            ("allow", "any.example", ""),
            ("block", "ANY.example", None),
        ],
    )
    pages_df = with_conflicting_columns(
        table(spark, "url string, host int", [(row[0], 0) for row in expected])
    )
    actual = classify_urls(pages_df, rules_df).collect()
    assert_same_rows([(row.url, *row[-4:]) for row in actual], expected)
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_pages_or_rules(spark):
    pages_df = table(spark, "url string", [("a://b.net/",)])
    assert_same_rows(
        classify_urls(pages_df, create_rules_table(spark, [])),
        [("a://b.net/", "b.net", "/", None, "allow")],
    )
    assert (
        classify_urls(
            pages_df.limit(0), create_rules_table(spark, SITE_RULES)
        ).collect()
        == []
    )


def test_prefix_sweep_distributes_skewed_prefix_without_python_udfs_or_joins(spark):
    keys_df = spark.range(20_000).selectExpr(
        "concat(if(id % 2 = 0, 'hot/', 'other/'), id) AS key", "id AS point"
    )
    joined_df = join_prefixes(
        keys_df, spark.range(1).selectExpr("'hot/' AS key", "'rule' AS prefix")
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 10_000 and max(partition_sizes.values()) < 4000
    assert not re.search(
        "Python|Pandas|Arrow|Join|Cartesian|SinglePartition",
        get_physical_plan(joined_df),
    )
