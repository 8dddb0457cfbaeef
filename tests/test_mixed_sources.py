"""Test a refresh from multiple source types and the resulting changes. All card and product data is synthetic."""

import json

import pytest

from tests.builders import order
from tillhouse.loading.feeds import ExtractFeed
from tillhouse.loading.mixed import refresh_from_sources
from tillhouse.loading.scans import DEAD_LETTERS


def to_delimited_text(rows: list[dict], separator: str) -> str:
    return "\n".join(
        separator.join(fields) for fields in [rows[0], *(row.values() for row in rows)]
    )


def test_refresh_requires_source_for_every_table(spark):
    with pytest.raises(ValueError, match="dim_card_details"):
        refresh_from_sources(spark, users=[ExtractFeed("/extracts")])
