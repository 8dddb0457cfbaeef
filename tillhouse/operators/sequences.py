"""Lag, lead and row numbering over window partitions that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BLOCK, _CARRY = "_block", "_carry"

Direction = Callable[[str], Column]


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned by `keys`, ordered by `order` and split into blocks.

    Window functions run within the blocks in parallel. A second, much smaller window over one
    summary row per block propagates the result across blocks.

    Keys must not be null, and `order` must be unique within a key. `block` must be non-decreasing
    in `order`, like the day of a timestamp. It may be null for all rows of a key that is known
    to have few rows, which skips the second step for that key.
    """

    keys: Sequence[str]
    order: str
    block: Column

    def previous(self, df: DataFrame, value: str, alias: str) -> DataFrame:
        """Add the nearest non-null `value` before each row."""
        return self._nearest(df, value, alias, F.asc, F.max_by)

    def following(self, df: DataFrame, value: str, alias: str) -> DataFrame:
        """Add the nearest non-null `value` after each row."""
        return self._nearest(df, value, alias, F.desc, F.min_by)

    def numbered(self, df: DataFrame, alias: str) -> DataFrame:
        """Add the 1-based row number within each key."""
        df = df.withColumn(_BLOCK, self.block)
        block_row_number = F.row_number().over(self._inside_block(F.asc))
        offsets = self._carried(df, F.count("*"), F.sum, F.asc)
        row_number = F.col(alias) + F.coalesce(_CARRY, F.lit(0))
        return self._joined(
            df.withColumn(alias, block_row_number), offsets, alias, row_number
        )

    def _nearest(
        self,
        df: DataFrame,
        value: str,
        alias: str,
        direction: Direction,
        boundary_agg: Callable,
    ) -> DataFrame:
        def last_non_null(column: str) -> Column:
            return F.last(column, ignorenulls=True)

        df = df.withColumn(_BLOCK, self.block)
        nearest_in_block = last_non_null(value).over(
            _preceding_rows(self._inside_block(direction))
        )
        boundary_value = boundary_agg(
            value, F.when(F.isnotnull(value), F.col(self.order))
        )
        carry_df = self._carried(df, boundary_value, last_non_null, direction)
        return self._joined(
            df.withColumn(alias, nearest_in_block),
            carry_df,
            alias,
            F.coalesce(alias, _CARRY),
        )

    def _inside_block(self, direction: Direction) -> WindowSpec:
        return Window.partitionBy(*self.keys, _BLOCK).orderBy(direction(self.order))

    def _carried(
        self,
        df: DataFrame,
        summary: Column,
        running_agg: Callable[[str], Column],
        direction: Direction,
    ) -> DataFrame:
        """For each block, aggregate the summaries of all preceding blocks into one carry value."""
        preceding_blocks = _preceding_rows(
            Window.partitionBy(*self.keys).orderBy(direction(_BLOCK))
        )
        summaries = (
            df.groupBy(*self.keys, _BLOCK)
            .agg(summary.alias(_CARRY))
            .filter(F.isnotnull(_BLOCK))
        )
        return summaries.withColumn(_CARRY, running_agg(_CARRY).over(preceding_blocks))

    def _joined(
        self, df: DataFrame, carry_df: DataFrame, alias: str, result: Column
    ) -> DataFrame:
        return (
            df.join(carry_df, [*self.keys, _BLOCK], "left")
            .withColumn(alias, result)
            .drop(_BLOCK, _CARRY)
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
