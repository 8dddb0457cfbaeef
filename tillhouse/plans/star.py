"""Read access to the star schema, and the measures that reports share."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.dates import truncate_to_month
from tillhouse.operators.joins import star_join
from tillhouse.plans.cleaning import WEB_LOCALITY
from tillhouse.plans.tables import DIMENSIONS, ORDERS, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Snapshot, Warehouse

Attributes = Mapping[TableSpec, Sequence[ColumnOrName]]
Summary = Callable[["Star"], DataFrame]


def staged_table_name(table: TableSpec) -> str:
    """Return the warehouse name of the cleaned staging table."""
    return f"staged/{table.name}"


def star_table_name(table: TableSpec) -> str:
    """Return the warehouse name of the final table, with types and keys enforced."""
    return f"star/{table.name}"


class Star(ABC):
    """The six typed tables of the star schema, accessed as `star[ORDERS]` and opened lazily."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._opened = cache(self._open)
        self._kept: dict[Summary, DataFrame] = {}

    def __getitem__(self, table: TableSpec) -> DataFrame:
        return self._opened(table)

    def tables(self, *tables: TableSpec) -> list[DataFrame]:
        """Open several tables, listing their files concurrently."""
        return run_concurrently(self._spark, self._opened, tables)

    def dimensions_by_key(self) -> dict[str, DataFrame]:
        return {
            table.key: df for table, df in zip(DIMENSIONS, self.tables(*DIMENSIONS))
        }

    def orders_with(self, attributes: Attributes, how: str = "inner") -> DataFrame:
        """Join the orders to each listed dimension, adding the requested attributes."""
        orders_df = self.tables(ORDERS, *attributes)[0].selectExpr(
            *ORDERS.source.columns
        )
        return star_join(
            orders_df, self._selected(attributes), how, stand_in=self.order_keys()
        )

    def enrich(
        self, df: DataFrame, attributes: Attributes, how: str = "inner"
    ) -> DataFrame:
        """Join any DataFrame with dimension keys, such as newly arrived orders, to those dimensions."""
        return star_join(df, self._selected(attributes), how)

    def order_keys(self) -> DataFrame:
        """Return a DataFrame that approximates the orders' key distribution and is cheap to sample."""
        return self[ORDERS]

    def summary(self, summary_fn: Summary) -> DataFrame:
        """Return a shared summary: the copy materialized by `keep` if there is one, otherwise its lazy plan."""
        return self._kept[summary_fn] if summary_fn in self._kept else summary_fn(self)

    def keep(self, *summary_fns: Summary) -> None:
        """Materialize summaries so that the reports sharing them do not each scan the orders."""
        materialized_dfs = run_concurrently(
            self._spark, lambda fn: materialize(fn(self), "summary"), summary_fns
        )
        self._kept.update(zip(summary_fns, materialized_dfs))

    @abstractmethod
    def _open(self, table: TableSpec) -> DataFrame: ...

    def _selected(self, attributes: Attributes) -> dict[str, DataFrame]:
        return {
            table.key: self[table].select(table.key, *columns)
            for table, columns in attributes.items()
        }


class StoredStar(Star):
    """A star schema read from a warehouse snapshot."""

    def __init__(self, snapshot: Snapshot):
        super().__init__(snapshot.warehouse.spark)
        self._edition = snapshot

    def _open(self, table: TableSpec) -> DataFrame:
        return self._edition.read(star_table_name(table))


class ExtractStar(Star):
    """A star schema built from the raw extracts on the fly, as part of each query that uses it."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__(spark)
        self._raw = cache(lambda table: table.source.read(spark, source_dir))

    def order_keys(self) -> DataFrame:
        # Skip the null-key filter so that only the sampled rows are validated.
        return ORDERS.conform(self._raw(ORDERS))

    def _open(self, table: TableSpec) -> DataFrame:
        return table.build(self._raw(table))


StarSource = Star | str


def open_star(spark: SparkSession, source: StarSource) -> Star:
    """Open the star schema from a warehouse directory, a directory of raw extracts, or an existing `Star`."""
    if isinstance(source, Star):
        return source
    snapshot = Warehouse(spark, source).current()
    return StoredStar(snapshot) if snapshot.tables else ExtractStar(spark, source)


def revenue() -> Column:
    """Return quantity times price as an exact decimal, or null if either is null."""
    return F.expr("product_quantity * product_price")


def total_sales() -> Column:
    """Sum revenue as an exact decimal. Reports cast it to double only as their last step."""
    return F.sum(revenue()).alias("total_sales")


def total_units() -> Column:
    """Sum quantities, keeping the column name so that `revenue` also works on pre-aggregated orders."""
    return F.sum("product_quantity").alias("product_quantity")


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast decimal columns to double for output."""
    return df.withColumns({name: F.col(name).cast("double") for name in columns})


def sales_channel() -> Column:
    """Return 'web' for the web store and 'Offline' for all other stores."""
    return (
        F.when(F.col("locality") == WEB_LOCALITY, "web")
        .otherwise("Offline")
        .alias("locality_group")
    )


def sale_date() -> Column:
    return F.col("complete_timestamp").cast("date").alias("sale_date")


def sale_month() -> Column:
    return truncate_to_month("complete_timestamp").alias("sale_month")


def sale_year() -> Column:
    return F.year("complete_timestamp").alias("sale_year")
