"""Helpers for naming and combining columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def built_once[**Arguments](
    build: Callable[Arguments, Column],
) -> Callable[Arguments, Column]:
    """Cache the Column expression returned by `build`, keyed by the JVM and the call arguments.

    Building each expression node takes several JVM calls, and every job and streaming micro-batch
    needs the same hundreds of nodes. Calls with unhashable arguments bypass the cache.
    """
    cached_build = lru_cache(maxsize=256)(
        lambda jvm, *args, **kwargs: build(*args, **kwargs)
    )

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Column:
        if all(isinstance(arg, Hashable) for arg in (*args, *kwargs.values())):
            return cached_build(SparkContext._jvm, *args, **kwargs)
        return build(*args, **kwargs)

    return wrapper


@built_once
def to_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name from source data that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_struct(column_names: Iterable[str]) -> Column:
    """Combine the given columns into a struct for null-safe, field-by-field comparison."""
    return F.expr(f"struct({', '.join(map(quoted, column_names))})")


def hash_columns(column_names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the given columns.

    xxhash64 skips null arguments, so a null flag per column distinguishes (null, 'a') from ('a', null).
    """
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(quoted, column_names))})"
    )


def collection_literal(value: object, data_type: str) -> Column:
    """Build a literal from a list or dict, sending it to the JVM in a single call regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once per row even if `func` reuses it."""
    return F.get(F.transform(F.array(value), func), 0)
