"""Generic relational building blocks: counting, ranking, casting, filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column] | str, name: str = "n") -> DataFrame:
    """Rows per distinct key (partial aggregation on the map side, then one shuffle)."""
    if isinstance(keys, (str, Column)):
        keys = [keys]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k_by_count(df: DataFrame, key: str | Column, k: int, name: str = "n",
                   key_name: str | None = None) -> DataFrame:
    """The ``k`` keys with the most rows; ties go to the smaller key.

    The final ``orderBy().limit()`` plans as a two-phase top-k (each task
    keeps ``k`` rows), so no single task ever sees all keys.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    if key_name:
        key_col = key_col.alias(key_name)
    counted = count_by(df, [key_col], name)
    out_key = counted.columns[0]
    return counted.orderBy(F.col(name).desc(), F.col(out_key).asc()).limit(k)


def smallest_k(df: DataFrame, order: Sequence[str | Column] | str, k: int) -> DataFrame:
    """The first ``k`` rows in ascending ``order`` (a bounded, two-phase top-k)."""
    if isinstance(order, (str, Column)):
        order = [order]
    return df.orderBy(*order).limit(k)


def evaluate_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Select ``cols``, evaluating each expression exactly once per row.

    The optimizer may otherwise substitute an aliased expression into every
    filter and column that uses it (for example an expensive regular
    expression into a validity filter and nine field extractions).  Emitting
    the values through a one-element generator fixes them as data.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def cast_lenient(df: DataFrame, column: str, type_name: str) -> DataFrame:
    """Cast a column; text that does not convert becomes NULL instead of failing the job."""
    return df.withColumn(column, F.col(column).try_cast(type_name))


def filter_value(df: DataFrame, column: str, value, negate: bool = False) -> DataFrame:
    """Rows where ``column`` equals ``value`` (or differs from it, NULLs excluded, with ``negate``)."""
    cond = F.col(column) == value
    return df.filter(~cond if negate else cond)
