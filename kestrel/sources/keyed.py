"""A primary-key table on plain Parquet: upserts by key, reads of the latest row.

The table is a folder of batches, ``batch_id=N`` each.  An upsert writes one
batch holding at most one row per key (the last by ``order``); reading keeps,
for every key, the row of the highest batch.  Writing a batch overwrites only
its own partition, so replaying the same batch id after a failure changes
nothing.  ``compact`` folds all batches into one when the folder grows.

Streams that read their table back in every batch use ``write_batch`` and
``read_batches``: there every sixteenth batch holds the whole table, so that a
read touches sixteen batches at most however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"
#: A batch written by ``write_batch`` holds the whole table when its number is a multiple of this.
WHOLE = 16


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values.

    A hash aggregate with ``max_by``, so each task first reduces its own rows
    per key and a hot key never gathers all its rows in one place.
    """
    keys = _keys(key)
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def upsert_by_key(batch: DataFrame, batch_id: int, path: str, key: str | Sequence[str],
                  order: Sequence[str] | None = None) -> None:
    """Write ``batch`` as batch ``batch_id`` of the keyed table at ``path``.

    Within the batch a key keeps its row with the greatest ``order`` values
    (any one row when ``order`` is None).
    """
    if order:
        rows = latest_per_key(batch, key, order)
    else:
        rows = batch.dropDuplicates(_keys(key))
    (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH)
         .parquet(path))


def read_latest(spark: SparkSession, path: str, key: str | Sequence[str],
                order: Sequence[str] | None = None) -> DataFrame:
    """The current table: for each key the row of its highest batch.

    With ``order`` the row with the greatest ``order`` values wins instead,
    whichever batch wrote it (for example the latest message when messages
    can arrive out of order across batches).
    """
    keys = _keys(key)
    table = spark.read.parquet(path)
    cols = [c for c in table.columns if c not in keys and c != BATCH]
    if not cols:
        return table.select(*keys).distinct()
    rank = F.struct(*[F.col(c) for c in order], F.col(BATCH)) if order else F.col(BATCH)
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Make the keyed table readable before its first batch, by a batch -1 without rows."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{BATCH}=-1")


def compact(spark: SparkSession, path: str, key: str | Sequence[str], out_path: str,
            order: Sequence[str] | None = None) -> None:
    """Write the current table at ``path`` as a single batch to the new folder ``out_path``.

    ``order`` is that of ``read_latest``.  The batch keeps the number of the
    last one it holds, so batches that follow go on winning over it.
    """
    last = spark.read.parquet(path).agg(F.max(BATCH)).first()[0]
    upsert_by_key(read_latest(spark, path, key, order), -1 if last is None else last, out_path, key)


def write_batch(rows: DataFrame, batch_id: int, path: str, key: str | Sequence[str]) -> None:
    """Write ``rows``, one per key, as batch ``batch_id`` of a table begun by ``create_table``.

    Batches are numbered from 0 without gaps, as a stream numbers them.  Writing one again replaces
    it alone, and depends only on those before it, so a stream can repeat its last batch after a failure.
    """
    keys = _keys(key)
    if batch_id and batch_id % WHOLE == 0:
        old = read_batches(rows.sparkSession, path, key, before=batch_id)
        rows = rows.unionByName(old.join(rows.select(*keys), keys, "left_anti"))
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, key: str | Sequence[str], before: int | None = None) -> DataFrame:
    """The table that ``write_batch`` keeps, as it is now or as it was before batch ``before``."""
    if before is None:
        before = spark.read.parquet(path).agg(F.max(BATCH)).first()[0]
        before = 0 if before is None else before + 1
    numbers = range((before - 1) // WHOLE * WHOLE, before) if before else [-1]
    table = spark.read.option("basePath", path).parquet(*[f"{path}/{BATCH}={n}" for n in numbers])
    return latest_per_key(table, key, [BATCH]).drop(BATCH)
