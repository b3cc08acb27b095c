"""Reading the input tables of a data set folder and plain text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in the data set folder ``base`` (one Parquet each)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_table_with_row_key(spark: SparkSession, base: str, name: str,
                            key: str = "row_key") -> DataFrame:
    """Read a table and attach a stable per-row key (see ``with_row_key``)."""
    return with_row_key(read_table(spark, base, name), key)


def with_row_key(df: DataFrame, key: str = "row_key", chunk: int = 10_000) -> DataFrame:
    """Attach a key made of the row's content and, among equal rows, a copy number.

    Seeded draws keyed on it give the same rows however the table is stored,
    and equal rows still get keys of their own.  Equal rows are counted and
    written out again ``chunk`` at a time, so no array grows with their number.
    """
    columns = [F.col(c) for c in df.columns]
    nulls = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in columns])
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    parts = counted.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk))).alias("_part"))
    size = F.least(F.lit(chunk), F.col("_n") - F.col("_part") * chunk)
    copies = parts.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_copy"))
    name = F.concat_ws(":", F.hex(F.xxhash64(nulls, *columns)), F.hex(F.xxhash64(F.lit(1), nulls, *columns)),
                       (F.col("_part") * chunk + F.col("_copy")).cast("string"))
    return copies.select(*df.columns, name.alias(key))


def read_table_with_position(spark: SparkSession, base: str, name: str,
                             file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """Read a table with each row's file name and its row index inside that file."""
    df = spark.read.parquet(table_path(base, name))
    return df.select("*", F.col("_metadata.file_path").alias(file_col),
                     F.col("_metadata.row_index").alias(row_col))


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per text line of the file(s) at ``path``, in column ``column``."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_numbered_lines(spark: SparkSession, path: str, column: str = "line",
                        number: str = "line_no") -> DataFrame:
    """Text lines with their zero-based line number across the file(s) at ``path``.

    Each file split is read in order, so a line's place inside its split is
    its position id minus the split's first one; the splits' line counts,
    ordered by (file, split start), give each split its first line number.
    The per-split table has one small row per split; the lines
    are read twice but never sorted or copied.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias(column),
        F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_m"))
    splits = lines.groupBy("_f", "_b").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    before = Window.orderBy("_f", "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_f", "_b", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = lines.join(offsets, ["_f", "_b"])
    return out.select((F.col("_off") + F.col("_m") - F.col("_m0")).alias(number), column)
