"""Readers for JSON Lines and headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
              corrupt_column: str = "_corrupt_record") -> DataFrame:
    """JSON Lines, one object per line.

    With ``schema`` there is no inference pass; malformed lines keep their
    text in ``corrupt_column`` when that column is part of the schema.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """A CSV file with a header row; types are inferred unless ``schema`` is given.

    Inference costs an extra pass over the data; give a schema for large inputs.
    """
    reader = spark.read.option("header", header)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
