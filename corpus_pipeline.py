"""Preparing a training corpus from a table of documents, in five stages.

Each stage takes the documents that the one before it kept, with the columns
``doc_id, text, lang, source, n_chars``, and returns a DataFrame.  Between
stages the documents are written to the shared folder and read again, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.language_id import UNKNOWN, language_of, train_network
from kestrel.llm.line_dedup import drop_repeated_lines
from kestrel.llm.near_dedup import near_duplicates
from kestrel.llm.piece_coding import encode_and_check, model_path
from kestrel.llm.source_mix import mix_sources
from kestrel.operators.relational import evaluate_once
from kestrel.session import fresh_path
from kestrel.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language: those without text or letters go.  A missing ``lang`` takes the predicted one."""
    found = evaluate_once(docs, *docs.columns, language_of(F.col("text"), train_network(docs)).alias("found_"))
    found = found.filter(F.col("found_.lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "found_.lang_pred")).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier document already holds.  Null and empty texts stay as they are."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Null and empty texts are like no other and stay; so do documents without an id.  Rows that share an id stay or go together.
    """
    return docs.join(near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them: not at all, once or twice.

    Rows that share an id, or have none, are taken as often as the one of them that is taken most.
    """
    copies = mix_sources(docs).filter("copies > 0").groupBy(F.col("doc_id").alias("id_")).agg(F.max("copies").alias("copies_"))
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("id_"))).withColumn("copy_", F.explode(F.sequence(F.lit(1), F.col("copies_")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' piece ids, and whether they decode to the text; null for a null text."""
    coded = docs.withColumn("coded", encode_and_check(F.col("text"), model_path()))
    return coded.select("doc_id", "lang", "source", "coded.pieces",
                        F.coalesce(F.size("coded.pieces"), F.lit(0)).alias("n_pieces"), "coded.restored")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
