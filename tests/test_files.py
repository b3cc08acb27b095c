"""Round trips through the JSON Lines and CSV readers and the table writer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kestrel.operators.relational import cast_lenient, filter_value
from kestrel.sources.elections import ELECTION_SCHEMA, read_election_records
from kestrel.sources.files import read_csv, read_json
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_lines


def test_json_lines_round_trip(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/precinct_results.parquet")
    folder = os.path.join(scratch, "json")
    raw.write.text(folder)
    from_files = read_json(spark, folder, ELECTION_SCHEMA)
    from_column = read_election_records(raw)
    a = sorted(map(tuple, from_files.select("candidate_name", "total_votes", "precinct_code").collect()), key=repr)
    b = sorted(map(tuple, from_column.select("candidate_name", "total_votes", "precinct_code").collect()), key=repr)
    assert a == b
    assert read_lines(spark, folder).count() == raw.count()


def test_csv_round_trip(spark, sf001, scratch):
    cards = spark.read.parquet(f"{sf001}/card_transactions.parquet").filter(F.col("amount").isNotNull())
    folder = os.path.join(scratch, "csv")
    cards.write.option("header", True).csv(folder)
    back = read_csv(spark, folder)
    assert back.count() == cards.count()
    assert dict(back.dtypes)["class"] == "int" and dict(back.dtypes)["amount"] == "double"
    assert back.agg(F.sum("class")).first()[0] == cards.agg(F.sum("class")).first()[0]


def test_write_table_and_lenient_cast(spark, scratch):
    df = spark.createDataFrame([("1",), ("x",), ("12.5",)], "v string")
    path = os.path.join(scratch, "t")
    write_table(cast_lenient(df, "v", "int"), path)
    assert sorted(r.v for r in spark.read.parquet(path).collect() if r.v is not None) == [1]
    assert filter_value(df, "v", "x", negate=True).count() == 2


def test_numbered_lines_across_splits(spark, scratch):
    from kestrel.sources.tables import read_numbered_lines
    path = os.path.join(scratch, "tags.txt")
    with open(path, "w") as fh:
        for i in range(20000):
            fh.write(("#" if i % 7 == 0 else f"{i % 50} {i % 13} {i % 3}") + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        splits = spark.read.text(path).select("_metadata.file_block_start").distinct().count()
        assert splits > 1
        got = {r.line_no: r.line for r in read_numbered_lines(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    with open(path) as fh:
        want = dict(enumerate(fh.read().splitlines()))
    assert got == want
