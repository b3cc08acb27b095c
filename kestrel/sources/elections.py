"""Reading election result records held as JSON text, one object per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.relational import evaluate_once

# Field names of one precinct result record, in the order they are written.
ELECTION_FIELDS = [
    "district_type", "last_name", "candidate_ballot_order", "precinct_code", "referendumId",
    "total_votes", "candidate_name", "locality_name", "office_ballot_order", "party",
    "election_name", "election_date", "precinct_name", "null", "locality_code",
    "negative_votes", "office_name", "candidateId", "DESCRIPTION", "districtId",
    "referendum_title", "officeId", "in_precinct", "election_type",
]

ELECTION_SCHEMA = T.StructType([
    T.StructField(f, T.ArrayType(T.StringType()) if f == "null" else T.StringType())
    for f in ELECTION_FIELDS
])


def tag_election_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse every record with the fixed schema; flag the ones that are not JSON objects.

    Returns ``raw``, the record fields and ``is_valid``.  All fields are read
    as text (numbers keep their text) except ``null``, an array of strings.
    A declared schema means no inference pass over the data.
    """
    # As the only element of a list, a record cannot be followed by anything else.
    parsed = F.from_json(F.concat(F.lit("["), F.col(column), F.lit("]")), T.ArrayType(ELECTION_SCHEMA),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    stage = evaluate_once(records, F.col(column).alias("raw"), parsed.alias("_all"))
    text = F.regexp_replace("raw", r"^\s+|\s+$", "")
    valid = (F.size("_all") == 1) & F.get("_all", 0).isNotNull() & text.startswith("{") & text.endswith("}")
    stage = stage.withColumn("_r", F.when(valid, F.get("_all", 0)))
    return stage.select("raw", *[F.col("_r")[f].alias(f) for f in ELECTION_FIELDS],
                        F.coalesce(valid, F.lit(False)).alias("is_valid"))


def read_election_records(records: DataFrame, column: str = "record") -> DataFrame:
    """The typed election records: one row per record that is a JSON object."""
    return tag_election_records(records, column).filter("is_valid").select(*ELECTION_FIELDS)


def rejected_election_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Records that are not JSON objects, as ``raw`` text."""
    return tag_election_records(records, column).filter(~F.col("is_valid")).select("raw")
