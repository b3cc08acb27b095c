"""Named jobs over ``precinct_results`` (JSON text records) and ``ballot_names``.

``*_SQL`` constants state the results in DuckDB SQL over views of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import elections as E
from kestrel.session import fresh_path
from kestrel.sources.elections import ELECTION_FIELDS, read_election_records
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_election_records(read_table(spark, base, "precinct_results"))


def election_records(spark: SparkSession, base: str) -> DataFrame:
    """Election result records as typed columns."""
    return _records(spark, base)


def candidate_names(spark, base):
    """Distinct candidate names."""
    return E.candidates(_records(spark, base))


def ballot_order(spark, base):
    """Distinct candidate / ballot position pairs."""
    return E.ballot_order(_records(spark, base))


def ballot_labels(spark, base):
    """Candidates with their short display names."""
    return E.ballot_labels(_records(spark, base), read_table(spark, base, "ballot_names"))


def total_votes(spark, base):
    """Total of all whole-number vote counts."""
    return E.total_votes(_records(spark, base))


def votes_by_candidate(spark, base):
    """Votes per candidate, largest first."""
    return E.votes_by_candidate(_records(spark, base))


def physical_precincts(spark, base):
    """Records of physical precincts with numeric code and votes."""
    return E.physical_precincts(_records(spark, base))


def top_precinct(spark, base):
    """The physical precinct with most votes."""
    return E.top_precincts(E.physical_precincts(_records(spark, base)))


def precinct_turnout_share(spark, base):
    """Each candidate's votes and share of the votes in every physical precinct."""
    return E.precinct_shares(_records(spark, base))


def election_results_report(records: DataFrame, path: str, mode: str = "overwrite",
                            fmt: str = "parquet") -> DataFrame:
    """Tally votes per candidate from raw JSON records and save the table at ``path``."""
    result = E.votes_by_candidate(read_election_records(records))
    write_table(result, path, mode, fmt)
    return result


def election_results_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the report into a fresh table in the shared folder and return the saved rows."""
    path = fresh_path(spark, "votes_by_candidate")
    election_results_report(read_table(spark, base, "precinct_results"), path)
    return spark.read.parquet(path)


_FIELDS_SQL = ",\n       ".join(
    f"CAST(json_extract(record, '$.\"null\"') AS VARCHAR[]) AS \"null\"" if f == "null"
    else f"json_extract_string(record, '$.\"{f}\"') AS \"{f}\""
    for f in ELECTION_FIELDS)

ELECTION_RECORDS_SQL = f"""
SELECT {_FIELDS_SQL}
FROM precinct_results
WHERE json_valid(record) AND json_type(record) = 'OBJECT'
"""

_REC = f"WITH r AS ({ELECTION_RECORDS_SQL})"

CANDIDATE_NAMES_SQL = f"{_REC} SELECT DISTINCT candidate_name FROM r"

BALLOT_ORDER_SQL = f"""{_REC}
SELECT DISTINCT candidate_name, candidate_ballot_order FROM r
ORDER BY candidate_ballot_order, candidate_name"""

BALLOT_LABELS_SQL = f"""{_REC}
SELECT DISTINCT p.candidate_name, b.friendly_name
FROM (SELECT DISTINCT candidate_name, candidate_ballot_order FROM r) p
JOIN ballot_names b ON p.candidate_ballot_order = b.candidate_ballot_order"""

_WHOLE = "CASE WHEN regexp_matches(trim({c}), '^-?[0-9]+$') THEN try_cast(trim({c}) AS {t}) END"
_DEC = ("CASE WHEN regexp_matches(trim(total_votes), "
        "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        "THEN try_cast(trim(total_votes) AS DECIMAL(28,9)) END")

TOTAL_VOTES_SQL = f"""{_REC}
SELECT CAST(sum({_WHOLE.format(c='total_votes', t='BIGINT')}) AS BIGINT) AS total FROM r"""

VOTES_BY_CANDIDATE_SQL = f"""{_REC}
SELECT candidate_name, CAST(trunc(sum({_DEC})) AS BIGINT) AS votes
FROM r GROUP BY candidate_name ORDER BY votes DESC NULLS LAST, candidate_name"""

PHYSICAL_PRECINCTS_SQL = f"""{_REC}
SELECT precinct_name, {_WHOLE.format(c='precinct_code', t='INT')} AS precinct_code_int,
       {_WHOLE.format(c='total_votes', t='INT')} AS total_votes_int
FROM r WHERE {_WHOLE.format(c='precinct_code', t='INT')} IS NOT NULL"""

TOP_PRECINCT_SQL = f"""WITH p AS ({PHYSICAL_PRECINCTS_SQL})
SELECT precinct_name, CAST(sum(total_votes_int) AS BIGINT) AS votes
FROM p GROUP BY precinct_name ORDER BY votes DESC NULLS LAST, precinct_name LIMIT 1"""

ELECTION_RESULTS_REPORT_SQL = VOTES_BY_CANDIDATE_SQL

PRECINCT_TURNOUT_SHARE_SQL = f"""{_REC},
p AS (
  SELECT precinct_name, candidate_name, sum({_WHOLE.format(c='total_votes', t='BIGINT')}) AS votes
  FROM r WHERE {_WHOLE.format(c='precinct_code', t='INT')} IS NOT NULL
  GROUP BY precinct_name, candidate_name
)
SELECT precinct_name, candidate_name, CAST(votes AS BIGINT) AS votes,
       CASE WHEN sum(votes) OVER (PARTITION BY precinct_name) <> 0
            THEN CAST(votes AS DOUBLE) / sum(votes) OVER (PARTITION BY precinct_name) END AS share
FROM p"""
