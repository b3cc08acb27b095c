"""Election tallies over typed election records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.columns import decimal_number, whole_number

# Vote counts may be written with a fraction ("12.5"); summing them as exact
# decimals keeps the truncated total independent of summation order.
VOTE_DECIMAL = "decimal(28,9)"


def candidates(votes: DataFrame) -> DataFrame:
    """Distinct candidate names (exact text; NULL is one value)."""
    return votes.select("candidate_name").distinct()


def ballot_order(votes: DataFrame) -> DataFrame:
    """Distinct (candidate_name, candidate_ballot_order), sorted by the order as text."""
    return (votes.select("candidate_name", "candidate_ballot_order").distinct()
                 .orderBy("candidate_ballot_order", "candidate_name"))


def ballot_labels(votes: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct candidates joined to display names on ballot position; unmatched drop out.

    The distinct pairs are aggregated before the join, so the join sees one
    row per candidate; the optimizer broadcasts whichever side its size
    statistics show to be small.
    """
    pairs = votes.select("candidate_name", "candidate_ballot_order").distinct()
    return (pairs.join(names.select("candidate_ballot_order", "friendly_name"),
                       "candidate_ballot_order", "inner")
                 .select("candidate_name", "friendly_name").distinct())


def total_votes(votes: DataFrame) -> DataFrame:
    """Sum of total_votes read as whole numbers (blanks trimmed, others skipped)."""
    return votes.agg(F.sum(whole_number("total_votes", "bigint", trim=True)).alias("total"))


def votes_by_candidate(votes: DataFrame) -> DataFrame:
    """Per candidate: total_votes read as decimals, summed, truncated toward zero; largest first."""
    amount = decimal_number("total_votes").isNotNull()
    value = F.when(amount, F.trim("total_votes").try_cast(VOTE_DECIMAL))
    return (votes.groupBy("candidate_name").agg(F.sum(value).alias("_v"))
                 .select("candidate_name", F.col("_v").cast("bigint").alias("votes"))
                 .orderBy(F.col("votes").desc_nulls_last(), "candidate_name"))


def physical_precincts(votes: DataFrame) -> DataFrame:
    """Records whose precinct code is a 32-bit whole number, with numeric code and votes."""
    code = whole_number("precinct_code", "int", trim=True)
    return (votes.select("precinct_name", code.alias("precinct_code_int"),
                         whole_number("total_votes", "int", trim=True).alias("total_votes_int"))
                 .filter(F.col("precinct_code_int").isNotNull()))


def top_precincts(precincts: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` precinct names with most votes; ties to the smaller name, NULL totals last."""
    per = precincts.groupBy("precinct_name").agg(
        F.sum(F.col("total_votes_int").cast("bigint")).alias("votes"))
    return per.orderBy(F.col("votes").desc_nulls_last(), F.col("precinct_name").asc()).limit(k)


def precinct_shares(votes: DataFrame) -> DataFrame:
    """Per physical precinct and candidate: whole-number votes and their share of the precinct total.

    Votes are aggregated per (precinct, candidate) first; the precinct total
    is then a window over those few rows per precinct.
    """
    code = whole_number("precinct_code", "int", trim=True)
    per = (votes.filter(code.isNotNull())
                .groupBy("precinct_name", "candidate_name")
                .agg(F.sum(whole_number("total_votes", "bigint", trim=True)).alias("votes")))
    total = F.sum("votes").over(Window.partitionBy("precinct_name"))
    return per.withColumn("share", F.try_divide(F.col("votes").cast("double"), total.cast("double")))
