"""Ranking users of a dump by reputation and exporting wide-column cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import whole_number


def top_users(users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest distinct reputations, one user each.

    ``users`` is the output of ``parse_xml_rows``.  Rows whose Reputation is
    not a 32-bit whole number are skipped.  Equal reputations collapse into
    one row; the holder reported is the greatest id text among them.  The
    per-reputation aggregate is combined map-side, so very common values
    (many users share a reputation) cost one row per task.
    """
    rep = whole_number(F.col("attrs")["Reputation"], "int")
    ranked = (users.select(rep.alias("reputation"), "id")
                   .filter(F.col("reputation").isNotNull())
                   .groupBy("reputation").agg(F.max("id").alias("id")))
    return ranked.orderBy(F.col("reputation").desc()).limit(k)


def to_cells(df: DataFrame, row_key: str, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Wide-column cells ``(row_key, family, qualifier, value)``: one per column in ``qualifiers``."""
    values = [F.col(q).cast("string") for q in qualifiers]
    pairs = F.explode(F.array(*[F.struct(F.lit(q).alias("qualifier"), v.alias("value"))
                                for q, v in zip(qualifiers, values)]))
    out = df.select(F.col(row_key).cast("string").alias("row_key"), pairs.alias("_c"))
    return out.select("row_key", F.lit(family).alias("family"),
                      F.col("_c.qualifier").alias("qualifier"), F.col("_c.value").alias("value"))


def top_user_cells(top: DataFrame, family: str = "info") -> DataFrame:
    """Cells of a ``top_users`` result: row key and ``rep`` are the reputation text, ``id`` the user id."""
    return to_cells(top.withColumn("rep", F.col("reputation")), "reputation", family, ["rep", "id"])


def top_users_by_views(users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most profile views, one row per id; ties go to the smaller id text.

    Rows whose Views is not a 64-bit whole number are skipped; a user listed
    more than once counts with its largest Views.  The per-id aggregate
    combines map-side, and the ranking is a bounded two-phase top-k.
    """
    views = whole_number(F.col("attrs")["Views"], "bigint")
    per_user = (users.select("id", views.alias("views")).filter(F.col("views").isNotNull())
                     .groupBy("id").agg(F.max("views").alias("views")))
    return per_user.orderBy(F.col("views").desc(), F.col("id").asc()).limit(k)
