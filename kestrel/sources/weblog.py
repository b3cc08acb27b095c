"""Parsing web-server access-log lines (Common Log Format).

A line is ``host ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD endpoint
PROTOCOL" status size``, optionally followed by more fields that are
ignored.  Parsing is one native regular-expression pass per line: the line
is matched once and its nine groups are rewritten to a tab-separated string
and split (no group can hold a tab, because every group is non-blank text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import whole_number
from kestrel.operators.relational import evaluate_once

# English three-letter month abbreviations, January to December (case-sensitive).
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Groups: host, client_id, user_id, date-time, method, endpoint, protocol,
# status, size.  The zone offset is matched but not kept.
ACCESS_LOG_RE = (
    r"^(\S+) (\S+) (\S+) "
    r"\[([0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"\s[+\-][0-9]{4}\] "
    r"\"(\S+) (\S+)\s*(\S*)\s*\" "
    r"([0-9]{3}) (\S+)"
)

LOG_COLUMNS = ["host", "client_id", "user_id", "ts", "method", "endpoint",
               "protocol", "response_code", "content_size"]


def _wall_clock(dt: Column) -> Column:
    """``dd/Mon/yyyy:HH:mm:ss`` to TIMESTAMP_NTZ; NULL for a date or time that does not exist."""
    day = F.substring(dt, 1, 2).cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(dt, 4, 3)).cast("int")
    year = F.substring(dt, 8, 4).cast("int")
    hour = F.substring(dt, 13, 2).cast("int")
    minute = F.substring(dt, 16, 2).cast("int")
    second = F.substring(dt, 19, 2).cast("int")
    # make_timestamp rolls second 60 over to the next minute; such a time does not exist.
    return F.when(second < 60, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def tag_access_log(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse every line; keep the raw text and an ``is_valid`` flag.

    Returns ``raw`` plus the nine log columns (NULL when the line is
    rejected) and ``is_valid``.  A line is rejected when it does not match
    the grammar, its size is neither ``-`` nor a 64-bit whole number, or its
    date or time does not exist.  Strings are kept exactly as written.
    """
    raw = F.col(column)
    rewritten = F.regexp_replace(raw, "(?s)" + ACCESS_LOG_RE + ".*",
                                 "\t".join(f"${i}" for i in range(1, 10)))
    stage = evaluate_once(lines, raw.alias("raw"), rewritten.alias("_rewritten"))
    # A line that matches has blanks, which the rewritten one has not.
    matched = F.col("_rewritten") != F.col("raw")
    stage = evaluate_once(stage, F.col("raw"), matched.alias("_matched"), F.split("_rewritten", "\t").alias("_g"))
    g = F.col("_g")
    matched = F.col("_matched")
    size_tok = F.get(g, 8)
    size = F.when(size_tok == "-", F.lit(0).cast("bigint")).otherwise(whole_number(size_tok, "bigint"))
    fields = stage.select(
        "raw",
        F.when(matched, F.get(g, 0)).alias("host"),
        F.when(matched, F.get(g, 1)).alias("client_id"),
        F.when(matched, F.get(g, 2)).alias("user_id"),
        F.when(matched, _wall_clock(F.get(g, 3))).alias("ts"),
        F.when(matched, F.get(g, 4)).alias("method"),
        F.when(matched, F.get(g, 5)).alias("endpoint"),
        F.when(matched, F.get(g, 6)).alias("protocol"),
        F.when(matched, F.get(g, 7).cast("int")).alias("response_code"),
        F.when(matched, size).alias("content_size"),
    )
    return fields.withColumn(
        "is_valid",
        F.coalesce(F.col("ts").isNotNull() & F.col("content_size").isNotNull(), F.lit(False)))


def parse_access_log(lines: DataFrame, column: str = "line") -> DataFrame:
    """The typed request table: one row per line that parses."""
    return tag_access_log(lines, column).filter("is_valid").select(*LOG_COLUMNS)


def rejected_log_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """The lines that fail to parse, as ``raw``."""
    return tag_access_log(lines, column).filter(~F.col("is_valid")).select("raw")
