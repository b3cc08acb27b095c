"""Named web-log jobs over the ``weblog_lines`` table (one raw log line per row).

Each job reads the raw lines and parses them in the same plan, so filters
and column pruning reach the scan and nothing is materialised in between.
The ``*_SQL`` constants state the same results in DuckDB SQL over a view
named ``weblog_lines``; the tests compare both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import weblog as W
from kestrel.operators.relational import smallest_k
from kestrel.session import fresh_path
from kestrel.sources.tables import read_table
from kestrel.sources.weblog import (ACCESS_LOG_RE, LOG_COLUMNS, MONTHS, parse_access_log,
                                    tag_access_log)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weblog_lines")


def _log(spark: SparkSession, base: str) -> DataFrame:
    return parse_access_log(_lines(spark, base))


@dataclass
class IngestResult:
    """Where an ingest run wrote its tables, and its line counts."""

    path: str
    requests: DataFrame
    rejected: DataFrame
    report: DataFrame


def ingest_access_log(lines: DataFrame, path: str, column: str = "line",
                      report_path: str | None = None) -> IngestResult:
    """Parse raw lines once and write requests and rejected lines in one pass.

    The output at ``path`` is one Parquet table partitioned by ``kind``:
    ``kind=request`` holds the typed requests, ``kind=rejected`` the raw
    text of rejected lines.  A single scan and a single write serve both, and
    the counts come from the written table (and are saved at
    ``report_path`` when given).
    """
    tagged = tag_access_log(lines, column)
    stored = tagged.select(
        F.when(~F.col("is_valid"), F.col("raw")).alias("raw"), *LOG_COLUMNS,
        F.when(F.col("is_valid"), F.lit("request")).otherwise(F.lit("rejected")).alias("kind"))
    stored.write.mode("errorifexists").partitionBy("kind").parquet(path)
    table = lines.sparkSession.read.schema(stored.schema).parquet(path)
    is_request = F.col("kind") == "request"
    requests = table.filter(is_request).select(*LOG_COLUMNS)
    rejected = table.filter(~is_request).select("raw")
    report = table.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(is_request).alias("parsed"),
                       F.count_if(~is_request).alias("failed"))
    if report_path:
        report.write.mode("errorifexists").parquet(report_path)
        report = lines.sparkSession.read.parquet(report_path)
    return IngestResult(path, requests, rejected, report)


def access_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Parse the log into a typed request table stored in the shared folder, with its line counts."""
    work = fresh_path(spark, "access_log")
    return ingest_access_log(_lines(spark, base), f"{work}/log", report_path=f"{work}/report").requests


def rejected_log_lines(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    """The ``limit`` smallest rejected lines by raw text, for inspection."""
    rejected = tag_access_log(_lines(spark, base)).filter(~F.col("is_valid")).select("raw")
    return smallest_k(rejected, "raw", limit)


def log_parse_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts of all lines, parsed lines and rejected lines."""
    tagged = tag_access_log(_lines(spark, base))
    return tagged.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(F.col("is_valid")).alias("parsed"),
                      F.count_if(~F.col("is_valid")).alias("failed"))


def content_size_stats(spark, base):
    """Integer mean, minimum and maximum response size."""
    return W.content_size_stats(_log(spark, base))


def status_counts(spark, base):
    """Requests per response code."""
    return W.status_counts(_log(spark, base))


def frequent_hosts(spark, base):
    """Twenty hosts with more than ten requests."""
    return W.frequent_hosts(_log(spark, base))


def unique_hosts(spark, base):
    """Exact count of distinct hosts."""
    return W.unique_hosts(_log(spark, base))


def daily_unique_hosts(spark, base):
    """Distinct hosts per day of month."""
    return W.daily_unique_hosts(_log(spark, base))


def daily_requests_per_host(spark, base):
    """Mean requests per host per day of month."""
    return W.daily_requests_per_host(_log(spark, base))


def not_found_count(spark, base, code: int = 404):
    """Number of answers with status ``code``."""
    return W.error_count(_log(spark, base), code)


def not_found_endpoints(spark, base):
    """Ten distinct endpoints answered with 404."""
    return W.error_endpoints(_log(spark, base))


def not_found_by_day(spark, base):
    """404 answers per day of month."""
    return W.errors_by_day(_log(spark, base))


def not_found_by_hour(spark, base):
    """404 answers per hour of day."""
    return W.errors_by_hour(_log(spark, base))


def top_endpoints(spark, base):
    """Ten most requested endpoints."""
    return W.top_endpoints(_log(spark, base))


def top_non_ok_endpoints(spark, base):
    """Ten endpoints most often answered with a status other than 200."""
    return W.top_non_ok_endpoints(_log(spark, base))


def top_not_found_endpoints(spark, base):
    """Ten endpoints with most 404 answers, parsed from raw lines in the same job."""
    return W.top_error_endpoints(_log(spark, base))


def top_not_found_hosts(spark, base):
    """Ten hosts with most 404 answers."""
    return W.top_error_hosts(_log(spark, base))


def top_not_found_days(spark, base):
    """Five days of month with most 404 answers."""
    return W.top_error_days(_log(spark, base))


def daily_traffic_summary(spark, base):
    """Requests, hosts, 404s and bytes per calendar date."""
    return W.daily_traffic_summary(_log(spark, base))


def approx_daily_unique_hosts(spark, base):
    """Estimated distinct hosts per calendar date."""
    return W.approx_daily_unique_hosts(_log(spark, base))


def hourly_status_mix(spark, base):
    """Requests per hour of day and status class (2xx to 5xx)."""
    return W.hourly_status_mix(_log(spark, base))


def visitor_sessions(spark, base, pause_minutes: int = 30):
    """Visits: a host's successive requests without a pause of more than ``pause_minutes``."""
    return W.visitor_sessions(_log(spark, base), pause_minutes)


def host_error_rate(spark, base):
    """Share of 4xx/5xx answers per host with at least twenty requests."""
    return W.host_error_rate(_log(spark, base))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over a view ``weblog_lines(line)``.

_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"

TAGGED_LOG_SQL = f"""
WITH m AS (
  SELECT line AS raw,
         regexp_matches(line, '{ACCESS_LOG_RE}') AS matched,
         regexp_extract(line, '{ACCESS_LOG_RE}',
           ['host', 'client_id', 'user_id', 'dt', 'method', 'endpoint', 'protocol', 'code', 'size']) AS g
  FROM weblog_lines
), f AS (
  SELECT raw, matched, g.host AS host, g.client_id AS client_id, g.user_id AS user_id,
         g.method AS method, g.endpoint AS endpoint, g.protocol AS protocol, g.code AS code, g.size AS size,
         try_cast(substr(g.dt, 1, 2) AS INT) AS d,
         list_position({_MONTH_LIST}, substr(g.dt, 4, 3)) AS mo,
         try_cast(substr(g.dt, 8, 4) AS INT) AS y,
         try_cast(substr(g.dt, 13, 2) AS INT) AS hh,
         try_cast(substr(g.dt, 16, 2) AS INT) AS mi,
         try_cast(substr(g.dt, 19, 2) AS INT) AS ss
  FROM m
), t AS (
  SELECT raw, matched, host, client_id, user_id, method, endpoint, protocol,
         CASE WHEN matched THEN try_cast(code AS INT) END AS response_code,
         CASE WHEN NOT matched THEN NULL
              WHEN size = '-' THEN CAST(0 AS BIGINT)
              WHEN regexp_matches(size, '^-?[0-9]+$') THEN try_cast(size AS BIGINT) END AS content_size,
         CASE WHEN matched AND mo IS NOT NULL AND d >= 1 AND d <= day(last_day(make_date(y, mo, 1)))
                   AND hh < 24 AND mi < 60 AND ss < 60
              THEN make_timestamp(y, mo, d, hh, mi, ss) END AS ts
  FROM f
)
SELECT raw, host, client_id, user_id, ts, method, endpoint, protocol, response_code, content_size,
       coalesce(ts IS NOT NULL AND content_size IS NOT NULL, false) AS is_valid
FROM t
"""

ACCESS_LOG_SQL = f"""
SELECT host, client_id, user_id, ts, method, endpoint, protocol, response_code, content_size
FROM ({TAGGED_LOG_SQL}) WHERE is_valid
"""


def _over_log(body: str) -> str:
    return f"WITH log AS ({ACCESS_LOG_SQL})\n{body}"


REJECTED_LOG_LINES_SQL = f"""
SELECT raw FROM ({TAGGED_LOG_SQL}) WHERE NOT is_valid ORDER BY raw LIMIT 20
"""

LOG_PARSE_REPORT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(is_valid) AS BIGINT) AS parsed,
       CAST(count_if(NOT is_valid) AS BIGINT) AS failed
FROM ({TAGGED_LOG_SQL})
"""

CONTENT_SIZE_STATS_SQL = _over_log("""
SELECT CAST(floor(sum(content_size) / count(*)) AS BIGINT) AS avg,
       min(content_size) AS min, max(content_size) AS max FROM log
""")

STATUS_COUNTS_SQL = _over_log(
    "SELECT response_code, CAST(count(*) AS BIGINT) AS n FROM log GROUP BY response_code")

FREQUENT_HOSTS_SQL = _over_log("""
SELECT host FROM log GROUP BY host HAVING count(*) > 10 ORDER BY host LIMIT 20
""")

UNIQUE_HOSTS_SQL = _over_log("SELECT CAST(count(DISTINCT host) AS BIGINT) AS n FROM log")

DAILY_UNIQUE_HOSTS_SQL = _over_log("""
SELECT CAST(day(ts) AS INT) AS day, CAST(count(DISTINCT host) AS BIGINT) AS n
FROM log GROUP BY 1 ORDER BY 1 LIMIT 30
""")

DAILY_REQUESTS_PER_HOST_SQL = _over_log("""
SELECT CAST(day(ts) AS INT) AS day, CAST(count(*) // count(DISTINCT host) AS BIGINT) AS avg
FROM log GROUP BY 1 ORDER BY 1 LIMIT 30
""")

NOT_FOUND_COUNT_SQL = _over_log(
    "SELECT CAST(count_if(response_code = 404) AS BIGINT) AS n FROM log")

NOT_FOUND_ENDPOINTS_SQL = _over_log("""
SELECT DISTINCT endpoint FROM log WHERE response_code = 404 ORDER BY endpoint LIMIT 10
""")

NOT_FOUND_BY_DAY_SQL = _over_log("""
SELECT CAST(day(ts) AS INT) AS day, CAST(count(*) AS BIGINT) AS n
FROM log WHERE response_code = 404 GROUP BY 1 ORDER BY 1 LIMIT 30
""")

NOT_FOUND_BY_HOUR_SQL = _over_log("""
SELECT CAST(hour(ts) AS INT) AS hour, CAST(count(*) AS BIGINT) AS n
FROM log WHERE response_code = 404 GROUP BY 1 ORDER BY 1
""")


def _top_sql(key: str, where: str, k: int, key_expr: str | None = None, key_type: str = "") -> str:
    expr = key_expr or key
    cast = f"CAST({expr} AS {key_type})" if key_type else expr
    return _over_log(f"""
SELECT {cast} AS {key}, CAST(count(*) AS BIGINT) AS n FROM log {where}
GROUP BY 1 ORDER BY n DESC, 1 ASC LIMIT {k}
""")


TOP_ENDPOINTS_SQL = _top_sql("endpoint", "", 10)
TOP_NON_OK_ENDPOINTS_SQL = _top_sql("endpoint", "WHERE response_code <> 200", 10)
TOP_NOT_FOUND_ENDPOINTS_SQL = _top_sql("endpoint", "WHERE response_code = 404", 10)
TOP_NOT_FOUND_HOSTS_SQL = _top_sql("host", "WHERE response_code = 404", 10)
TOP_NOT_FOUND_DAYS_SQL = _top_sql("day", "WHERE response_code = 404", 5, "day(ts)", "INT")

DAILY_TRAFFIC_SUMMARY_SQL = _over_log("""
SELECT CAST(ts AS DATE) AS date, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT host) AS BIGINT) AS hosts,
       CAST(count_if(response_code = 404) AS BIGINT) AS not_found,
       CAST(sum(content_size) AS BIGINT) AS bytes
FROM log GROUP BY 1
""")

HOURLY_STATUS_MIX_SQL = _over_log("""
SELECT CAST(hour(ts) AS INT) AS hour,
       CASE WHEN response_code >= 100 AND response_code < 600
            THEN CAST(response_code // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
       CAST(count(*) AS BIGINT) AS n
FROM log GROUP BY 1, 2
""")

HOST_ERROR_RATE_SQL = _over_log("""
SELECT host, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(response_code >= 400 AND response_code < 600) AS BIGINT) AS errors,
       count_if(response_code >= 400 AND response_code < 600) / count(*) AS error_rate
FROM log GROUP BY host HAVING count(*) >= 20
""")

VISITOR_SESSIONS_SQL = _over_log("""
SELECT host, min(ts) AS started, max(ts) AS ended, CAST(count(*) AS BIGINT) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM (SELECT *, sum(CASE WHEN pause > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (PARTITION BY host ORDER BY ts) AS visit
      FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) AS pause FROM log))
GROUP BY host, visit
""")
