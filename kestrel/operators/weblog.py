"""Traffic reports over a parsed access log (the table of ``parse_access_log``).

Every report is a single aggregation plan: filters run before the shuffle,
counts are combined on the map side, and rankings are bounded top-k.
Distinct-host counts per day are computed in two grouping levels
(day and host first, then day), which avoids Spark's row-expanding plan
for mixing distinct and plain aggregates and lets map-side combining
absorb very hot hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.relational import count_by, smallest_k, top_k_by_count


def _floor_div(num: str, den: str):
    """Exact integer quotient rounded down (both operands are whole numbers)."""
    return F.when(F.col(den) > 0, F.expr(f"({num} - pmod({num}, {den})) div {den}"))


def content_size_stats(log: DataFrame) -> DataFrame:
    """avg (integer quotient, rounded down), min and max of content_size."""
    agg = log.agg(F.sum("content_size").alias("_s"), F.count(F.lit(1)).alias("_c"),
                  F.min("content_size").alias("min"), F.max("content_size").alias("max"))
    return agg.select(_floor_div("_s", "_c").cast("bigint").alias("avg"), "min", "max")


def status_counts(log: DataFrame) -> DataFrame:
    """Requests per response code."""
    return count_by(log, ["response_code"])


def frequent_hosts(log: DataFrame, more_than: int = 10, limit: int | None = 20) -> DataFrame:
    """Hosts with strictly more than ``more_than`` requests; the ``limit`` smallest."""
    hosts = count_by(log, ["host"]).filter(F.col("n") > more_than).select("host")
    return smallest_k(hosts, "host", limit) if limit is not None else hosts


def unique_hosts(log: DataFrame) -> DataFrame:
    """Exact number of distinct host strings."""
    return log.select("host").distinct().agg(F.count(F.lit(1)).alias("n"))


def _per_day_host(log: DataFrame, day) -> DataFrame:
    return log.groupBy(day.alias("day"), "host").agg(F.count(F.lit(1)).alias("_requests"))


def daily_unique_hosts(log: DataFrame, limit: int | None = 30) -> DataFrame:
    """Distinct hosts per day of month (months merge); the ``limit`` smallest days."""
    per = _per_day_host(log, F.dayofmonth("ts"))
    out = per.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    return smallest_k(out, "day", limit) if limit is not None else out


def daily_requests_per_host(log: DataFrame, limit: int | None = 30) -> DataFrame:
    """Requests divided by distinct hosts per day of month, rounded down."""
    per = _per_day_host(log, F.dayofmonth("ts"))
    out = (per.groupBy("day")
              .agg(F.sum("_requests").alias("_r"), F.count(F.lit(1)).alias("_h"))
              .select("day", _floor_div("_r", "_h").cast("bigint").alias("avg")))
    return smallest_k(out, "day", limit) if limit is not None else out


def error_count(log: DataFrame, code: int = 404) -> DataFrame:
    """Number of rows with ``response_code == code``."""
    return log.agg(F.count_if(F.col("response_code") == code).alias("n"))


def error_endpoints(log: DataFrame, code: int = 404, limit: int | None = 10) -> DataFrame:
    """Distinct endpoints answered with ``code``; the ``limit`` smallest."""
    eps = log.filter(F.col("response_code") == code).select("endpoint").distinct()
    return smallest_k(eps, "endpoint", limit) if limit is not None else eps


def errors_by_day(log: DataFrame, code: int = 404, limit: int | None = 30) -> DataFrame:
    """Rows with ``code`` per day of month; days without one are absent."""
    out = count_by(log.filter(F.col("response_code") == code), [F.dayofmonth("ts").alias("day")])
    return smallest_k(out, "day", limit) if limit is not None else out


def errors_by_hour(log: DataFrame, code: int = 404) -> DataFrame:
    """Rows with ``code`` per hour of the wall-clock time."""
    out = count_by(log.filter(F.col("response_code") == code), [F.hour("ts").alias("hour")])
    return out.orderBy("hour")


def top_endpoints(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints."""
    return top_k_by_count(log, "endpoint", k)


def top_non_ok_endpoints(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` endpoints most often answered with a status other than 200."""
    return top_k_by_count(log.filter(F.col("response_code") != 200), "endpoint", k)


def top_error_endpoints(log: DataFrame, code: int = 404, k: int = 10) -> DataFrame:
    """The ``k`` endpoints with the most ``code`` answers."""
    return top_k_by_count(log.filter(F.col("response_code") == code), "endpoint", k)


def top_error_hosts(log: DataFrame, code: int = 404, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most ``code`` answers."""
    return top_k_by_count(log.filter(F.col("response_code") == code), "host", k)


def top_error_days(log: DataFrame, code: int = 404, k: int = 5) -> DataFrame:
    """The ``k`` days of month with the most ``code`` answers, over all days."""
    return top_k_by_count(log.filter(F.col("response_code") == code),
                          F.dayofmonth("ts"), k, key_name="day")


def daily_traffic_summary(log: DataFrame, code: int = 404) -> DataFrame:
    """Per calendar date: requests, distinct hosts, ``code`` answers and bytes."""
    per = log.groupBy(F.to_date("ts").alias("date"), "host").agg(
        F.count(F.lit(1)).alias("_r"),
        F.count_if(F.col("response_code") == code).alias("_nf"),
        F.sum("content_size").alias("_b"))
    return per.groupBy("date").agg(
        F.sum("_r").alias("requests"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum("_nf").alias("not_found"),
        F.sum("_b").alias("bytes"))


def approx_daily_unique_hosts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts per calendar date (HyperLogLog++ sketches).

    Each task builds a fixed-size sketch per date, so memory does not grow
    with the number of hosts.  ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    return log.groupBy(F.to_date("ts").alias("date")).agg(
        F.approx_count_distinct("host", rsd).cast("bigint").alias("hosts_est"))


def status_class(code) -> Column:
    """'2xx', '3xx', '4xx', '5xx' (or 'other') from a response code."""
    c = F.col(code) if isinstance(code, str) else code
    return (F.when((c >= 100) & (c < 600), F.concat((c / 100).cast("int").cast("string"), F.lit("xx")))
             .otherwise(F.lit("other")))


def hourly_status_mix(log: DataFrame) -> DataFrame:
    """Requests per hour of day and response-code class."""
    return count_by(log, [F.hour("ts").alias("hour"), status_class("response_code").alias("status_class")])


def host_error_rate(log: DataFrame, min_requests: int = 20) -> DataFrame:
    """Per host with at least ``min_requests`` requests: requests, 4xx/5xx answers and their share."""
    err = (F.col("response_code") >= 400) & (F.col("response_code") < 600)
    per = log.groupBy("host").agg(F.count(F.lit(1)).alias("requests"), F.count_if(err).alias("errors"))
    return (per.filter(F.col("requests") >= min_requests)
               .withColumn("error_rate", F.col("errors") / F.col("requests")))


def visitor_sessions(log: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """``(host, started, ended, requests, bytes)`` per visit: requests of a host without a pause of more than ``pause_minutes``.

    Requests in the same clock slot of that length always belong to one visit, so each task first folds
    them into one row per host and slot.  Slots are then joined to visits; a host has at most as many as the
    log's time span holds, however many requests it sent.  A pause of exactly ``pause_minutes`` does not end a visit.
    """
    slot = F.window("ts", f"{pause_minutes} minutes")
    slots = log.groupBy("host", slot).agg(F.min("ts").alias("started"), F.max("ts").alias("ended"),
                                          F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"))
    in_time = Window.partitionBy("host").orderBy("started")
    pause = F.col("started") > F.lag("ended").over(in_time) + F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    visits = slots.withColumn("begins", F.coalesce(pause, F.lit(False)).cast("int")).withColumn("visit", F.sum("begins").over(in_time))
    return visits.groupBy("host", "visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes")).drop("visit")
