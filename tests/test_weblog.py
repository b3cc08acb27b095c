"""Web-log parsing and traffic reports, checked against DuckDB and by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import assert_same_rows, duck

from kestrel.operators import weblog as W
from kestrel.plans import weblog as P
from kestrel.sources.weblog import parse_access_log, tag_access_log

REPORTS = [
    "content_size_stats", "status_counts", "frequent_hosts", "unique_hosts",
    "daily_unique_hosts", "daily_requests_per_host", "not_found_count",
    "not_found_endpoints", "not_found_by_day", "not_found_by_hour", "top_endpoints",
    "top_non_ok_endpoints", "top_not_found_endpoints", "top_not_found_hosts",
    "top_not_found_days", "daily_traffic_summary", "rejected_log_lines", "log_parse_report",
    "hourly_status_mix", "host_error_rate", "visitor_sessions",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    con = duck(base, ["weblog_lines"])
    df = getattr(P, name)(spark, base)
    assert_same_rows(df, con, getattr(P, name.upper() + "_SQL"))


def test_parsed_table_matches_sql(spark, sf001):
    con = duck(sf001, ["weblog_lines"])
    assert_same_rows(P.access_log_ingest(spark, sf001), con, P.ACCESS_LOG_SQL)


def test_approx_hosts_within_five_percent(spark, sf001):
    exact = {r.date: r.hosts for r in P.daily_traffic_summary(spark, sf001).collect()}
    est = {r.date: r.hosts_est for r in P.approx_daily_unique_hosts(spark, sf001).collect()}
    assert set(exact) == set(est)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_sample_line_golden(spark):
    df = parse_access_log(_lines(spark, [
        '127.0.0.1 - - [01/Aug/1995:00:00:01 -0400] "GET /images/launch-logo.gif HTTP/1.0" 200 1839']))
    (r,) = df.collect()
    assert (r.host, r.client_id, r.user_id, r.method, r.endpoint, r.protocol, r.response_code,
            r.content_size) == ("127.0.0.1", "-", "-", "GET", "/images/launch-logo.gif",
                                "HTTP/1.0", 200, 1839)
    assert r.ts == dt.datetime(1995, 8, 1, 0, 0, 1)


def test_edge_cases(spark):
    # Log lines made up for the test, several deliberately malformed.
    lines = [
        'a - - [01/Jul/2025:23:30:00 -0400] "GET /x HTTP/1.1" 404 -',       # size '-' -> 0, zone ignored
        'b - - [01/Jul/2025:10:00:00 +0000] "GET /y" 200 5',                 # no protocol
        'c - - [01/Jul/2025:10:00:00 -0400] "GET /z HTTP/1.0" 200 7 "-" "UA"',  # trailing fields
        'd - - [01/Jly/2025:10:00:00 -0400] "GET /z HTTP/1.0" 200 7',        # misspelt month
        'e - - [31/Feb/2025:10:00:00 -0400] "GET /z HTTP/1.0" 200 7',        # impossible date
        'f - - [01/Jul/2025:10:00:60 -0400] "GET /z HTTP/1.0" 200 7',        # second 60
        'g - - [01/Jul/2025:10:00:00 -0400] "GET /z HTTP/1.0" 200 12k',      # bad size
        'h - - [01/jul/2025:10:00:00 -0400] "GET /z HTTP/1.0" 200 7',        # month is case-sensitive
        '',
        '#Fields: host ident user time request status bytes',
        'i - - [01/Jul/2025:10:00:00 -0400] "GET /café/menü.html  HTTP/1.1 " 301 99999999999',
    ]
    tagged = {r.raw: r for r in tag_access_log(_lines(spark, lines)).collect()}
    ok = {raw for raw, r in tagged.items() if r.is_valid}
    assert ok == {lines[0], lines[1], lines[2], lines[10]}
    assert tagged[lines[0]].content_size == 0
    assert tagged[lines[0]].ts == dt.datetime(2025, 7, 1, 23, 30, 0)
    assert tagged[lines[1]].protocol == ""
    assert tagged[lines[10]].endpoint == "/café/menü.html"
    assert tagged[lines[10]].protocol == "HTTP/1.1"
    assert tagged[lines[10]].content_size == 99999999999


def test_ties_and_day_merge(spark):
    # Hosts, days and endpoints made up for the test.
    lines = [f'h{i % 3} - - [{d:02d}/{m}/2025:0{i % 10}:00:00 -0400] "GET /e{i % 2} HTTP/1.0" 404 -'
             for i, (d, m) in enumerate([(1, "Jul"), (1, "Aug"), (2, "Jul"), (31, "Jul")])]
    log = parse_access_log(_lines(spark, lines))
    assert [tuple(r) for r in W.errors_by_day(log).collect()] == [(1, 2), (2, 1), (31, 1)]
    # e0 and e1 both have two rows: the smaller key wins the tie.
    assert [tuple(r) for r in W.top_error_endpoints(log, k=1).collect()] == [("/e0", 2)]
    assert [tuple(r) for r in W.content_size_stats(log).collect()] == [(0, 0, 0)]


def test_empty_log(spark):
    log = parse_access_log(_lines(spark, ["junk"]))
    assert [tuple(r) for r in W.content_size_stats(log).collect()] == [(None, None, None)]
    assert W.status_counts(log).count() == 0


def test_ingest_writes_both_tables(spark, sf0001, scratch):
    res = P.ingest_access_log(spark.read.parquet(f"{sf0001}/weblog_lines.parquet"), f"{scratch}/out",
                              report_path=f"{scratch}/report")
    (rep,) = res.report.collect()
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/report").collect()] == [tuple(rep)]
    assert rep.total == rep.parsed + rep.failed
    assert res.requests.count() == rep.parsed
    assert res.rejected.count() == rep.failed


def test_parser_runs_on_a_stream(spark, sf0001, scratch):
    import os
    stream = (spark.readStream.schema("line string").option("pathGlobFilter", "weblog_lines.parquet")
              .parquet(sf0001))
    out = os.path.join(scratch, "parsed")
    q = (parse_access_log(stream).writeStream.format("parquet")
         .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start(out))
    q.awaitTermination()
    assert spark.read.parquet(out).count() == P.access_log_ingest(spark, sf0001).count()


def test_sessions_with_one_host_sending_half_the_log(spark):
    """Against a plain loop, with pauses of exactly 30 minutes, one second more and one less, and late lines."""
    rnd = random.Random(4)
    rows, start = [], dt.datetime(2025, 7, 1, 22, 3, 7)
    for host in ["busy", *[f"h{i}" for i in range(40)]]:
        at = start
        for _ in range(600 if host == "busy" else 15):
            at += dt.timedelta(seconds=rnd.choice([0, 0, 1, 300, 1799, 1800, 1801, 4000]))
            rows.append((host, at, rnd.randrange(1000)))
    want = []
    for host, at, size in sorted(rows):
        if want and want[-1][0] == host and at - want[-1][2] <= dt.timedelta(minutes=30):
            want[-1] = (host, want[-1][1], at, want[-1][3] + 1, want[-1][4] + size)
        else:
            want.append((host, at, at, 1, size))
    rnd.shuffle(rows)
    log = spark.createDataFrame(rows, "host string, ts timestamp_ntz, content_size bigint").repartition(5)
    assert sorted(tuple(r) for r in W.visitor_sessions(log).collect()) == want
