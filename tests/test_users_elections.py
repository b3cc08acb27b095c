"""User-dump parsing, top users, election tallies: DuckDB checks and edge cases."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from kestrel.operators import elections as E
from kestrel.operators.users import top_user_cells, top_users
from kestrel.plans import elections as PE
from kestrel.plans import users as PU
from kestrel.sources.elections import read_election_records, rejected_election_records
from kestrel.sources.userdump import parse_xml_rows

USER_QUERIES = ["user_attributes", "top_users", "top_users_export", "top_users_by_views"]
ELECTION_QUERIES = ["election_records", "candidate_names", "ballot_order", "ballot_labels",
                    "total_votes", "votes_by_candidate", "physical_precincts", "top_precinct",
                    "precinct_turnout_share"]


@pytest.mark.parametrize("name", USER_QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_user_queries_match_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    con = duck(base, ["user_rows"])
    assert_same_rows(getattr(PU, name)(spark, base), con, getattr(PU, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ELECTION_QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_election_queries_match_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    con = duck(base, ["precinct_results", "ballot_names"])
    ordered = name in ("ballot_order",)
    assert_same_rows(getattr(PE, name)(spark, base), con, getattr(PE, name.upper() + "_SQL"),
                     ordered=ordered)


def _lines(spark, lines, col="line"):
    return spark.createDataFrame([(x,) for x in lines], f"{col} string")


def test_xml_rows_edge_cases(spark):
    # User rows made up for the test, including malformed ones.
    lines = [
        '<?xml version="1.0" encoding="utf-8"?>', "<users>",
        '  <row Id="1" Reputation="5" AboutMe="&lt;p&gt;caf&#233; &amp; more" />',
        '  <row Id="2" Reputation="1" Reputation="9" />',   # repeated attribute: later wins
        '  <row Reputation="100" />',                        # no Id: dropped
        '  <row Id="3" Reputation="1,204" />',                # bad reputation
        '  <row Id="4" Reputation="9" />',                    # ties with Id 2
        "</users>",
    ]
    users = parse_xml_rows(_lines(spark, lines))
    got = {r.id: r.attrs for r in users.collect()}
    assert set(got) == {"1", "2", "3", "4"}
    assert got["1"]["AboutMe"] == "&lt;p&gt;caf&#233; &amp; more"
    assert got["2"]["Reputation"] == "9"
    top = [tuple(r) for r in top_users(users).collect()]
    assert top == [(9, "4"), (5, "1")]
    cells = {(r.row_key, r.qualifier): r.value for r in top_user_cells(top_users(users)).collect()}
    assert cells == {("9", "rep"): "9", ("9", "id"): "4", ("5", "rep"): "5", ("5", "id"): "1"}


def test_cells_replace_earlier_export(spark, scratch):
    from kestrel.sources.keyed import read_latest
    path = f"{scratch}/cells"
    first = parse_xml_rows(_lines(spark, ['<row Id="1" Reputation="5" />']))
    second = parse_xml_rows(_lines(spark, ['<row Id="7" Reputation="5" />']))
    PU.export_top_users(first, path, batch_id=0)
    PU.export_top_users(second, path, batch_id=1)
    latest = {(r.row_key, r.qualifier): r.value for r in read_latest(spark, path, PU.CELL_KEY).collect()}
    assert latest == {("5", "rep"): "5", ("5", "id"): "7"}


def test_election_edge_cases(spark):
    # Election records made up for the test; the last two are deliberately not JSON objects.
    recs = [
        '{"candidate_name": " A ", "candidate_ballot_order": "10", "precinct_code": "0123",'
        ' "precinct_name": "P1", "total_votes": "12.5"}',
        '{"candidate_name": "A", "candidate_ballot_order": "2", "precinct_code": "###PROV",'
        ' "precinct_name": "Prov", "total_votes": " 7 "}',
        '{"candidate_name": "B", "candidate_ballot_order": "2", "precinct_code": "5",'
        ' "precinct_name": "P2", "total_votes": "n/a", "null": ["x", "y"]}',
        "not json",
        "[1, 2]",
    ]
    raw = _lines(spark, recs, "record")
    votes = read_election_records(raw)
    assert votes.count() == 3
    assert rejected_election_records(raw).count() == 2
    assert [tuple(r) for r in E.total_votes(votes).collect()] == [(7,)]
    by = {r.candidate_name: r.votes for r in E.votes_by_candidate(votes).collect()}
    assert by == {" A ": 12, "A": 7, "B": None}
    assert [r.candidate_ballot_order for r in E.ballot_order(votes).collect()] == ["10", "2", "2"]
    phys = sorted(tuple(r) for r in E.physical_precincts(votes).collect())
    assert phys == [("P1", 123, None), ("P2", 5, None)]
    # Both precincts have NULL totals; the smaller name wins.
    assert [tuple(r) for r in E.top_precincts(E.physical_precincts(votes)).collect()] == [("P1", None)]


@pytest.mark.parametrize("mode", ["overwrite", "append", "ignore", "error"])
def test_report_save_modes(spark, sf0001, scratch, mode):
    raw = spark.read.parquet(f"{sf0001}/precinct_results.parquet")
    path = f"{scratch}/report"
    first = PE.election_results_report(raw, path)
    n = first.count()
    if mode == "error":
        with pytest.raises(Exception):
            PE.election_results_report(raw, path, mode=mode)
        return
    PE.election_results_report(raw, path, mode=mode)
    saved = spark.read.parquet(path).count()
    assert saved == (2 * n if mode == "append" else n)


def test_report_json_format(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/precinct_results.parquet")
    out = PE.election_results_report(raw, f"{scratch}/j", fmt="json")
    back = spark.read.json(f"{scratch}/j")
    assert sorted(map(tuple, back.select("candidate_name", "votes").collect()), key=repr) == \
        sorted(map(tuple, out.collect()), key=repr)
