"""Plan shape of the named batch jobs: no pair-everything joins, no per-row Python."""

from __future__ import annotations

import pytest

from kestrel.plans import elections, fraud, graph, messages, songs, users, weblog

JOBS = {
    "weblog": [weblog.top_not_found_endpoints, weblog.daily_traffic_summary, weblog.unique_hosts,
               weblog.rejected_log_lines, weblog.host_error_rate],
    "users": [users.top_users, users.user_attributes],
    "elections": [elections.ballot_labels, elections.votes_by_candidate, elections.top_precinct],
    "graph": [graph.follow_triplets, graph.follower_summary, graph.balanced_people,
              graph.older_people_subgraph, graph.older_people_components],
    "songs": [songs.song_tags, songs.similar_song_pairs, songs.song_similarity_graph,
              songs.approx_similar_song_pairs],
    "fraud": [fraud.describe_transactions, fraud.transaction_histograms, fraud.transaction_density,
              fraud.correlation_matrix, fraud.sample_transactions, fraud.undersample_negatives],
    "messages": [messages.running_average_trace, messages.parse_transaction_messages],
}

PAIR_ALL = ("CartesianProduct", "BroadcastNestedLoopJoin")
ROW_PYTHON = ("BatchEvalPython",)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [j for js in JOBS.values() for j in js], ids=lambda j: j.__name__)
def test_no_pair_everything_join_and_no_row_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in PAIR_ALL + ROW_PYTHON:
        assert node not in plan, f"{job.__name__} plans {node}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(fraud.class_counts(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "class" in scan and "amount" not in scan and "v1," not in scan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(graph.older_people(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,30)]" in scan
