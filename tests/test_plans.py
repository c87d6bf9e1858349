"""Physical plans: no Python evaluation or cross joins outside fuzzy matching, filters and
column pruning reach the Parquet scans, and aggregated sides are what the alignment joins."""

from __future__ import annotations

import pytest

from adpulse.operators import rollups as ru
from adpulse.operators.audiences import account_summaries
from adpulse.operators.posts import enrich_staged
from adpulse.plans import accounts, common, dashboard, geo, matching
from adpulse.plans import posts as post_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def _jobs(spark, folder):
    t = common.inputs(spark, folder)
    return {
        "enrichment": enrich_staged(common.staged_messages(spark, folder), t.gazetteer, t.sentiment_lexicon),
        "alignment": ru.alignment(ru.post_rollup(common.posts(spark, folder), ru.distinct_scores(t.bot_scores)),
                                  ru.airing_rollup(common.airings(spark, folder), buckets="floor")),
        "location_resolve": geo.location_resolve(spark, folder),
        "bot_share": accounts.bot_share_by_market(spark, folder),
        "top_accounts": accounts.top_accounts_by_market(spark, folder),
        "airing_post_response": dashboard.airing_post_response(spark, folder),
        "lexicon_misses": post_jobs.lexicon_miss_tokens_top(spark, folder),
    }


def test_no_python_or_cross_join_outside_matching(spark, folder, capsys):
    for name, df in _jobs(spark, folder).items():
        text = plan_text(df, capsys)
        for node in PYTHON_NODES + CROSS_NODES:
            assert node not in text, f"{name} plan has {node}"
    text = plan_text(matching.market_name_similarity(spark, folder), capsys)
    assert "ArrowEvalPython" in text and "BroadcastNestedLoopJoin" in text


def test_filters_and_columns_reach_the_scans(spark, folder, capsys):
    snapshot = plan_text(common.airings(spark, folder), capsys)
    assert "EqualTo(race,PRES)" in snapshot
    alignment = plan_text(_jobs(spark, folder)["alignment"], capsys)
    assert "In(candidate, [both,calloway,trumbull])" in alignment
    assert "ReadSchema: struct<location:string,start_time:string,race:string,candidates:string,message:string>" \
        in alignment
    scan = plan_text(post_jobs.raw_message_scan(spark, folder), capsys)
    assert "StringContains(file_name,.tweets)" in scan


def test_alignment_joins_aggregated_sides(spark, folder, capsys):
    text = plan_text(_jobs(spark, folder)["alignment"], capsys)
    head = text.split("\n\n")[0]
    assert "FullOuter" in head
    before_join = head.split("FullOuter", 1)[1]
    assert before_join.count("HashAggregate") >= 4


def test_start_times_are_not_spread_over_minutes(spark, folder, capsys):
    assert "sequence(" not in plan_text(dashboard.airing_post_response(spark, folder), capsys)


def test_accounts_meet_before_they_are_sketched(spark, folder, capsys):
    capsys.readouterr()
    account_summaries(common.posts(spark, folder)).explain()
    sketched = capsys.readouterr().out.split("partial_theta_sketch_agg")[0]
    assert "theta_sketch_agg" in sketched and "Exchange" not in sketched
