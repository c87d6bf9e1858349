"""The current post table against a plain choice of each post's latest line."""

from __future__ import annotations

import json

import pytest

from adpulse.operators.homes import with_home_markets
from adpulse.plans import common
from adpulse.plans import posts as post_jobs
from adpulse.schemas import POST_COLUMNS
from tests import bruteforce
from tests.helpers import assert_same_rows


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def current_lines(lines):
    """The latest line of each post that no notice withdraws."""
    gone, best = set(), {}
    for file, value in ((f, v) for f, v in lines if ".tweets" in f):
        keys = bruteforce.object_keys(value)
        if keys is None:
            continue
        message = bruteforce.parse(value)
        if set(keys) == {"delete"}:
            named = ((message["delete"] or {}).get("status") or {}).get("id")
            gone |= {named} if type(named) is int else set()
        if len(set(keys)) > 2:
            post = bruteforce.flatten(message)
            count = -1 if post["retweet_count"] is None else post["retweet_count"]
            if post["id"] is not None:
                known = best.get(post["id"])
                if known is None or (file, count) > known[:2] or ((file, count) == known[:2] and value < known[2]):
                    best[post["id"]] = (file, count, value)
    return [(file, value) for i, (file, _, value) in best.items() if i not in gone]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_given_archives(spark, data_root, folder):
    tables = str(data_root / folder)
    lines = [(r["file_name"], r["value"]) for r in _rows(spark, tables, "message_lines")]
    expected = bruteforce.enrich(current_lines(lines), _rows(spark, tables, "gazetteer"), _rows(spark, tables, "sentiment_lexicon"))
    assert_same_rows(post_jobs.post_current_version(spark, tables).collect(), expected, list(POST_COLUMNS))


def message(i, text, retweets=0):
    """A made-up post."""
    return json.dumps({"id": i, "text": text, "retweet_count": retweets, "user": {"id": 1}})


def test_ties_notices_and_reruns(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.001")
    for name in ("gazetteer", "sentiment_lexicon"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    notice = '{"delete": {"status": {"id": %s}}}'
    first = [("a.tweets", message(1, "calloway old", 9)), ("b.tweets", message(1, "calloway new")),
             ("b.tweets", message(2, "trumbull b", 3)), ("b.tweets", message(2, "trumbull a", 3)), ("b.tweets", message(2, "trumbull 0", None)),
             ("a.tweets", notice % 3), ("b.tweets", message(3, "calloway")), ("a.tweets", message(4, "calloway")), ("b.tweets", message(4, "nobody")),
             ("b.tweets", message(5, "calloway stays")), ("b.tweets", notice % '"5"'), ("b.tweets", message(None, "calloway without id")),
             ("b.tweets", message(6, "calloway gone")), ("c.tweets", '{"\\u0064elete": {"status": {"id": 6}}}'), ("output.txt", notice % 1)]
    texts = lambda: {r["id"]: r["text"] for r in post_jobs.post_current_version(spark, scratch_dir).collect()}
    write = lambda rows: spark.createDataFrame(rows, "file_name string, value string").write.mode("overwrite").parquet(f"{scratch_dir}/message_lines.parquet")
    write(first)
    assert texts() == {1: "calloway new", 2: "trumbull a", 5: "calloway stays"}
    write(first + first[:3] + [("d.tweets", notice % 1)])
    assert texts() == {2: "trumbull a", 5: "calloway stays"}


def test_home_markets_join_posts_across_a_rebuild(spark, data_root):
    tables = str(data_root / "sf0.001")
    held = with_home_markets(common.posts(spark, tables), spark.createDataFrame([], "user_id long, home_market string"))
    rows = post_jobs.post_enrich_batch(spark, tables).count()
    assert rows > 0 and len(held.collect()) == rows


def test_a_rebuild_leaves_readers_their_files(spark, data_root):
    tables = str(data_root / "sf0.001")
    trimmed = post_jobs.post_trim_strings(spark, tables)
    rows = post_jobs.post_enrich_batch(spark, tables).count()
    assert rows > 0 and len(trimmed.collect()) == rows
