"""The enriched post table against a plain-Python version of the same rules."""

from __future__ import annotations

import pytest

from adpulse.plans import posts as post_jobs
from adpulse.schemas import POST_COLUMNS
from tests import bruteforce
from tests.helpers import assert_same_rows


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_enriched_posts_match_plain_python(spark, data_root, folder):
    tables = str(data_root / folder)
    lines = [(r["file_name"], r["value"]) for r in _rows(spark, tables, "message_lines")]
    expected = bruteforce.enrich(lines, _rows(spark, tables, "gazetteer"), _rows(spark, tables, "sentiment_lexicon"))
    actual = post_jobs.post_enrich_batch(spark, tables).collect()
    assert_same_rows(actual, expected, list(POST_COLUMNS))


def test_first_file_bootstrap_matches_plain_python(spark, data_root):
    tables = str(data_root / "odd")
    lines = [(r["file_name"], r["value"]) for r in _rows(spark, tables, "message_lines")]
    first = min(f for f, _ in lines if ".tweets" in f)
    expected = bruteforce.enrich([(f, v) for f, v in lines if f == first], _rows(spark, tables, "gazetteer"),
                                 _rows(spark, tables, "sentiment_lexicon"))
    actual = post_jobs.post_first_file_bootstrap(spark, tables).collect()
    assert_same_rows(actual, expected, list(POST_COLUMNS))


def test_legacy_posts_are_scored_from_delivered_texts(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.001")
    for name in ("gazetteer", "sentiment_lexicon"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    word = spark.read.parquet(f"{tables}/sentiment_lexicon.parquet").where("kind = 'word' AND polarity > 0").first()
    # A made-up post, delivered once more without its text.
    lines = [("a.tweets", f'{{"id": 1, "text": "calloway {word["token"]}", "user": {{"id": 7}}}}'), ("b.tweets", '{"id": 1, "retweet_count": 2, "user": {"id": 7}}')]
    spark.createDataFrame(lines, "file_name string, value string").write.parquet(f"{scratch_dir}/message_lines.parquet")
    found = post_jobs.post_enrich_as_written(spark, scratch_dir).collect()
    assert [(r["text"], r["polarity"]) for r in found] == [(f"calloway {word['token']}", word["polarity"])]
