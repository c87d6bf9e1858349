"""Streaming jobs: files arriving in several runs, restarts and retried batches give the
same result as the batch jobs over all lines."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators.posts import enrich_posts
from adpulse.operators.rollups import distinct_scores, post_rollup
from adpulse.sources.files import first_archive_file, read_archive_lines
from adpulse.streaming import jobs
from adpulse.streaming.sources import archive_text_stream, line_table_stream
from adpulse.streaming.stores import merge_partials, merged_sums
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def odd_tables(spark, data_root):
    folder = str(data_root / "odd")
    names = ("message_lines", "gazetteer", "sentiment_lexicon", "bot_scores")
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}


def _arrivals(lines):
    """Split the archive into three arrivals by file name (each file in exactly one)."""
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    cut1, cut2 = names[len(names) // 3], names[2 * len(names) // 3]
    return [lines.where(F.col("file_name") < cut1),
            lines.where((F.col("file_name") >= cut1) & (F.col("file_name") < cut2)),
            lines.where(F.col("file_name") >= cut2)]


def test_incremental_enrichment_equals_batch_across_restarts(spark, odd_tables, scratch_dir):
    source, target, progress = f"{scratch_dir}/in", f"{scratch_dir}/posts", f"{scratch_dir}/progress"
    t = odd_tables
    parts = _arrivals(t["message_lines"])
    parts[0].write.parquet(f"{source}/arrival=0")

    def run():
        stream = line_table_stream(spark, source, max_files_per_trigger=1)
        jobs.enrich_incrementally(stream, t["gazetteer"], t["sentiment_lexicon"], target, progress)

    run()
    first = jobs.read_incremental_posts(spark, target).count()
    run()
    assert jobs.read_incremental_posts(spark, target).count() == first
    parts[1].write.parquet(f"{source}/arrival=1")
    parts[2].write.parquet(f"{source}/arrival=2")
    run()
    expected = enrich_posts(t["message_lines"], t["gazetteer"], t["sentiment_lexicon"])
    actual = jobs.read_incremental_posts(spark, target)
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.collect(), expected.columns)


def test_merged_rollup_and_mention_counts_equal_batch(spark, odd_tables, scratch_dir):
    t = odd_tables
    source = f"{scratch_dir}/in"
    parts = _arrivals(t["message_lines"])
    rollup, counts = f"{scratch_dir}/rollup", f"{scratch_dir}/counts"

    def run():
        jobs.merge_post_rollup(line_table_stream(spark, source, max_files_per_trigger=1), t["gazetteer"],
                               t["sentiment_lexicon"], t["bot_scores"], rollup, f"{scratch_dir}/p1")
        jobs.merge_mention_counts(line_table_stream(spark, source, max_files_per_trigger=1), t["gazetteer"],
                                  t["sentiment_lexicon"], counts, f"{scratch_dir}/p2")

    parts[0].write.parquet(f"{source}/arrival=0")
    run()
    for i in (1, 2):
        parts[i].write.parquet(f"{source}/arrival={i}")
    run()
    run()
    posts = enrich_posts(t["message_lines"], t["gazetteer"], t["sentiment_lexicon"])
    expected = post_rollup(posts, distinct_scores(t["bot_scores"]))
    actual = jobs.read_merged_rollup(spark, rollup)
    assert_same_rows(actual.collect(), expected.collect(), expected.columns)

    window = F.timestamp_seconds(F.floor(F.col("date_time").cast("long") / 300) * 300)
    exp_counts = (posts.where(F.col("date_time").isNotNull()).groupBy("candidate", window.alias("window_start"))
                  .agg(F.count("*").alias("posts"), F.avg("polarity").alias("avg_polarity")))
    assert_same_rows(jobs.read_mention_counts(spark, counts).collect(), exp_counts.collect(), exp_counts.columns)


def test_later_smaller_text_rescores_posts_already_stored(spark, odd_tables, scratch_dir):
    """One post id arrives in several files, each with another text."""
    t = odd_tables
    words = t["sentiment_lexicon"].where("kind = 'word' AND polarity IS NOT NULL").orderBy("polarity")
    sad, glad = words.first()["token"], words.orderBy(F.desc("polarity")).first()["token"]
    place = t["gazetteer"].where("trim(dma_name) != '' AND name IS NOT NULL AND state_abbrev IS NOT NULL").first()

    def message(post, text):  # made up for this test
        return json.dumps({"id": post, "text": text, "created_at": "Sat Oct 01 12:00:00 +0000 2016", "lang": "en",
                           "place": {"full_name": f"{place['name']}, {place['state_abbrev']}"},
                           "user": {"screen_name": "someone"}})

    arrivals = [[message(1, f"m calloway {glad}"), message(2, f"calloway {glad}"), message(3, None)],
                [message(1, f"b calloway {sad}"), message(2, f"z calloway {sad}"), message(3, f"calloway {glad}")],
                [message(1, "a nothing to see"), message(1, f"x calloway {glad}"), message(4, f"calloway {sad}")]]
    rows = [(f"c00/{i}.tweets", line) for i, lines in enumerate(arrivals) for line in lines]
    source, target = f"{scratch_dir}/in", f"{scratch_dir}/out"
    dims = t["gazetteer"], t["sentiment_lexicon"]
    for i in range(len(arrivals)):
        arrived = [r for r in rows if r[0] == f"c00/{i}.tweets"]
        spark.createDataFrame(arrived, "file_name string, value string").coalesce(1).write.parquet(f"{source}/arrival={i}")
        jobs.enrich_incrementally(line_table_stream(spark, source), *dims, f"{target}/posts", f"{target}/p1")
        jobs.merge_post_rollup(line_table_stream(spark, source), *dims, t["bot_scores"], f"{target}/rollup", f"{target}/p2")
        jobs.merge_mention_counts(line_table_stream(spark, source), *dims, f"{target}/counts", f"{target}/p3")

    posts = enrich_posts(spark.createDataFrame(rows, "file_name string, value string"), *dims)
    assert posts.where("id = 1 AND polarity = 0").count() == 3
    assert_same_rows(jobs.read_incremental_posts(spark, f"{target}/posts").collect(), posts.collect(), posts.columns)
    rollup = post_rollup(posts, distinct_scores(t["bot_scores"]))
    assert rollup.count() == 1
    assert_same_rows(jobs.read_merged_rollup(spark, f"{target}/rollup").collect(), rollup.collect(), rollup.columns)
    counts = posts.groupBy("candidate").agg(F.count("*").alias("posts"), F.avg("polarity").alias("avg_polarity"))
    assert_same_rows(jobs.read_mention_counts(spark, f"{target}/counts").collect(), counts.collect(), counts.columns)


def test_retried_batch_is_not_counted_twice(spark, scratch_dir):
    target = f"{scratch_dir}/merged"
    delta = spark.createDataFrame([("a", "2016-10-01", 2, 1.0), ("b", None, 1, 0.5)],
                                  "k string, day string, n long, s double").withColumn("day", F.to_date("day"))
    for batch_id in (0, 0, 1, 1):
        merge_partials(delta, target, ("k", "day"), ("n", "s"), "day", batch_id)
    merge_partials(delta.where("k = 'a'"), target, ("k", "day"), ("n", "s"), "day", 2)
    got = {r["k"]: (r["n"], r["s"]) for r in merged_sums(spark, target, delta.schema, "day").collect()}
    assert got == {"a": (6, 3.0), "b": (2, 1.0)}


def test_capture_archive_caps_files_and_resumes(spark, scratch_dir):
    source, target, progress = f"{scratch_dir}/in", f"{scratch_dir}/archive", f"{scratch_dir}/progress"
    # Made-up stream messages: 24 tracked English posts and one control notice.
    lines = [("c00/1.tweets", '{"lang": "en", "text": "go Calloway %d", "id": %d}' % (i, i)) for i in range(24)]
    lines.append(("c00/1.tweets", '{"limit": {"track": 5}}'))
    spark.createDataFrame(lines, "file_name string, value string").coalesce(1).write.parquet(f"{source}/arrival=a")

    def run():
        jobs.archive_tracked(line_table_stream(spark, source), target, progress, max_records=10)

    run()
    sizes = sorted(len(open(os.path.join(target, f), encoding="utf-8").read().splitlines())
                   for f in os.listdir(target) if f.startswith("part-"))
    assert sizes == [5, 10, 10]
    run()
    assert spark.read.text(target).count() == 25
    more = [("c00/2.tweets", '{"lang": "en", "text": "#Trumbull %d", "id": %d}' % (i, i)) for i in range(3)]
    spark.createDataFrame(more, "file_name string, value string").coalesce(1).write.parquet(f"{source}/arrival=b")
    run()
    assert spark.read.text(target).count() == 28


def test_text_archive_stream_names_files(spark, scratch_dir):
    root = f"{scratch_dir}/archive"
    os.makedirs(f"{root}/c01")
    with open(f"{root}/c01/20161001000000.tweets", "w", encoding="utf-8") as fh:
        fh.write('{"a": 1, "b": 2, "c": 3}\n{"limit": {"track": 1}}\n')
    with open(f"{root}/c01/output.txt", "w", encoding="utf-8") as fh:
        fh.write("Streaming started\n")
    stream = archive_text_stream(spark, root)
    target = f"{scratch_dir}/lines"
    query = (stream.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", f"{scratch_dir}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == [("c01/20161001000000.tweets", '{"a": 1, "b": 2, "c": 3}'),
                   ("c01/20161001000000.tweets", '{"limit": {"track": 1}}')]


def test_text_archive_batch_reader(spark, scratch_dir):
    root = f"{scratch_dir}/archive"
    for folder, name, body in [("c00", "20161002000000.tweets", "b1\nb2\n"), ("c01", "20161001000000.tweets", "a1\n"),
                               ("c01", "output.txt", "20161001000000.tweets\n")]:
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        with open(f"{root}/{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)
    lines = read_archive_lines(spark, root)
    assert sorted(tuple(r) for r in lines.collect()) == [
        ("c00/20161002000000.tweets", "b1"), ("c00/20161002000000.tweets", "b2"), ("c01/20161001000000.tweets", "a1")]
    first = first_archive_file(lines).collect()
    assert sorted(tuple(r) for r in first) == [("c00/20161002000000.tweets", "b1"), ("c00/20161002000000.tweets", "b2")]
