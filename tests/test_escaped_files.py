"""Quoted, backslash-escaped text files: exact round trips, however the files are split."""

from __future__ import annotations

import random

import pytest

from adpulse.plans.posts import load_staged_posts
from adpulse.schemas import POST_COLUMNS
from adpulse.sources.escaped import read_escaped_csv, record_fields, write_escaped_csv

# Made-up fields, each odd in its own way.
FIELDS = ["plain", "", ",", '"', "\\", 'ends in "', "ends in \\", "a\nb", "\n", '"\n"', "\r\n", " padded ", "\\n", '\\"', "ñ é 🎉", '",\n"', "x" * 300, " "]


@pytest.mark.parametrize("split_bytes", [None, 64, 701])
def test_round_trip(spark, scratch_dir, split_bytes):
    chance = random.Random(3)
    rows = [(str(i), *chance.choices(FIELDS, k=3)) for i in range(300)] + [("300", "last\n", None, "\n\n")]
    write_escaped_csv(spark.createDataFrame(rows, "n string, a string, b string, c string").coalesce(2), f"{scratch_dir}/files")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        if split_bytes:
            spark.conf.set(setting, str(split_bytes))
        back = read_escaped_csv(spark, f"{scratch_dir}/files", ["n", "a", "b", "c"]).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, back), key=lambda r: int(r[0])) == [tuple("" if v is None else v for v in r) for r in rows]


def test_fields_of_a_record():
    assert record_fields(r'"a\\","\"b\"","\n","","c\d"') == ["a\\", '"b"', "n", "", "cd"]
    assert record_fields('"' + r'\\' * 100_000 + '"') == ["\\" * 100_000]


def test_missing_and_surplus_fields(spark, scratch_dir):
    spark.createDataFrame([('"1"',), ('"2","b","c"',), ("",)], "value string").write.text(f"{scratch_dir}/files")
    assert {tuple(r) for r in read_escaped_csv(spark, f"{scratch_dir}/files", ["n", "a"]).collect()} == {("1", None), ("2", "b")}


def test_loaded_posts_are_typed(spark, scratch_dir):
    row = {c: "" for c in POST_COLUMNS} | {"id": "790000000000000001", "text": 'say "hi",\\ \n', "polarity": "0.25", "user_geo_enabled": "True",
                                           "five_minute_interval": "3.0", "date_time": "2016-11-08 00:15:59", "date": "2016-11-08"}
    frame = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    write_escaped_csv(frame, f"{scratch_dir}/files")
    for _ in range(2):  # a second load replaces the first
        found = load_staged_posts(spark, f"{scratch_dir}/files", f"{scratch_dir}/table").collect()
    assert len(found) == 1
    post = found[0].asDict()
    assert (post["id"], post["text"], post["polarity"], post["user_geo_enabled"], post["five_minute_interval"]) == (790000000000000001, 'say "hi",\\ \n', 0.25, True, 3)
    assert str(post["date_time"]) == "2016-11-08 00:15:59" and post["place"] is None
