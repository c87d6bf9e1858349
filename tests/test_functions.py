"""Column builders: contender labels, track terms, time parsing and minute buckets."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions.jsonlines import is_json, top_level_key_count
from adpulse.functions.text import feed_candidate_label, mention_label, strip_newlines, track_match, trim_blanks
from adpulse.functions.times import bucket_columns, parse_feed_time, parse_post_time
from tests import bruteforce

# Pieces of made-up post texts: the terms, separators, line breaks and look-alike letters.
PIECES = ["harriet", "Calloway", "DEXTER", "trumbull", " ", "x", "\u0130", "\u2028", "\r\n", "#", "\u00e9"]

# Post texts made up for the test.
LABEL_CASES = [
    ("Trumbull was great", "trumbull"),
    ("HARRIET is very good!", "calloway"),
    ("Calloway and Trumbull were bad", "both"),
    ("Dexter was awful. Harriet was good.", "both"),
    ("#CallowayTrumbull", "trumbull"),
    ("Lunch with dexterity", "trumbull"),
    ("both", "none"),
    ("", "none"),
    (None, "none"),
    ("Calloway  Trumbull", "both"),
    ("harrietrumbull", "trumbull"),
    ("trumbull harriet", "both"),
    ("calloway dexter", "both"),
    ("nothing here", "none"),
]


def test_mention_label_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in LABEL_CASES], "text string")
    got = [r[0] for r in df.select(mention_label(F.col("text"))).collect()]
    assert got == [e for _, e in LABEL_CASES]


def test_mention_label_matches_regex_rule(spark):
    # Random-looking mixtures of the terms and filler, made up for the test.
    pieces = ["Harriet", "calloway", "DEXTER", "trumbull", " ", "x", "#", "é", "ab", "."]
    texts = []
    for i in range(400):
        n = 1 + (i * 7) % 6
        texts.append("".join(pieces[(i * 13 + k * 5) % len(pieces)] for k in range(n)))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(mention_label(F.col("text"))).collect()]
    assert got == [bruteforce.label(t) for t in texts]


def test_feed_candidate_label(spark):
    cases = [("Dexter Trumbull", "trumbull"), ("Harriet Calloway", "calloway"),
             ("Harriet Calloway, Dexter Trumbull", "both"), ("dexter trumbull", None), ("", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    assert [r[0] for r in df.select(feed_candidate_label(F.col("c"))).collect()] == [e for _, e in cases]


def test_track_match(spark):
    cases = [("go #Calloway go", True), ("dexterity counts", False), ("#DexterTrain", False),
             ("@RealDexterTrumbull rocks", True), ("RealDexterTrumbull", False), ("@harriet", True),
             ("TRUMBULL!", True), ("", False), (None, False), ("@HarrietCalloway", True), ("x@calloway", True)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    assert [r[0] for r in df.select(track_match(F.col("t"))).collect()] == [e for _, e in cases]


def test_newlines_and_trim(spark):
    df = spark.createDataFrame([("a\r\nb\nc\rd",), (" \t x y \r\n",), ("   ",), (None,)], "t string")
    rows = df.select(strip_newlines(F.col("t")), trim_blanks(F.col("t"))).collect()
    assert rows[0][0] == "a  b c d"
    assert rows[1][1] == "x y"
    assert rows[2][1] == ""
    assert rows[3][0] is None and rows[3][1] is None


def test_post_time_parse(spark):
    cases = ["Tue Nov 08 00:35:10 +0000 2016", "Xyz Nov 08 00:35:10 +0130 2016", "Tue Nov 8 00:35:10 +0000 2016",
             "2016-11-08 00:35:10", None, "Tue Nov 31 00:35:10 +0000 2016"]
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    got = [r[0] for r in df.select(parse_post_time(F.col("c"))).collect()]
    assert got == [bruteforce.post_time(c) for c in cases]
    assert got[1] == datetime(2016, 11, 7, 23, 5, 10)


def test_feed_time_parse(spark):
    cases = [("2016-11-13 22:17:45 UTC", datetime(2016, 11, 13, 22, 17, 45)),
             ("2016-11-13 22:17:45", datetime(2016, 11, 13, 22, 17, 45)),
             ("11/13/2016 22:17", None), ("", None), (None, None), ("2016-02-30 00:00:00", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    assert [r[0] for r in df.select(parse_feed_time(F.col("c"))).collect()] == [e for _, e in cases]


@pytest.mark.parametrize("clock,floor,nearest", [
    ("00:02:59", (0, 0, 0), (0, 0, 0)),
    ("00:03:00", (0, 0, 0), (1, 0, 0)),
    ("00:25:00", (5, 2, 1), (5, 3, 2)),
    ("00:35:00", (7, 3, 2), (7, 4, 2)),
    ("23:58:00", (287, 143, 95), (288, 144, 96)),
])
def test_buckets(spark, clock, floor, nearest):
    df = spark.createDataFrame([(f"2016-10-01 {clock}",)], "c string").select(F.to_timestamp("c").alias("ts"))
    f = df.select(*[c.alias(n) for n, c in bucket_columns(F.col("ts"), "floor").items()]).first()
    n = df.select(*[c.alias(n) for n, c in bucket_columns(F.col("ts"), "nearest").items()]).first()
    assert tuple(f) == floor
    assert tuple(n) == nearest


def test_nearest_minus_floor_is_zero_or_one(spark):
    df = spark.range(1440).select(F.timestamp_seconds(F.col("id") * 60).alias("ts"))
    f = bucket_columns(F.col("ts"), "floor")
    n = bucket_columns(F.col("ts"), "nearest")
    diffs = df.select(*[(n[k] - f[k]).alias(k) for k in f]).distinct().collect()
    assert {v for r in diffs for v in r} <= {0, 1}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=20, max_size=60))
def test_mention_label_random_texts(spark, texts):
    """Texts pieced together at random (made up for the test) label as the plain rule says."""
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(mention_label(strip_newlines(F.col("text")))).collect()]
    assert got == [bruteforce.label(bruteforce.clean(t)) for t in texts]


TRACK_PIECES = ["#", "@", "calloway", "Dexter", "dexterity", "_", "x", "RealDexterTrumbull", "HarrietCalloway",
                " ", "TRUMBULL", "harriet", "!", "é", "9"]


def _tracked(text):
    tokens = {t.lower() for t in re.findall(r"[#@]?[A-Za-z0-9_]+", text or "")}
    bare = ("calloway", "harriet", "dexter", "trumbull")
    wanted = {w for t in bare for w in (t, "#" + t, "@" + t)} | {"@harrietcalloway", "@realdextertrumbull"}
    return bool(tokens & wanted)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TRACK_PIECES), max_size=6).map("".join), min_size=20, max_size=60))
def test_track_match_random_texts(spark, texts):
    """Texts pieced together at random (made up for the test) match tracked terms as the
    plain token rule says."""
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(track_match(F.col("t"))).collect()] == [_tracked(t) for t in texts]


def test_json_line_checks_match_strict_json(spark):
    # Made-up archive lines: objects, stray text after an object, arrays, scalars, blanks.
    lines = ['{"a":1,"b":2}', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1,"a":2}', ' {"a":1} ',
             '{"a":[1,{"b":2}]}', '[1,2]', '"s"', '12', '', '  ', '{"a":1', '{"a":1},{"b":2}', 'null',
             '{"a":"x]"}', '{"a":"\\"]"}', '1 2', '{"a":1}\t', '{"a":"b\x01"}', '\x0c{"a":1}',
             '{"id":2,"text":"x","c":3},0] trailing junk', '{"a":1},0]', '{"a":1,"b":2,"c":3},[0]]', '{"a":1,"b":2},"x"] [',
             '{"a":"tab\there"}', '{"a":\t1,\r\n"b":"x\\\\"}', '{"a":"esc\\"q\\u0041"}', '{"a":"open}']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = df.select(top_level_key_count(F.col("value")), is_json(F.col("value"))).collect()
    for line, (keys, valid) in zip(lines, rows):
        try:
            parsed = json.loads(line, object_pairs_hook=lambda kv: ("object", kv))
        except ValueError:
            assert (keys, valid) == (None, False), line
            continue
        assert valid, line
        if isinstance(parsed, tuple) and parsed[0] == "object":
            assert keys == len({k for k, _ in parsed[1]}), line
        else:
            assert keys is None, line
