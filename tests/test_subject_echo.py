"""Mentions of ad subjects against a search of every post for every subject."""

from __future__ import annotations

from collections import defaultdict

from adpulse.operators.echo import phrase_mentions, subject_echo
from adpulse.plans import airings as airing_jobs
from adpulse.plans import dashboard
from adpulse.plans import posts as post_jobs
from tests.helpers import assert_same_rows

COLUMNS = ["subject", "airings", "exposed_posts", "exposed_mentions", "exposed_share", "other_posts", "other_mentions", "other_share"]


def mentions(text: str | None, subject: str) -> bool:
    text, at = (text or "").lower(), -1
    while (at := text.find(subject, at + 1)) >= 0:
        around = text[at - 1:at] + text[at + len(subject):at + len(subject) + 1]
        if not any(c.isalpha() or c.isdecimal() for c in around):
            return True
    return False


def plain_echo(airings, posts):
    count, where = defaultdict(int), defaultdict(set)
    for a in airings:
        if a["location"] is not None and a["ad_date"] is not None:
            for subject in {s.lower().strip() for s in (a["subjects"] or "").split(",")} - {""}:
                count[subject] += 1
                where[subject].add((a["location"], a["ad_date"]))
    posts = [p for p in posts if (p["dma_name"] or "").strip(" ") and p["date"] is not None]
    out = []
    for subject, n in count.items():
        row = {"subject": subject, "airings": n}
        for kind in ("exposed", "other"):
            own = [mentions(p["text"], subject) for p in posts if ((p["dma_name"], p["date"]) in where[subject]) == (kind == "exposed")]
            row |= {f"{kind}_posts": len(own), f"{kind}_mentions": sum(own), f"{kind}_share": sum(own) / len(own) if own else None}
        out.append(row)
    return out


def test_given_tables(spark, data_root):
    for folder in ("odd", "sf0.01"):
        tables = str(data_root / folder)
        airings = [r.asDict() for r in airing_jobs.airing_snapshot_refresh(spark, tables).collect()]
        posts = [r.asDict() for r in post_jobs.post_enrich_batch(spark, tables).collect()]
        expected = plain_echo(airings, posts)
        assert sum(r["exposed_mentions"] for r in expected) > 0
        assert_same_rows(dashboard.ad_subject_echo(spark, tables).collect(), expected, COLUMNS)


def test_odd_subjects(spark):
    # Made-up subjects with punctuation, inner blanks, quoting marks and nothing but marks.
    subjects = ["Tax, tax ,,#Tax", "gun control,C++", r"a\Eb, !!", "co-op,Økonomi", None, " "]
    texts = ["TAX!", "taxes", "pre-tax#tax", "gun  control", "the gun control.", "c++ and c++11", r"x a\eb", "hm !!", "hm!!1", "CO-OP", "coop", "økonomi", None, ""]
    airings = spark.createDataFrame([(s, "M" if i % 2 else "N", "2016-10-01") for i, s in enumerate(subjects)],
                                    "subjects string, location string, ad_date string").selectExpr("subjects", "location", "date(ad_date) ad_date")
    posts = spark.createDataFrame([(t, m, "2016-10-01") for t in texts for m in ("M", "N", " ", None)],
                                  "text string, dma_name string, date string").selectExpr("text", "dma_name", "date(date) date")
    expected = plain_echo([r.asDict() for r in airings.collect()], [r.asDict() for r in posts.collect()])
    assert_same_rows(subject_echo(airings, posts).collect(), expected, COLUMNS)
    empty = subject_echo(airings, posts.limit(0)).collect()
    assert len(empty) == len(expected) and all(r["other_posts"] == 0 and r["other_share"] is None for r in empty)


def test_all_phrases_in_one_search(spark):
    posts = spark.createDataFrame([(1, "one two three"), (1, "two")], "k int, text string")
    phrases = spark.createDataFrame([("two",), ("two three",), ("two",), ("four",)], "phrase string")
    assert {tuple(r) for r in phrase_mentions(posts, phrases, ["k"]).collect()} == {(1, "two", 2), (1, "two three", 1)}


def test_posts_are_never_broadcast(spark, capsys):
    posts = spark.range(10).selectExpr("id AS k", "concat('one two ', id) AS text")
    phrases = spark.range(10_000).selectExpr("concat('subject ', id) AS phrase")
    phrase_mentions(posts, phrases, ["k"]).explain()
    plan = capsys.readouterr().out
    assert "Inner, BuildRight" in plan and "BuildLeft" not in plan
