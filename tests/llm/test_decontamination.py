"""Benchmark passages against a search for every window at every word."""

from __future__ import annotations

import random
import re

import pytest

from adpulse.llm import decontamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(docs, items, width: int = 10):
    """(doc_id, words, words hit, items) of every document."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - width, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[start:start + width]), set()).add(item)
    sizes, out = sorted({len(w) for w in windows}), []
    for doc_id, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if (owners := windows.get(tuple(words[start:start + size]))) is not None:
                    hit |= set(range(start, start + size))
                    found |= owners
        out.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def found_in(docs, benchmark, **options):
    return sorted(((r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"])
                   for r in decontamination.find_passages(docs, benchmark, **options).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables(spark, data_root, folder):
    docs, benchmark = (spark.read.parquet(str(data_root / folder / f"{t}.parquet")) for t in ("documents", "benchmark"))
    expected = plain_search([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in benchmark.select("item_id", "text").collect()])
    assert found_in(docs, benchmark) == expected
    assert sum(row[2] > 0 for row in expected) > 5
    summed = jobs.benchmark_passages(spark, str(data_root / folder)).where("contaminated").collect()
    assert sorted((r["doc_id"], r["n_hit"], r["n_items"]) for r in summed) == sorted((d, h, len(i)) for d, _, h, i in expected if h)


def test_small_vocabulary_short_items_and_many_passes(spark, monkeypatch):
    chance = random.Random(2)
    text = lambda n: " ".join(chance.choices(["a", "B", "b-c", "é", "7", "zz"], k=n))
    items = [(i // 2 if i % 7 else None, text(chance.choice([1, 3, 5, 12]))) for i in range(12)] + [(90, None), (91, "--"), (92, "")]
    docs = [(i // 2, text(chance.choice([0, 1, 6, 60]))) for i in range(80)] + [(None, None), (5, "?!"), (6, "a b " * 30_000)]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, spans string")
    expected = plain_search(docs, items, width=4)
    assert found_in(frame, benchmark, width=4) == expected
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    monkeypatch.setattr(decontamination, "LOCATED", 1000)
    assert found_in(frame, benchmark, width=4) == expected


def test_touching_spans_are_one(spark):
    docs = spark.createDataFrame([(1, "x a b c d y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b"), (2, "C D")], "item_id long, text string")
    row = decontamination.find_passages(docs, benchmark).first()
    assert [tuple(s) for s in row["spans"]] == [(1, 5)] and row["items"] == ["1", "2"]


def test_empty_tables(spark):
    docs, none = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([(1, "a b")], []))
    items = none.withColumnRenamed("doc_id", "item_id")
    assert found_in(docs, items) == [(1, 2, 0, [])]
    assert found_in(none, spark.createDataFrame([(1, "a b")], "item_id long, text string")) == []
