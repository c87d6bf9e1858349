"""The stages from documents to tokens on small made-up tables with odd rows."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

import corpus_pipeline as pipeline
from adpulse.session import checkpoint_root

# Clashing names on purpose: the stages use such columns themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, times int, copy string, removed_lines int"


def prose(seed: int, lines: int = 12) -> str:
    """Invented sentences, one to a line."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 8)))
    return "\n".join(" ".join(word() for _ in range(11)) + "." for _ in range(lines))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "aa", s, None if t is None else len(t), 7, "x", 9) for i, t, s in rows], DOCS)


@pytest.fixture()
def folder(spark, scratch_dir):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_quality_stage_keeps_rows_without_an_id(spark, folder):
    docs = table(spark, [(1, prose(1), "a"), (None, prose(2), None), (3, "too short", "a"), (4, None, "b")])
    kept = pipeline.keep_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, None}


def test_quality_stage_judges_each_row(spark, folder):
    docs = table(spark, [(None, prose(2), "a"), (None, "too short", "a"), (7, prose(3), "a"), (7, "short", "a")])
    assert {r["text"] for r in pipeline.keep_quality(spark, docs, folder).collect()} == {prose(2), prose(3)}


def test_line_stage_updates_the_length(spark, folder):
    shared = prose(1, 1)
    docs = table(spark, [(1, prose(2) + "\n" + shared, "a"), (2, shared + "\n" + prose(3), "a"), (3, shared, "a"), (4, None, "a")])
    kept = {r["doc_id"]: r for r in pipeline.drop_repeated_lines(spark, docs, folder).collect()}
    assert set(kept) == {1, 2, 4}
    assert kept[2]["text"] == prose(3)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in kept.values())


def test_line_stage_drops_whole_copies(spark, folder):
    text = f"Menu\n{prose(1)}\nRead more"
    kept = pipeline.drop_repeated_lines(spark, table(spark, [(1, text, "a"), (2, text, "b")]), folder).collect()
    assert [(r["doc_id"], r["text"]) for r in kept] == [(1, text)]


def test_near_copies_leave_no_fragments(spark, folder):
    lines = prose(1).split("\n")
    near = "\n".join([*lines[:5], prose(2, 1), *lines[6:]])
    docs = table(spark, [(1, prose(1), "a"), (2, near, "a"), (3, f"{lines[0]}\n{prose(3)}", "a")])
    kept = {r["doc_id"]: r["text"] for r in pipeline.drop_repeated_lines(spark, docs, folder).collect()}
    assert kept == {1: prose(1), 3: prose(3)}


def test_one_document_of_each_group_stays(spark, folder):
    docs = table(spark, [(5, prose(1), "a"), (2, prose(1), "b"), (9, prose(2), "a"), (None, prose(3), "a")])
    assert {r["doc_id"] for r in pipeline.drop_near_duplicates(spark, docs, folder).collect()} == {2, 9, None}


def test_near_duplicate_stage_decides_by_row(spark, folder):
    rows = [(None, prose(1), "a"), (None, prose(2), "a"), (None, prose(2), "b"), (4, prose(1), "a"),
            (5, prose(3), "a"), (5, prose(3), "a"), (5, prose(4), "a")]
    kept = pipeline.drop_near_duplicates(spark, table(spark, rows), folder).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, prose(2)), (4, prose(1)), (5, prose(3)), (5, prose(4))])


def test_mixture_repeats_documents(spark, folder):
    docs = table(spark, [(i, prose(i), s) for i, s in enumerate("aaaabbbb")] + [(None, prose(9), None)])
    mixed = pipeline.mix_sources(spark, docs, folder)
    rows = mixed.collect()
    assert mixed.columns == docs.columns
    assert {(r["times"], r["copy"]) for r in rows} == {(7, "x")}
    assert sum(r["source"] is None for r in rows) == 3
    assert sum(r["source"] == "b" for r in rows) > sum(r["source"] == "a" for r in rows)


def test_whole_run(spark, folder):
    rows = [(i, prose(i), "ab"[i % 2]) for i in range(20)] + [(50, prose(3), "a"), (51, None, "a"), (52, "", None)]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("*-*"))
    found = {r["doc_id"]: r for r in pipeline.run(spark, folder).collect()}
    made = {p.name.split("-")[0] for p in set(root.glob("*-*")) - before if p.name.split("-")[0] in ("stored", "corpus")}
    assert made == {"corpus"} and len(set(root.glob("corpus-*")) - before) == 1
    assert found and set(found) <= set(range(20))
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in found.values())


def test_no_documents(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert pipeline.run(spark, folder).count() == 0
