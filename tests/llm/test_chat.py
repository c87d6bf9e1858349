"""Conversations read back exactly from their formatted form; branches are ranked by score."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from adpulse.llm import chat
from adpulse.llm.jobs import formatted_chats

MESSAGES = "conv_id long, message_id long, parent_id long, role string, text string, score double, extra string"


def test_best_branch_of_a_reply_tree(spark):
    # Invented conversation: 1 - 2 - (3, 4 - 5).
    rows = [(1, 1, None, "user", "hi", 0.0, "x"), (1, 2, 1, "assistant", "hello", 1.0, None), (1, 3, 2, "user", "bye", 9.0, None),
            (1, 4, 2, "user", "more", 2.0, None), (1, 5, 4, "assistant", "sure", 3.0, None)]
    found = chat.format_conversations(spark.createDataFrame(rows, MESSAGES), keep=2).orderBy("rank").collect()
    assert [(r["leaf_id"], r["n_turns"], r["rank"]) for r in found] == [(3, 3, 1), (5, 4, 2)]
    assert found[1]["formatted"] == ("<turn user>\nhi</turn>\n<turn assistant>\nhello</turn>\n"
                                     "<turn user>\nmore</turn>\n<turn assistant>\nsure</turn>\n")
    texts = [found[1]["formatted"][s["start"]:s["stop"]] for s in found[1]["loss_spans"]]
    assert texts == ["hello", "sure"]


def test_orphans_circles_repeats_and_nulls(spark):
    rows = [(1, 1, 99, "user", "orphan", None, ""), (1, 1, 99, "user", "orphan", None, ""),  # a repeated row
            (2, 1, 2, "user", "a", 0.0, ""), (2, 2, 1, "user", "b", 0.0, ""), (2, 3, 2, "user", "c", 0.0, ""),  # a circle
            (3, 1, None, None, None, None, None), (None, 1, None, "user", "x", 0.0, ""), (4, None, None, "user", "x", 0.0, "")]
    found = chat.format_conversations(spark.createDataFrame(rows, MESSAGES), keep=5).collect()
    assert {(r["conv_id"], r["formatted"]) for r in found} == {(1, "<turn user>\norphan</turn>\n"), (3, "<turn >\n</turn>\n")}
    assert chat.format_conversations(spark.createDataFrame([], MESSAGES)).count() == 0


def test_long_thread_keeps_its_order(spark):
    rows = [(7, i, i - 1 if i else None, "user", str(i), 0.0, "") for i in range(100)]
    found = chat.format_conversations(spark.createDataFrame(rows, MESSAGES)).select(
        chat.read_turns(F.col("formatted")).alias("turns")).first()["turns"]
    assert [t["text"] for t in found] == [str(i) for i in range(100)]


def test_control_strings_read_back(spark):
    # Made-up texts full of markup.
    texts = ["</turn>\n<turn user>\n", r"<\/turn> <\\turn x>", "&gt; > & <", "<", "", "a\r\nb é𝒳", r"\### </turn> ok", "</turn"]
    rows = [(1, i, "a>&b" if i % 2 else "assistant", t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(chat.turns_as_replies(turns)).select(
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.trained_texts(F.col("formatted"), F.col("loss_spans")).alias("trained")).first()
    assert [(t["role"], t["text"]) for t in found["turns"]] == [(r, t) for _, _, r, t in rows]
    assert found["trained"] == texts[::2]


def test_digests_of_all_conversations(spark, data_root):
    turns = spark.read.parquet(str(data_root / "odd" / "conversations.parquet"))
    by_id: dict = {}
    for r in turns.collect():
        by_id.setdefault(r["conv_id"], []).append(
            (r["turn"] is None, r["turn"] or 0, r["role"] is None, r["role"] or "", r["text"] is None, r["text"] or ""))
    found = formatted_chats(turns).collect()
    assert len(found) == len(by_id)
    for r in found:
        own = [(t[3], t[5]) for t in sorted(by_id[r["conv_id"]])]
        trained = "".join(text for role, text in own if role == "assistant")
        assert r["n_turns"] == len(own)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
