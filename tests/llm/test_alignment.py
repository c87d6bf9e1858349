"""Token alignment against both public libraries and a comparison of all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm import alignment, jobs


@pytest.fixture(scope="module")
def files() -> list[bytes]:
    return [jobs.vocabulary(name=name) for name in jobs.ALIGNED_VOCABULARIES]


def plain_alignments(texts: list[str | None]) -> list[tuple]:
    """Token counts, groups and linked id pairs of every text."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, jobs.ALIGNED_VOCABULARIES[0]))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, jobs.ALIGNED_VOCABULARIES[1]))
    of = alignment.byte_characters()
    out = []
    for text in texts:
        text = text or ""
        a = [(i, bytes(of[c] for c in a_side.id_to_token(i))) for i in a_side.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[1:-1], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_side.encode(text) for p in [b_side.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            out.append((0, 0, "", 0, Counter()))
            continue
        places = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at := at + len(token)))
            places.append(own)
        common = {end for _, _, end in places[0]} & {end for _, _, end in places[1]}
        groups, start = [], 0
        for end in sorted(common):
            groups.append("|".join(",".join(str(i) for i, s, e in own if start <= s and e <= end) for own in places))
            start = end
        links = Counter((i, j) for i, s, e in places[0] for j, u, v in places[1] if s < v and u < e)
        out.append((len(a), len(b), ";".join(groups), len(groups), links))
    return out


# Made-up texts with control strings, odd spaces and characters that one side alters.
TEXTS = [None, "", "Hello world, the thereof", "  a\n\nb\t<s> <|endoftext|>", "x▁y", "日本語のテキスト ñandú 🎉🎉 ok", "a", "\n",
         "\x00 zero", "<0x41> </s>", "Hello world", "Hello world"]


def test_links_and_counts_match_all_pairs(spark, files, monkeypatch):
    rows = [(i // 2, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    expected = plain_alignments(TEXTS)
    shared = Counter(pair for *_, links in expected for pair in links)
    highest = {}
    for (a, _), n in shared.items():
        highest[a] = max(n, highest.get(a, 0))
    wanted = sorted((doc_id, a, b, groups, n, sum(links.values()), sum(m for p, m in links.items() if shared[p] == highest[p[0]]),
                     sum(m * shared[p] for p, m in links.items())) for (doc_id, *_), (a, b, groups, n, links) in zip(rows, expected))
    columns = ("doc_id", "n_a", "n_b", "groups", "n_groups", "n_links", "n_best", "count_sum")
    for common in (1 << 20, 3):  # with few pairs sent to all tasks, most links are shuffled
        monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
        found = alignment.score_links(alignment.align_tokens(docs, *files), files[1])
        assert sorted(tuple(r[c] for c in columns) for r in found.collect()) == wanted


def test_given_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    found = jobs.aligned_tokens(spark, folder).orderBy("doc_id").collect()
    short = [i for i, d in enumerate(docs) if len(d["text"] or "") < 1500]  # all pairs of long texts take long to compare
    expected = plain_alignments([docs[i]["text"] for i in short])
    assert len(found) == len(docs) and len(short) > 50
    for i, (a, b, groups, n, links) in zip(short, expected):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(found[i][c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")) == (docs[i]["doc_id"], a, b, n, sum(links.values()), digest)


def test_long_text_and_no_documents(spark, files):
    docs = spark.createDataFrame([(1, "la" * 200_000)], "doc_id long, text string")
    row = alignment.align_tokens(docs, *files).first()
    assert row["n_a"] > 0 and row["n_links"] == sum(row["times"])
    assert alignment.score_links(alignment.align_tokens(docs.where(F.lit(False)), *files), files[1]).collect() == []
