"""Alignment of two tokenizers: which tokens of one cover which tokens of the other."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.bpe import SPLIT
from adpulse.llm.storing import stored
from adpulse.llm.workers import ready_workers

BATCH_BYTES = 1 << 20  # text aligned at once
COMMON_PAIRS = 1 << 20  # at most so many pairs are sent to every task


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable Latin-1
    characters for themselves, and those from U+0100 on for the other bytes in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Pair:
    """A byte-level BPE (``tokenizers`` JSON) as A and a ``sentencepiece`` model as B, with the
    bytes of their tokens and the text that lists each token before each separator."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        of = byte_characters()
        vocab = json.loads(byte_level)["model"]["vocab"]
        ranks = {bytes(of[c] for c in token): i for token, i in vocab.items()}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [self.piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], dtype=np.int64) for side in (self.a_bytes, self.b_bytes))
        self.listed = [f"{i}{after}" for side, last in ((self.a_bytes, "|"), (self.b_bytes, ";")) for after in (",", last) for i in range(len(side))]

    def piece(self, number: int) -> bytes:
        text = self.b.id_to_piece(number)
        return bytes([int(text[1:-1], 16)]) if self.b.is_byte(number) else text.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of both sides; none for empty texts and for those that a side alters."""
        none = np.zeros(0, dtype=np.int64)
        a, b = [], []
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1)):
            spaced = f" {text}".encode()
            same = text and b"".join(map(self.b_bytes.__getitem__, ids)) == spaced
            # A's tokens are cut from the text's own bytes, so they spell it if none is missing.
            a_ids = self.a.encode_to_numpy(f" {text}").astype(np.int64) if same else none
            same = same and self.a_sizes[a_ids].sum() == len(spaced)
            a.append(a_ids if same else none)
            b.append(np.array(ids, dtype=np.int64) if same else none)
        return a, b


@lru_cache(maxsize=2)
def pair_of(byte_level: bytes, pieces: bytes) -> Pair:
    """One pair of tokenizers per worker process."""
    return Pair(byte_level, pieces)


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token, the token of the other side that covers its start.

    ``start`` goes on counting from document to document and is the key of both place and
    document: a document's first tokens start together, so no match reaches beyond them.
    """
    return pd.merge_asof(tokens[["start"]], others[["start", "token"]], on="start")["token"].to_numpy()


def align(pair: Pair, a_lists: list[np.ndarray], b_lists: list[np.ndarray]) -> tuple[pa.Array, ...]:
    """Groups (as text), numbers of groups and links, and distinct linked id pairs with how
    often each occurs, for every document."""
    docs = np.arange(len(a_lists) + 1)
    frames, ids = [], []
    for lists, sizes in ((a_lists, pair.a_sizes), (b_lists, pair.b_sizes)):
        own = np.concatenate(lists)
        ends = np.cumsum(sizes[own])
        frames.append(pd.DataFrame({"start": ends - sizes[own], "doc": np.repeat(docs[:-1], [len(x) for x in lists]), "token": np.arange(len(own))}))
        ids.append(own)
    (a, b), (a_ids, b_ids) = frames, ids
    b_over, a_over = covering(a, b), covering(b, a)
    a_start, b_start, a_doc, b_doc = (f[c].to_numpy() for c in ("start", "doc") for f in (a, b))
    # Tokens that start together start a group: those before them end together.
    a_opens, b_opens = b_start[b_over] == a_start, a_start[a_over] == b_start
    first = np.concatenate([a_ids * len(pair.b_bytes) + b_ids[b_over], (a_ids[a_over] * len(pair.b_bytes) + b_ids)[~b_opens]])
    owner = np.concatenate([a_doc, b_doc[~b_opens]])
    space = len(pair.a_bytes) * len(pair.b_bytes)
    distinct, times = np.unique(owner * space + first, return_counts=True)
    ends = pa.array(np.searchsorted(distinct, docs * space).astype(np.int32))
    pairs = pa.ListArray.from_arrays(ends, pa.array(distinct % space))
    times = pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))

    a_first, b_first = (np.append(np.flatnonzero(x), len(x)) for x in (a_opens, b_opens))
    a_group, b_group = np.cumsum(a_opens) - 1, np.cumsum(b_opens) - 1
    text = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
    a_last, b_last = (np.append(x[1:], True)[:len(x)] for x in (a_opens, b_opens))
    text[np.arange(len(a_ids)) + b_first[a_group]] = a_ids + a_last * len(pair.a_bytes)
    text[np.arange(len(b_ids)) + a_first[b_group + 1]] = b_ids + b_last * len(pair.b_bytes) + 2 * len(pair.a_bytes)
    names = list(map(pair.listed.__getitem__, text.tolist()))
    at = np.cumsum([0, *(len(x) + len(y) for x, y in zip(a_lists, b_lists))]).tolist()
    groups = pa.array(["".join(names[i:j])[:-1] for i, j in zip(at, at[1:])], pa.string())
    counts = [pa.array(np.bincount(x, minlength=len(a_lists))) for x in (a_doc[a_opens], owner)]
    return groups, *counts, pairs, times


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """``(doc_id, n_a, n_b, groups, n_groups, n_links, pairs, times)`` for every row of ``docs``
    (``doc_id``, ``text``).

    ``byte_level`` and ``pieces`` are the contents of a byte-level BPE file (JSON) and of a
    ``sentencepiece`` model.  Both encode the text with a space before it.  ``groups`` lists token ids
    between places where tokens of both end, as ``a1,a2|b1;a3|b2,b3``.  Tokens are linked if
    they share a byte; ``pairs`` has each linked pair of ids once (A id times the size of B's
    vocabulary, plus B id), and ``times`` how often it occurs.

    Null and empty texts have no tokens, and neither have texts that a tokenizer does not give back
    byte for byte (such as those with U+2581).  Rows that repeat a ``doc_id`` are aligned each on
    its own; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pair_of(byte_level, pieces)
        for batch in batches:
            sizes = np.cumsum([len(t.as_py() or "") for t in batch.column(1)])
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BATCH_BYTES)))
                part = batch.slice(start, stop - start)
                a, b = pair.encode([t.as_py() or "" for t in part.column(1)])
                groups, n_groups, n_links, pairs, times = align(pair, a, b)
                counts = [pa.array([len(x) for x in side], pa.int64()) for side in (a, b)]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, groups, n_groups, n_links, pairs, times],
                                                 names=["doc_id", "n_a", "n_b", "groups", "n_groups", "n_links", "pairs", "times"])
                start = stop

    ready_workers(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, groups string, n_groups long, n_links long, pairs array<long>, times array<int>")


def score_links(aligned: DataFrame, pieces: bytes) -> DataFrame:
    """``aligned`` without ``pairs`` and ``times``, but with ``n_best`` and ``count_sum``.

    The count of a pair of ids is the number of rows that have it linked; ``count_sum`` adds it
    up over a row's links, and ``n_best`` counts the links whose pair no other pair with the same A
    id exceeds.  Columns that ``aligned`` has besides are kept.

    Pairs are counted with partial sums.  Those in very many rows, ``COMMON_PAIRS`` at most, are
    then joined where the rows lie; only links of rarer pairs are shuffled, so no task
    gets all links of a common pair.
    """
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    counts = stored(links.groupBy("pairs").agg(F.count("*").alias("count")))
    a_id = F.expr(f"pairs div {vocabulary}")
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("count").alias("highest"))
    counts = (counts.join(highest, a_id == F.col("a"))
              .select("pairs", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = F.col("count") > total // COMMON_PAIRS  # the counts of so many pairs add up to the total
    sums = [F.sum(F.col("times") * F.col(c)).alias(c) for c in ("count", "best")]
    near = links.join(F.broadcast(counts.where(common)), "pairs").groupBy("row").agg(*sums)
    rare = (links.join(F.broadcast(counts.where(common).select("pairs")), "pairs", "left_anti")
            .join(counts.where(~common), "pairs").groupBy("row").agg(*sums))
    scores = near.unionByName(rare).groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return (rows.drop("pairs", "times").join(scores, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))
