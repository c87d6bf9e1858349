"""Byte-level BPE by prefix tables: each prefix of a word has one valid last token."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from adpulse.llm.workers import ready_workers


# How texts are split before encoding; each match is encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTION_CHARS = 3
CACHED = 50_000  # entries that a table gets before those not used meanwhile go
SHARED_BYTES = 64  # prefixes up to this length are shared by all pieces
BATCH_ROWS = 500


class Recent(dict):
    """What was used lately, None for any other key.

    After ``CACHED`` new entries, those that were not used since the last time go.  Frequent ones
    stay, so a small table finds nearly as much as one that holds everything.
    """

    def __init__(self):
        super().__init__()
        self.older = {}

    def __missing__(self, key):
        value = self.older.get(key)
        return value if value is None else self.keep(key, value)

    def keep(self, key, value):
        if len(self) >= CACHED:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def forget(self) -> None:
        self.older = {}
        self.clear()


class Encoder:
    """Encodes with the ranks of a ``.tiktoken`` file (base64 token and rank on each line).

    Merging by rank gives every prefix of a piece exactly one encoding, and all but its last
    token is the encoding of a shorter prefix.  So the last token of each prefix is enough: an
    encoding is read backwards from them, and a longer piece only adds entries.  A token can
    be last if it and the token before it do not merge otherwise.  Short prefixes are kept for
    all pieces; those of a long piece are only told by their length, so memory grows with the
    length and not with its square.
    """

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        # How long the tokens are that end in two given bytes; single bytes always come first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.ids:
            lengths.setdefault(token[-2:], {1}).add(len(token))
        self.lengths = {end: sorted(found) for end, found in lengths.items()}
        self.split = regex.compile(SPLIT).findall
        self.last = Recent()  # token by prefix
        self.fit = Recent()  # whether two tokens stay as they are
        self.packed = Recent()  # token ids by word
        size = max(self.tokens) + 1
        self.sizes = np.array([len(self.tokens.get(i, b"")) for i in range(size)], dtype=np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.spelling = np.frombuffer(b"".join(self.tokens.get(i, b"") for i in range(size)), dtype=np.uint8)

    def merged(self, piece: bytes) -> list[int]:
        """The encoding by the definition: merge the neighbours of lowest rank, again and again."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ids.get(a + b, len(self.spelling)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.spelling):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[p] for p in parts]

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` after ``before`` stays as it is (-1: whether it stands alone)."""
        pair = [token] if before < 0 else [before, token]
        return self.fit.keep(before << 32 | token, self.merged(b"".join(self.tokens[t] for t in pair)) == pair)

    def last_token(self, piece: bytes, end: int, last: list[int]) -> int:
        """The last token of the encoding of ``piece[:end]``, from those of shorter prefixes."""
        ids, fit = self.ids, self.fit
        for length in self.lengths.get(piece[max(0, end - 2):end], (1,)):
            start = end - length
            if start < 0:
                break
            token = ids.get(piece[start:end])
            if token is not None:
                before = last[start]
                known = fit[before << 32 | token]
                if known or known is None and self.fits(before, token):
                    return token
        raise ValueError("the vocabulary lacks single bytes")

    def encode_piece(self, piece: bytes) -> list[int]:
        """The token ids of one match of the split pattern."""
        if piece in self.ids:
            return [self.ids[piece]]
        last = [-1]  # by the length of the prefix
        for end in range(1, min(len(piece), SHARED_BYTES) + 1):
            prefix = piece[:end]
            token = self.last[prefix]
            if token is None:
                token = self.last.keep(prefix, self.last_token(piece, end, last))
            last.append(token)
        for end in range(len(last), len(piece) + 1):
            last.append(self.last_token(piece, end, last))
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def pack(self, piece: str) -> bytes:
        packed = np.array(self.encode_piece(piece.encode("utf-8", "replace")), dtype="<i4").tobytes()
        if len(piece) <= SHARED_BYTES:
            self.packed.keep(piece, packed)
        return packed

    def forget(self) -> None:
        """Free the tables of words, prefixes and pairs of tokens."""
        for table in (self.packed, self.last, self.fit):
            table.forget()

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        known = self.packed
        return np.frombuffer(b"".join([known[p] or self.pack(p) for p in self.split(text)]), dtype="<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.begins[ids] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.spelling[at].tobytes()


class EncodedText:
    """A text with its encoding, for appends and edits that re-encode only what they touch."""

    def __init__(self, encoder: Encoder, text: str = ""):
        self.encoder, self.text, self.pieces, self.piece_ids = encoder, "", [], []
        self.append(text)

    @property
    def ids(self) -> list[int]:
        return [i for ids in self.piece_ids for i in ids]

    def append(self, addition: str) -> None:
        self.replace(len(self.text), len(self.text), addition)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of ``text[start:stop]``.

        A piece depends on its own characters, the one after it and at most three from its
        start, so earlier pieces stay; re-splitting ends where a new piece begins at an old
        piece's start behind the edit.
        """
        text = self.text[:start] + new + self.text[stop:]
        keep = begin = 0
        while keep < len(self.pieces) and max(begin + len(self.pieces[keep]) + 1, begin + CONTRACTION_CHARS) <= start:
            begin += len(self.pieces[keep])
            keep += 1
        old_starts, at = {}, begin
        for i in range(keep, len(self.pieces)):
            if at >= stop:
                old_starts[at + len(text) - len(self.text)] = i
            at += len(self.pieces[i])
        pieces, rest, at = [], len(self.pieces), begin
        for match in regex.finditer(SPLIT, text, pos=begin):
            if match.start() in old_starts and match.start() >= start + len(new):
                rest = old_starts[match.start()]
                break
            pieces.append(match.group())
        encoded = [self.encoder.encode_piece(p.encode("utf-8", "replace")) for p in pieces]
        self.pieces[keep:rest], self.piece_ids[keep:rest], self.text = pieces, encoded, text


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(ranks)


def read_ranks(path: str) -> bytes:
    """The content of a vocabulary file, read where the job is started and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs``: the token ids of the whole text, without
    special tokens.

    Null and empty texts have none.  Rows that repeat a ``doc_id`` are encoded each on its own,
    other columns are ignored, and a single word may be as long as a text can be.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                ids = [bpe.encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "ids"])
        bpe.forget()  # the worker process may go on with other work

    ready_workers(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes of the ids (null ids: none)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                texts = [bpe.decode(ids.values.to_numpy() if ids.is_valid else np.zeros(0, dtype=np.int64))
                         for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    ready_workers(encoded.sparkSession)
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
