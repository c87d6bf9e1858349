"""Quality rules: word statistics of a text, and a content or boilerplate label for each line."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.crf import fit, forward_backward, viterbi
from adpulse.llm.sampling import labelled_sample
from adpulse.llm.workers import ready_workers

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
BOILERPLATE, CONTENT = 0, 1
BATCH_LINES = 50_000


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that stand in a window of three words which occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = until = 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered += at + 3 - max(at, until)
            until = at + 3
    return covered


def line_features(line: bytes, words: int, repeated: bool) -> list[float]:
    """What tells content from boilerplate: length, symbols, capitals, digits, repetition."""
    size = len(line)
    count = lambda chars: size - len(line.translate(None, chars))
    return [1.0, min(words, 40) / 40, float(words < 4), min(1.0, 4 * count(SYMBOLS) / size),
            min(1.0, 2 * count(CAPITALS) / size), min(1.0, 4 * count(DIGITS) / size),
            min(1.0, 4 * count(b"!") / size), float(line.rstrip().endswith((b".", b"?", b"\""))), float(repeated)]


N_FEATURES = len(line_features(b"-", 1, False))


@dataclass
class TextFacts:
    """Counts over a whole text, and the features and word count of each line with a word."""

    counts: tuple[int, int, int, int, int]  # n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    features: list[list[float]]
    line_words: list[int]

    @classmethod
    def of(cls, text: str | None) -> TextFacts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.split()
        features, line_words, seen, copies = [], [], set(), 0
        for line in raw.split(b"\n"):
            n = len(line.split())
            if n:
                repeated = line in seen
                copies += repeated
                seen.add(line)
                features.append(line_features(line, n, repeated))
                line_words.append(n)
        spaces = len(raw) - len(raw.translate(None, SPACES))
        symbols = len(raw) - len(raw.translate(None, SYMBOLS))
        return cls((len(words), len(text or "") - spaces, symbols, copies, repeated_words(words)), features, line_words)

    @property
    def failed(self) -> bool:
        n_words, repeated = self.counts[0], self.counts[4]
        return n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words


@dataclass
class LineModel:
    weights: np.ndarray
    moves: np.ndarray

    def content_share(self, facts: Sequence[TextFacts]) -> list[float]:
        """The share of each text's words that stand in content lines (0 without words)."""
        lengths = np.array([len(f.features) for f in facts], dtype=np.int64)
        if not lengths.sum():
            return [0.0] * len(facts)
        rows = np.array([row for f in facts for row in f.features])
        label = viterbi(rows @ self.weights, self.moves, lengths)
        words = np.array([n for f in facts for n in f.line_words], dtype=np.float64)
        text = np.repeat(np.arange(len(facts)), lengths)
        content = np.bincount(text, words * (label == CONTENT), len(facts))
        return (content / np.maximum(np.bincount(text, words, len(facts)), 1)).tolist()


def train(good: Sequence[str], bad: Sequence[str]) -> LineModel:
    """A line model from texts judged good and bad as a whole.

    Bad texts also hold content lines.  A first model without moves between lines tells
    which of their lines look like those of good texts; the random field is then fitted
    with these lines as content and the others as boilerplate.  Without texts of both
    kinds every line is content.
    """
    facts = [TextFacts.of(t) for t in [*good, *bad]]
    lengths = np.array([len(f.features) for f in facts], dtype=np.int64)
    split = int(lengths[:len(good)].sum())
    weights = np.zeros((N_FEATURES, 2))
    if not split or split == lengths.sum():
        weights[0, CONTENT] = 1.0
        return LineModel(weights, np.zeros((2, 2)))
    rows = np.array([row for f in facts for row in f.features])
    labels = np.where(np.arange(len(rows)) < split, CONTENT, BOILERPLATE)
    single, _ = fit(lambda w: rows @ w, lambda e: rows.T @ e, weights, labels, np.ones(len(rows), dtype=np.int64),
                    rounds=200, chained=False)
    chance, _ = forward_backward(rows @ single, np.zeros((2, 2)), np.ones(len(rows), dtype=np.int64))
    labels[split:] = chance[split:, CONTENT] > 0.5
    return LineModel(*fit(lambda w: rows @ w, lambda e: rows.T @ e, single, labels, lengths, rounds=200))


def judge(docs: DataFrame, labels: DataFrame, per_label: int = 300, passed_on: Sequence[str] = ()) -> DataFrame:
    """Quality facts and the verdict for every row of ``docs`` (``doc_id``, ``text``):
    ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    content_share, kept)``, with the columns of ``docs`` named in ``passed_on`` before ``kept``.

    A text fails outright with fewer than 50 words, or if more than half of its words
    stand in three-word windows that occur twice or more.  Otherwise a linear-chain
    conditional random field labels its lines as content or boilerplate (the best path by
    Viterbi), and it is kept if at least half of its words stand in content lines.

    The field is fitted on about ``per_label`` texts of each value (0 and 1) of ``quality`` in
    ``labels`` (``doc_id``, ``quality``).  Null and empty texts have no words and fail.
    """
    known = docs.select("doc_id", "text").join(
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct(), "doc_id")
    chosen = labelled_sample(labels.where(F.col("quality").isin(0, 1)), "quality", "doc_id", per_label, ["doc_id"])
    wanted = [r["doc_id"] for r in chosen if r["doc_id"] is not None]
    sample = sorted((r["quality"], r["text"] or "") for r in known.where(F.col("doc_id").isin(wanted)).collect()) if wanted else []
    model = train([t for q, t in sample if q == 1], [t for q, t in sample if q == 0])
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share",
             *passed_on]

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, facts, lines = 0, [], 0
            for at, value in enumerate(batch.column(1), 1):
                facts.append(TextFacts.of(value.as_py()))
                lines += len(facts[-1].features)
                if lines >= BATCH_LINES or at == batch.num_rows:
                    counts = zip(*(f.counts for f in facts))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(facts)), *[pa.array(c, pa.int64()) for c in counts],
                         pa.array([f.failed for f in facts]), pa.array(model.content_share(facts), pa.float64()),
                         *[c.slice(start, len(facts)) for c in batch.columns[2:]]], names=names)
                    start, facts, lines = at, [], 0

    ready_workers(docs.sparkSession)
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, content_share double"
              + "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in passed_on))
    return docs.select("doc_id", "text", *passed_on).mapInArrow(verdicts, schema).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE))
