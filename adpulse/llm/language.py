"""Language identification: a conditional random field labels every word of a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.crf import fit, forward_backward
from adpulse.llm.sampling import labelled_sample
from adpulse.llm.workers import ready_workers

UNKNOWN = "und"
TABLE_BITS = 16
SENTENCE_ENDS = [ord(c) for c in ".!?\n"]
BATCH_CHARS = 2_000_000


@lru_cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


@dataclass
class Words:
    """The words (runs of letters) of several texts, with hashed features.

    ``grams`` has the 2- and 3-letter sequences around each letter, word edges included;
    ``parts`` has each word's first and last letters (affixes) and the word itself, whose
    weight acts as a learned lexicon entry.  ``first`` is each word's first letter in
    ``grams``, ``text`` the text of each word and ``sentences`` the words in each sentence.
    """

    grams: np.ndarray
    parts: np.ndarray
    first: np.ndarray
    text: np.ndarray
    sentences: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        codes = np.frombuffer("\n".join(texts).lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.array([len(t.lower()) + 1 for t in texts], dtype=np.int64)
        is_letter = letters()[codes]
        at = np.flatnonzero(is_letter)
        opens = np.ones(len(at), dtype=bool)
        opens[1:] = np.diff(at) > 1
        first = np.flatnonzero(opens)
        here = codes[at].astype(np.uint64)
        before = np.where(opens, 0, np.roll(here, 1))
        closes = np.roll(opens, -1)
        after = np.where(closes, 0, np.roll(here, -1))
        grams = np.stack([_slot(1, here, after), _slot(2, before, here, after)], axis=1)
        last = np.append(first[1:], len(at)) - 1 if len(first) else first
        parts = []
        for size in (2, 3):
            inside = np.minimum(first + size - 1, last)
            parts.append(_slot(2 + size, *[here[np.minimum(first + k, inside)] for k in range(size)]))
            inside = np.maximum(last - size + 1, first)
            parts.append(_slot(5 + size, *[here[np.maximum(last - k, inside)] for k in range(size)]))
        if len(first):
            place = np.arange(len(at)) - np.repeat(first, last - first + 1)
            whole = np.add.reduceat(_mixed(here + (place.astype(np.uint64) << np.uint64(24))), first)
            parts.append(_slot(9, whole))
        ends = np.cumsum(np.isin(codes, SENTENCE_ENDS))[at[first]] if len(first) else first
        _, sentences = np.unique(ends, return_counts=True)
        return cls(grams, np.stack(parts, axis=1), first,
                   np.searchsorted(np.cumsum(lengths), at[first], side="right"), sentences)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.first):
            return np.zeros((0, weights.shape[1]))
        spelling = weights[self.grams[:, 0]] + weights[self.grams[:, 1]]
        return np.add.reduceat(spelling, self.first, axis=0) + weights[self.parts].sum(axis=1)

    def gradient(self, errors: np.ndarray, size: int) -> np.ndarray:
        letters_of = np.diff(np.append(self.first, len(self.grams)))
        out = np.empty((size, errors.shape[1]))
        for label in range(errors.shape[1]):
            spread = np.repeat(errors[:, label], letters_of)
            out[:, label] = sum(np.bincount(column, spread, size) for column in self.grams.T)
            out[:, label] += sum(np.bincount(column, errors[:, label], size) for column in self.parts.T)
        return out


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _slot(kind: int, *codes: np.ndarray) -> np.ndarray:
    """Feature number of a kind of feature and its letters."""
    value = np.full(len(codes[0]), kind, dtype=np.uint64)
    for code in codes:
        value = _mixed(value * np.uint64(0x100000001B3) + code)
    return (value >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def label(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """The language of most word probability in each text, and its share."""
        words = Words.of(texts)
        found = [(UNKNOWN, 0.0)] * len(texts)
        if not self.languages or not len(words.first):
            return found
        chance, _ = forward_backward(words.scores(self.weights), self.moves, words.sentences)
        begins = np.flatnonzero(np.diff(words.text, prepend=-1))
        share = np.add.reduceat(chance, begins, axis=0)
        share /= share.sum(axis=1, keepdims=True)
        for text, row in zip(words.text[begins], share):
            best = int(row.argmax())
            found[text] = (self.languages[best], float(min(row[best], 1.0)))
        return found


def train(examples: Sequence[tuple[str, str]], rounds: int = 25) -> LanguageModel:
    """A model from ``(text, language)`` examples.

    So that moves between languages are learned for mixed texts, the model is fitted on
    the examples' sentences dealt in turn from all languages and joined in runs.
    """
    languages = sorted({lang for _, lang in examples})
    weights = np.zeros((1 << TABLE_BITS, len(languages)))
    if not languages:
        return LanguageModel([], weights, np.zeros((0, 0)))
    words = Words.of([text for text, _ in examples])
    number = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([number[lang] for _, lang in examples], dtype=np.int64)[words.text]
    # Sentences in an order that mixes languages, three to a sequence.
    starts = np.cumsum(words.sentences) - words.sentences
    order = np.random.default_rng(0).permutation(len(starts))
    rows = np.concatenate([np.arange(starts[i], starts[i] + words.sentences[i]) for i in order]) if len(order) else order
    lengths = np.add.reduceat(words.sentences[order], np.arange(0, len(order), 3)) if len(order) else order

    def spread(errors: np.ndarray) -> np.ndarray:
        placed = np.empty_like(errors)
        placed[rows] = errors
        return words.gradient(placed, len(weights))

    weights, moves = fit(lambda w: words.scores(w)[rows], spread, weights, labels[rows], lengths, rounds)
    return LanguageModel(languages, weights.astype(np.float32), moves)


def identify(docs: DataFrame, labelled: DataFrame, per_language: int = 100) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs`` (``doc_id``, ``text``).

    A linear-chain conditional random field labels the words of each sentence from their
    affixes, letter sequences and a learned lexicon; forward-backward gives each word's
    language probabilities.  A text's language is the one with the largest mean
    probability, which is the ``score``; mixed texts therefore score lower.

    The model is fitted on about ``per_language`` texts of each language of ``labelled``
    (``doc_id``, ``text``, ``lang``; nulls are skipped).  Null texts and texts without a letter are
    ``und`` with score 0, as is every text when there is nothing to learn from.
    """
    sample = labelled_sample(labelled.where(F.col("text").isNotNull()), "lang", "doc_id", per_language, ["text", "lang"])
    model = train([(r["text"], r["lang"]) for r in sample])

    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, float]] = []
            texts, held = [], 0
            for value in batch.column(1):
                texts.append(value.as_py() or "")
                held += len(texts[-1])
                if held > BATCH_CHARS:
                    found += model.label(texts)
                    texts, held = [], 0
            found += model.label(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    ready_workers(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(labels, "doc_id long, lang_pred string, score double")
