"""A linear-chain conditional random field over many short sequences at once.

Sequences lie one after another in the rows of a score matrix (one column per label);
``lengths`` says how long each is.  A pass steps through all sequences together, so its
Python steps number as the longest sequence, not as the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass
class Steps:
    """Rows of each step: ``rows[t]`` are the t-th rows of all sequences longer than t, longest
    sequence first, so that every step's sequences lead those of the step before."""

    rows: list[np.ndarray]

    @classmethod
    def of(cls, lengths: np.ndarray) -> Steps:
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        longest = int(lengths.max(initial=0))
        alive = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
        return cls([starts[:n] + t for t, n in enumerate(alive)])


def _scaled(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's label probabilities, and the expected number of moves between labels."""
    local, move = _scaled(scores), np.exp(moves)
    steps = Steps.of(lengths).rows
    ahead, back = np.ones_like(local), np.ones_like(local)
    for t, rows in enumerate(steps):
        seen = local[rows] if t == 0 else local[rows] * (ahead[steps[t - 1][:len(rows)]] @ move)
        ahead[rows] = seen / seen.sum(axis=1, keepdims=True)
    for t in range(len(steps) - 2, -1, -1):
        after = steps[t + 1]
        seen = (local[after] * back[after]) @ move.T
        back[steps[t][:len(after)]] = seen / seen.sum(axis=1, keepdims=True)
    chance = ahead * back
    chance /= chance.sum(axis=1, keepdims=True)
    follows = np.ones(len(local), dtype=bool)
    follows[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    to = np.flatnonzero(follows)
    pairs = ahead[to - 1][:, :, None] * move[None] * (local[to] * back[to])[:, None, :]
    return chance, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def viterbi(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each row's label on the best path through its sequence; ties go to the first label."""
    steps = Steps.of(lengths).rows
    best, came = scores.astype(np.float64), np.zeros(scores.shape, dtype=np.int64)
    for t in range(1, len(steps)):
        rows = steps[t]
        options = best[steps[t - 1][:len(rows)]][:, :, None] + moves[None]
        came[rows] = options.argmax(axis=1)
        best[rows] += options.max(axis=1)
    label = best.argmax(axis=1)
    for t in range(len(steps) - 1, 0, -1):
        rows = steps[t]
        label[steps[t - 1][:len(rows)]] = came[rows, label[rows]]
    return label


def fit(score: Callable[[np.ndarray], np.ndarray], spread: Callable[[np.ndarray], np.ndarray], weights: np.ndarray,
        labels: np.ndarray, lengths: np.ndarray, rounds: int = 30, rate: float = 0.5,
        decay: float = 1e-4, chained: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and moves between labels that make ``labels`` most likely.

    ``score`` turns feature weights into row scores and ``spread`` turns row errors into a
    gradient of the weights, so callers choose how features are stored.  Each round
    follows the gradient over all rows with a step per weight that shrinks as the weight
    has moved (AdaGrad).  Without ``chained``, moves stay at zero and rows are independent.
    """
    count = weights.shape[1]
    moves = np.zeros((count, count))
    if not len(labels):
        return weights, moves
    wanted = np.eye(count)[labels]
    inner = np.ones(len(labels), dtype=bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    to = np.flatnonzero(inner)
    seen = np.zeros((count, count))
    np.add.at(seen, (labels[to - 1], labels[to]), 1)
    past, past_moves = np.full(weights.shape, 1e-8), np.full(moves.shape, 1e-8)
    for _ in range(rounds):
        chance, expected = forward_backward(score(weights), moves, lengths)
        slope = spread(wanted - chance) / len(labels) - decay * weights
        past += slope ** 2
        weights = weights + rate * slope / np.sqrt(past)
        if chained:
            slope = (seen - expected) / max(len(to), 1) - decay * moves
            past_moves += slope ** 2
            moves = moves + rate * slope / np.sqrt(past_moves)
    return weights, moves
