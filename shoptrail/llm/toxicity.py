"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight and a vector; the score of a text adds its terms'
weights and the products of the vectors of all pairs of its terms, so two terms
that are harmless alone can count together. The machine is fitted on all terms
of a bounded sample of the labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.texts import from_texts, word_hashes

BITS = 20

#: Terms end at white space and at ASCII characters that are neither letters nor digits.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

_STEMS = (4, 5, 6, 7)


def term_buckets(text: str | None) -> np.ndarray:
    """Distinct buckets of the terms of a text, in order: its words, and the stems of longer ones."""
    return np.unique((word_hashes(text, _SEPARATORS, _STEMS) >> np.uint64(64 - BITS)).astype(np.int32))


@dataclass
class ToxicityModel:
    """Place of each bucket among the known terms (-1: none), and the machine's parameters."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, buckets: np.ndarray) -> float:
        """The probability that a text with these terms is toxic."""
        rows = self.place[buckets]
        rows = rows[rows >= 0]
        v = self.vectors[rows]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + float(self.weights[rows].sum()) + pairs, -30, 30))))


def _telling(n: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How far a count in toxic texts is from chance: 1 at ten deviations."""
    return (toxic - n * share) ** 2 / (n * share * (1 - share) + 1) / 100


def _pace(terms: np.ndarray, sizes: np.ndarray, y: np.ndarray, least: float = 0.01, common: float = 0.1) -> np.ndarray:
    """How fast each term learns: fully if its own count in toxic texts, or that of a pair with it, is ten deviations from chance, slowly if it may be chance.

    So the many rare terms can't learn the texts by heart, and terms that tell nothing alone still matter in pairs.
    Pairs are counted among terms that a share ``common`` of the texts have. As each term has many partners, the evidence of pairs is squared.
    """
    n, share = np.bincount(terms), y.mean()
    pace = _telling(n, np.bincount(terms, np.repeat(y, sizes)), share)
    often = np.flatnonzero(n >= common * len(y))
    place = np.full(len(n), -1)
    place[often] = np.arange(len(often))
    both, toxic = np.zeros((2, len(often), len(often)), np.float32)
    ends = np.cumsum(sizes)
    for a in range(0, len(y), 1000):
        size, label = sizes[a : a + 1000], y[a : a + 1000]
        column = place[terms[ends[a] - sizes[a] : ends[a] - sizes[a] + size.sum()]]
        has = np.zeros((len(size), len(often)), np.float32)
        has[np.repeat(np.arange(len(size)), size)[column >= 0], column[column >= 0]] = 1
        both += has.T @ has
        toxic += has[label > 0].T @ has[label > 0]
    if len(often):
        pace[often] = np.maximum(pace[often], _telling(both, toxic, share).max(0) ** 2)
    return np.clip(pace, least, 1)


def _train(terms: np.ndarray, sizes: np.ndarray, y: np.ndarray, pace: np.ndarray, factors: int, epochs: int, rate: float = 0.1, decay: float = 2e-4, batch: int = 256):
    """Minimise the logistic loss of the factorization machine with per-parameter step sizes.

    ``terms`` has the terms of all texts one after another, and ``sizes`` how many each text has.
    ``pace`` scales the steps of each term.
    """
    rng, n = np.random.default_rng(5), len(pace)
    bias, squares_bias = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)), 1e-3
    params = np.hstack([np.zeros((n, 1)), rng.normal(0, 0.02, (n, factors)) * pace[:, None]])  # weight and vector of each term
    squares = np.full(params.shape, 1e-3)
    ends = np.cumsum(sizes)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for rows in np.split(order, range(batch, len(order), batch)):
            of = np.repeat(np.arange(len(rows)), sizes[rows])
            used, at = np.unique(np.concatenate([terms[ends[r] - sizes[r] : ends[r]] for r in rows]), return_inverse=True)
            p = params[used]
            own = p[at]
            sums = np.column_stack([np.bincount(of, x, len(rows)) for x in own.T])
            squared = np.bincount(of, (own[:, 1:] ** 2).sum(1), len(rows))
            logit = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squared)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
            sums[:, 0] = 1
            grad = np.column_stack([np.bincount(at, x, len(used)) for x in (error[:, None] * sums)[of].T])
            grad[:, 1:] -= np.bincount(at, error[of], len(used))[:, None] * p[:, 1:]
            grad += decay * p
            squares[used] += grad**2
            params[used] -= rate * pace[used, None] * grad / np.sqrt(squares[used])
            squares_bias += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(squares_bias)
    return float(bias), params[:, 0].copy(), params[:, 1:].copy()


def _gather(picked: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The place of each bucket among the known terms, the terms of all texts one after another, how many each text has, and its label."""
    found = from_texts(picked, lambda texts: [(term_buckets(t),) for t in texts], "terms array<int>", ("_order", "toxic")).toArrow().sort_by("_order")
    lists = found["terms"].combine_chunks()
    buckets = lists.flatten().to_numpy()
    known = np.zeros(1 << BITS, bool)
    known[buckets] = True
    place = np.where(known, np.cumsum(known) - 1, -1).astype(np.int32)
    return place, place[buckets], lists.value_lengths().to_numpy(), found["toxic"].to_numpy().astype(float)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20000, factors: int = 6, epochs: int = 12) -> ToxicityModel | None:
    """Fit on the (doc_id, text) rows whose doc_id has a non-null ``toxic`` in ``labels``; None if both labels do not occur.

    ``sample`` bounds the documents of the fit, picked by a hash of their id; all their terms count.
    """

    known = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    n, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return None
    order = F.xxhash64("doc_id")
    picked = labelled.filter(F.pmod(order, F.lit(1_000_003)) < 1_000_003 * sample / n)
    place, terms, sizes, y = _gather(picked.withColumn("_order", order))
    return ToxicityModel(place, *_train(terms, sizes, y, _pace(terms, sizes, y), factors, epochs))


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id and score of every row; null and empty texts get the score of a text without known terms, 0 without a model."""
    return from_texts(docs, lambda texts: [(model.score(term_buckets(t)) if model else 0.0,) for t in texts], "score double")
