"""Benchmark decontamination by shared word shingles.

A passage that is similar to a benchmark item shares most of the item's
shingles, so every such passage has some of them at the item's own distances.
An index of all shingles of the items finds these places, however the rest of
the passage was edited. Each place is then verified by the exact weighted share
of the item's shingles around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.texts import from_texts, portions, shingle_hashes, word_hashes

SHINGLE = 5

#: Items of fewer words occur by chance in clean documents and are not searched for.
LEAST_WORDS = 5

#: The benchmark is searched for in portions of about so many items, one pass over the documents each.
ITEMS_PER_PASS = 2000


def _matches(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places at which ``values`` and the sorted ``keys`` are equal."""
    first, last = np.searchsorted(keys, values, "left"), np.searchsorted(keys, values, "right")
    n = last - first
    return np.repeat(np.arange(len(values)), n), np.repeat(last - np.cumsum(n), n) + np.arange(n.sum())


@dataclass
class Index:
    """Benchmark items ready to be searched for."""

    ids: list[int]
    runs: list[np.ndarray]  # each item's shingles in order
    shingles: list[np.ndarray]  # the different ones, sorted
    weights: list[np.ndarray]
    sizes: list[int]

    def __post_init__(self) -> None:
        keys = np.concatenate(self.shingles)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.items = np.repeat(np.arange(len(self.ids)), [len(x) for x in self.shingles])[order]
        self.shares = np.concatenate([w / w.sum() for w in self.weights])[order]

    def search(self, text: str | None, threshold: float) -> dict[int, tuple[float, int]]:
        """Similarity and first word of the best passage for each item that is in the text."""
        words = word_hashes(text)
        found: dict[int, tuple[float, int]] = {}
        if len(words) < LEAST_WORDS:
            return found
        runs = shingle_hashes(words, SHINGLE)
        places = np.flatnonzero(self.keys[np.searchsorted(self.keys, runs).clip(max=len(self.keys) - 1)] == runs)
        _, known = _matches(np.unique(runs[places]), self.keys)
        present = np.bincount(self.items[known], self.shares[known], len(self.ids))
        for item in np.flatnonzero(present >= threshold - 1e-9):
            order = np.argsort(self.runs[item], kind="stable")
            at, offset = _matches(runs[places], self.runs[item][order])
            starts, hits = np.unique(np.maximum(places[at] - order[offset], 0), return_counts=True)
            best = (0.0, 0)
            for start in starts[np.argsort(-hits, kind="stable")]:  # where most shingles agree comes first
                share = self._share(words, item, int(start))
                if share > best[0]:
                    best = (share, int(start))
                if share >= 1:
                    break
            if best[0] >= threshold:
                found[self.ids[item]] = best
        return found

    def _share(self, words: np.ndarray, item: int, start: int) -> float:
        """The weighted share of an item's shingles in the passage at ``start``, a tenth wider than the item."""
        slack = 2 + self.sizes[item] // 10
        passage = shingle_hashes(words[max(0, start - slack) : start + self.sizes[item] + slack], SHINGLE)
        weights = self.weights[item]
        return float(weights[np.isin(self.shingles[item], passage)].sum() / weights.sum())


def build_index(items: pd.DataFrame) -> Index | None:
    """Index items (item_id, text). A shingle weighs less the more items share it. None if no item is long enough."""
    words = [(i, w) for i, t in zip(items["item_id"], items["text"]) if len(w := word_hashes(t)) >= LEAST_WORDS]
    if not words:
        return None
    runs = [shingle_hashes(w, SHINGLE) for _, w in words]
    shingles = [np.unique(r) for r in runs]
    values, items_with = np.unique(np.concatenate(shingles), return_counts=True)
    weights = [1 / (1 + np.log(items_with[np.searchsorted(values, s)])) for s in shingles]
    return Index([i for i, _ in words], runs, shingles, weights, [len(w) for _, w in words])


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """The benchmark's indexes, each small enough to be sent to every task."""
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text")
    passes = 1 + items.count() // ITEMS_PER_PASS
    for k in range(passes):
        index = build_index(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toPandas())
        if index:
            yield index


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, item_id, similarity and first_word of each benchmark item that a document contains.

    One row per document and item, for the best passage. Null and short texts
    contain none, nor does any text if the benchmark is empty.
    """
    schema = "doc_id long, item_id long, similarity double, first_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark):

        def search(texts: list[str | None], index: Index = index) -> list[tuple]:
            return [([(i, *x) for i, x in index.search(t, threshold).items()],) for t in texts]

        leaks = from_texts(docs, search, "leaks array<struct<item_id:long,similarity:double,first_word:long>>")
        found = found.unionByName(leaks.select("doc_id", F.inline("leaks")))
    return found


def remove_leaked(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay."""
    for index in _indexes(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches):
                yield batch.filter(pa.array([not index.search(t, threshold) for t in batch.column("text").to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
