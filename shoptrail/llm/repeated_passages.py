"""Removal of passages that repeat earlier text, word for word.

A suffix automaton knows every run of words in its reference text. Streaming a
document through it gives, at each word, the longest run ending there that the
reference holds too; where that reaches the least length, the passage is a
repeat. The corpus is far too large for one automaton, and sending each
document through the automata of all shards would take the square of its size.
So shards are cut by content: every window of the least length has an anchor,
the least hash among its short n-grams, which is the same wherever the window
occurs. Windows around an anchor that occurs once in the corpus can't repeat and
are dropped; the others go to the shard of their anchor, in runs that share
it. There each run is streamed through the automaton of all earlier runs, then
added to it. Equal runs are streamed once: all but the first repeat as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shoptrail.llm.texts import portions, sent, shingle_hashes, span_hashes, word_hashes
from shoptrail.session import discard, materialize

#: Words in the n-grams that serve as anchors.
ANCHOR_WORDS = 5

#: Around an anchor in more than so many places, windows go to shards one by one, by their own hash: many different
#: texts may share a common phrase, but equal windows are counted once.
COMMON_ANCHOR = 1000

#: Runs of windows in a shard, about; each holds some thirty words.
SHARD_RUNS = 4000

#: Runs that may be sent to every task, at a few dozen bytes each; more are joined by a shuffle.
MOST_SENT = 4_000_000

_DOC = ("doc_id", "text_hash")


class SuffixAutomaton:
    """All runs of words in the passages added so far."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, following: dict[str, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _target(self, state: int, word: str) -> int:
        """The state of exactly the longest run of ``state`` followed by ``word``, split off from longer ones if need be."""
        found = self.next[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        split = self._state(self.length[state] + 1, self.link[found], dict(self.next[found]))
        self.link[found] = split
        while state != -1 and self.next[state].get(word) == found:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def add(self, words: list[str]) -> None:
        """Add a passage; no run goes across passages."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._target(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state != -1 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state != -1:
                self.link[new] = self._target(state, word)
            last = new

    def matches(self, words: list[str]) -> Iterator[int]:
        """At each word, how many words up to it the longest known run has."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            yield size


def anchored_runs(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text's windows: hash, first window, number of windows that share it, and hash of all their words."""
    n = len(words) - window + 1
    if n < 1:
        return (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64), np.zeros(0, np.uint64))
    size = min(ANCHOR_WORDS, window)
    grams = shingle_hashes(words, size)
    at = np.arange(n) + np.lib.stride_tricks.sliding_window_view(grams, window - size + 1).argmin(axis=1)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    count = np.diff(np.r_[first, n])
    return grams[at[first]], first, count, span_hashes(words, first, first + count + window - 1)


def _find_runs(docs: DataFrame, window: int) -> DataFrame:
    """The anchored runs of windows of each text: anchor, content, start, windows."""
    schema = StructType([docs.schema[c] for c in _DOC] + StructType.fromDDL("anchor long, content long, start int, windows int").fields)
    types = to_arrow_schema(schema)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [anchored_runs(word_hashes(t, fold=False), window) for t in batch["text"].to_pylist()]
            anchor, start, windows, content = (np.concatenate([f[k] for f in found]) for k in range(4))
            own = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [batch[c].take(own) for c in _DOC] + [anchor.view(np.int64), content.view(np.int64), start.astype(np.int32), windows.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([c.cast(t.type) if isinstance(c, pa.Array) else pa.array(c) for c, t in zip(columns, types)], schema=types)

    return docs.select(*_DOC, "text").mapInArrow(find, schema)


def _with_texts(docs: DataFrame, runs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """``docs`` that have ``runs``, with these in one list; lists too large to send are joined by a shuffle."""
    lists = materialize(runs.groupBy(*_DOC).agg(F.collect_list(F.struct(*fields)).alias("runs")), "runs-of-texts")
    few = (lists.agg(F.sum(F.size("runs"))).first()[0] or 0) <= MOST_SENT
    lists = lists.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "runs")
    match = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return docs.join(F.broadcast(lists) if few else lists, match).select(*docs.columns, "runs")


def _single_windows(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Runs around common anchors as windows of their own, with their hash as anchor and content."""
    marked = _with_texts(docs, runs, ("start", "windows"))
    schema = runs.schema
    types = to_arrow_schema(schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            for k, (text, found) in enumerate(zip(batch["text"].to_pylist(), batch["runs"].to_pylist())):
                starts = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in found])
                hashes = pa.array(span_hashes(word_hashes(text, fold=False), starts, starts + window).view(np.int64))
                own = pa.array(np.full(len(starts), k))
                yield pa.RecordBatch.from_arrays(
                    [batch[c].take(own).cast(types.field(c).type) for c in _DOC] + [hashes, hashes, pa.array(starts, pa.int32()), pa.array(np.ones(len(starts)), pa.int32())], schema=types
                )

    return marked.select(*_DOC, "text", "runs").mapInArrow(split, schema)


def _run_words(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """``runs`` with their ``words``, joined by spaces."""
    schema = StructType([docs.schema[c] for c in _DOC] + StructType.fromDDL("anchor long, content long, start int, windows int, words string").fields)
    types = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 100):
            own, rows = [], []
            for k, (text, found) in enumerate(zip(batch["text"].to_pylist(), batch["runs"].to_pylist())):
                words = text.encode().split()
                for r in found:
                    own.append(k)
                    rows.append((*r.values(), b" ".join(words[r["start"] : r["start"] + r["windows"] + window - 1])))
            columns = [batch[c].take(pa.array(own)).cast(types.field(c).type) for c in _DOC]
            columns += [pa.array(v, pa.binary()).cast(pa.string()) if f.name == "words" else pa.array(v, f.type) for v, f in zip(zip(*rows), list(types)[2:])]
            yield pa.RecordBatch.from_arrays(columns, schema=types)

    return _with_texts(docs, runs, ("anchor", "content", "start", "windows")).select(*_DOC, "text", "runs").mapInArrow(cut, schema)


def _stream_shard(window: int):
    """For each run of a shard, which of its windows an earlier run holds."""

    def stream(shard: pa.Table) -> pa.Table:
        order = pc.sort_indices(shard, sort_keys=[(c, "ascending") for c in (*_DOC, "start")], null_placement="at_start")
        shard = shard.take(order)
        known, repeated = SuffixAutomaton(), []
        for text in shard["words"].to_pylist():
            words = text.split(" ")
            sizes = list(known.matches(words))[window - 1 :]
            repeated.append([k for k, size in enumerate(sizes) if size >= window])
            known.add(words)
        return pa.table({"anchor": shard["anchor"], "content": shard["content"], "repeated": pa.array(repeated, pa.list_(pa.int32()))})

    return stream


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows of ``docs`` (doc_id, text_hash, text) with, in ``repeated``, those that also start earlier, as offsets; null stands for all."""
    runs = materialize(_find_runs(docs, window), "runs")
    counts = runs.groupBy("anchor").agg(F.count("*").alias("places"), (F.min("content") != F.max("content")).alias("varied")).filter("places > 1")
    shared = materialize(runs.join(materialize(counts, "shared-anchors"), "anchor"), "shared-runs")
    discard(runs)
    common = F.col("varied") & (F.col("places") > COMMON_ANCHOR)
    shared, hot = (shared.filter(which).select(runs.columns) for which in (~common, common))
    shared = shared.select(*_DOC, "anchor", "content", "start", "windows")
    place, whole = F.struct(*_DOC, "start"), None
    if not hot.isEmpty():
        # Runs equal to an earlier one repeat as a whole, so only the first of them is taken apart.
        earliest = sent(materialize(hot.groupBy("anchor", "content").agg(F.min(place).alias("earliest")), "common-runs"))
        hot = hot.join(earliest, ["anchor", "content"]).withColumn("new", place.eqNullSafe(F.col("earliest")))
        shared = shared.unionByName(materialize(_single_windows(docs, hot.filter("new").select(shared.columns), window), "single-windows"))
        whole = hot.filter("not new").select(*_DOC, "start", "windows", F.lit(None).cast("array<int>").alias("repeated"))
    firsts = shared.groupBy("anchor", "content").agg(F.min(F.struct(*_DOC, "start", "windows")).alias("first"))
    firsts = materialize(firsts.select("anchor", "content", "first.*"), "first-runs")
    shards = max(32, firsts.count() // SHARD_RUNS)
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards))
    found = _run_words(docs, firsts, window).groupBy(shard).applyInArrow(_stream_shard(window), "anchor long, content long, repeated array<int>")
    found = materialize(found.join(firsts.select("anchor", "content", F.struct(*_DOC, "start").alias("first")), ["anchor", "content"]), "streamed-runs")
    repeated = F.when(place.eqNullSafe(F.col("first")), F.col("repeated"))
    told = shared.join(found, ["anchor", "content"]).select(*_DOC, "start", "windows", repeated.alias("repeated")).filter("repeated is null or size(repeated) > 0")
    return told.unionByName(whole) if whole else told


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and the kept ``text`` of each row of ``docs`` (doc_id, text).

    Removed is each word in a run of ``window`` words that also starts earlier:
    in a document of smaller id, or before in the same one. Kept words are
    joined by one space. Null texts have no words. Rows with the same id and
    text are one document and get the same result; other rows with the same id
    are ordered by their text's hash, and a null id comes first.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    spans = _merged(repeated_windows(docs, window), window)
    few = (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= MOST_SENT
    spans = F.broadcast(spans) if few else spans
    marked = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select("doc_id", "text", "spans")
    schema = StructType([docs.schema["doc_id"]] + StructType.fromDDL("n_words long, n_removed long, text string").fields)
    types = to_arrow_schema(schema)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 200):
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                words = (text or "").encode().split()
                kept, end = [], 0
                for start, stop in zip(*[iter(spans or ())] * 2):
                    kept += words[end:start]
                    end = stop
                kept += words[end:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(types[0].type), *(pa.array(v, f.type) for v, f in zip(zip(*rows), list(types)[1:]))], schema=types)

    return marked.mapInArrow(keep, schema)


def _merged(repeated: DataFrame, window: int) -> DataFrame:
    """The spans of words to remove from each text, as starts and ends in turn."""
    lists = repeated.groupBy(*_DOC).agg(F.collect_list(F.struct("start", "windows", "repeated")).alias("runs"))
    schema = StructType.fromDDL("_hash long, spans array<int>")
    schema = StructType([StructField("_id", repeated.schema["doc_id"].dataType)] + schema.fields)
    types = to_arrow_schema(schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            merged = []
            for runs in batch["runs"].to_pylist():
                starts = np.sort(np.concatenate([r["start"] + np.array(range(r["windows"]) if r["repeated"] is None else r["repeated"]) for r in runs]))
                apart = np.flatnonzero(np.diff(starts) > window)
                merged.append(np.c_[starts[np.r_[0, apart + 1]], starts[np.r_[apart, len(starts) - 1]] + window].ravel().astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(types[0].type), batch["text_hash"], pa.array(merged, types[2].type)], schema=types)

    return materialize(lists.mapInArrow(merge, schema), "repeated-spans")
