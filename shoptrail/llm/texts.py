"""Words, hashes and row selections shared by the corpus operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; in UTF-8 none of these occur inside a longer
character, so words can be found on the encoded text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Characters that separate words, for Spark's regular expressions.
SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"

_MULTIPLIER = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """The cross-validation fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


#: Tables of keys up to this many rows are sent to every task; larger ones are joined by a shuffle.
MOST_SENT = 2_000_000


def sent(keys: DataFrame) -> DataFrame:
    """A table of a few numbers a row, marked to be sent to every task if it is small, so texts need no shuffle to meet it."""
    return F.broadcast(keys) if keys.count() <= MOST_SENT else keys


#: Bytes of rows that Spark passes to a Python worker at a time.
BATCH_BYTES = 4_000_000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, of which Spark now passes a few megabytes at a time to Python, however long the texts; the session keeps this setting."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so what is derived from them stays small too."""
    for batch in batches:
        yield from (batch.slice(k, rows) for k in range(0, batch.num_rows, rows))


def from_texts(
    docs: DataFrame, find: Callable[[list[str | None]], Sequence[tuple]], found: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """The columns ``keep`` of each row beside what ``find`` tells of its text: a tuple with the columns ``found``.

    Batches stay in Arrow, so ids beside nulls keep all their digits.
    """
    rows = in_small_batches(docs).select(*keep, F.col(text).alias("_text"))
    schema = StructType(rows.schema.fields[:-1] + StructType.fromDDL(found).fields)
    types = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values = list(zip(*find(batch.column("_text").to_pylist()))) or [()] * (len(types) - len(keep))
            new = [pa.array(v, f.type) for v, f in zip(values, list(types)[len(keep) :])]
            yield pa.RecordBatch.from_arrays([batch.column(k).cast(types.field(k).type) for k in keep] + new, schema=types)

    return rows.mapInArrow(read, schema)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_tables(separators: bytes, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Random values of the bytes, with ``fold`` ASCII letters alike in either case, and which bytes are in words."""
    order = np.arange(256, dtype=np.uint64)
    if fold:
        order[ord("A") : ord("Z") + 1] += np.uint64(32)
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return mix((order + np.uint64(1)) * np.uint64(_MULTIPLIER)), inside


@lru_cache(maxsize=64)
def _powers_of(base: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])


def word_hashes(text: str | None, separators: bytes = b" \t\n\v\f\r", stems: tuple[int, ...] = (), fold: bool = True) -> np.ndarray:
    """64-bit hashes of the words of a text in order, equal for ASCII letters of either case unless ``fold`` is off.

    ``stems`` adds, after these, hashes of the first so many bytes of longer words.
    A polynomial hash of each word is read off one running sum over the bytes.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    values, inside = _byte_tables(separators, fold)
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(np.diff(flags))
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    size = 1 << int(len(data)).bit_length()
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers_of(_BASE, size)[: len(data)], out=sums[1:])
        inverse = _powers_of(pow(_BASE, -1, 1 << 64), size)
        spans = [(starts, ends)]
        for size in stems:
            longer = starts[ends - starts > size]
            spans.append((longer, longer + size))
        return np.concatenate([mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)) for a, b in spans])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of ``width`` words; a shorter text gives one hash of all its words."""
    width = min(width, len(words))
    if not width:
        return words
    with np.errstate(over="ignore"):
        out = words[: len(words) - width + 1].copy()
        for k in range(1, width):
            out = out * np.uint64(_BASE) + words[k : len(words) - width + 1 + k]
        return mix(out + np.uint64(width))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[start:end]``, read off one running sum; equal runs have equal hashes wherever they lie."""
    size = 1 << int(len(values)).bit_length()
    with np.errstate(over="ignore"):
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers_of(_BASE, size)[: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _powers_of(pow(_BASE, -1, 1 << 64), size)[starts] + (ends - starts).astype(np.uint64))
