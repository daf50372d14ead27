"""Fill-in-the-middle training texts.

A text is cut at two unit borders into prefix, middle and suffix, and these are
put in another order behind marks, so that a model learns to write what is
missing between two parts. Texts are cut into pieces of bounded size, each with
its document and its place in the output. One shuffle brings a document's
pieces to a task and sorts them (a secondary sort: partitioned by document,
sorted by place), so outputs of any length stream through digests or writers
without being held. Sorting the same partition again, by what marks and form
say of each piece's place in the text, restores the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.texts import portions

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: The place in the original text of what follows a mark.
_PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

#: Shares in percent of texts that are rearranged, and of these that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

#: Most bytes of text in a piece.
PIECE_BYTES = 1 << 16

#: What tells a row's pieces from others': rows alike in these are copies.
_ROW = ("doc_id", "text_hash", "task")
_ABOUT = "n long, form string, prefix_chars long, middle_chars long"


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where the units of a UTF-8 text begin: each run of ASCII letters is one, and each other character."""
    lower = data | 32
    letter = (lower >= ord("a")) & (lower <= ord("z")) & (data < 128)
    inside = (data & 0xC0) == 0x80
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def split_text(doc_id: object, text: str | None, seed: int = 1) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """Units, form, code points of prefix and middle, and the parts of the output in order.

    The hash of the seed and the document's id draws the two borders and the
    form: ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``.
    Empty texts and those that contain a mark stay plain.
    """
    data = (text or "").encode("utf-8", "replace")
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    codes = np.frombuffer(data, np.uint8)
    starts = unit_starts(codes)
    n = len(starts)
    if not data or PREFIX in data or SUFFIX in data or MIDDLE in data or chance % 100 >= REARRANGED:
        return n, "plain", None, None, [data]
    a, b = (int(np.r_[starts, len(data)][k]) for k in sorted((first % (n + 1), second % (n + 1))))
    chars = lambda part: int(np.count_nonzero((part & 0xC0) != 0x80))
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    counts = chars(codes[:a]), chars(codes[a:b])
    if order % 100 < SUFFIX_FIRST:
        return n, "spm", *counts, [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
    return n, "psm", *counts, [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]


def pieces(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The outputs of ``docs`` (doc_id, text) in pieces: the row they belong to, what is known of it, ``place`` in the output and ``piece``.

    A mark is a piece of its own. Each output has at least one piece, if an empty one.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = StructType(rows.schema.fields[:2] + StructType.fromDDL(f"task int, {_ABOUT}, place int, piece binary").fields)
    types = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for batch in portions(batches):
            out = []
            for doc_id, text_hash, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                *about, parts = split_text(doc_id, text, seed)
                cuts = [part[k : k + PIECE_BYTES] for part in parts for k in range(0, len(part), PIECE_BYTES)] or [b""]
                out += [(doc_id, text_hash, task, *about, place, piece) for place, piece in enumerate(cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out), types)], schema=types)

    return rows.mapInArrow(cut, schema)


def sorted_pieces(found: DataFrame) -> DataFrame:
    """Pieces with those of a row in one partition, in the order of the output."""
    return found.repartition(*_ROW).sortWithinPartitions(*_ROW, "place")


def _streamed(batches: Iterator[pa.RecordBatch], order: str) -> Iterator[tuple[tuple, bool, int, int, bytes]]:
    """Each piece once, as (its row and what is known of it, whether the row is new, copies of the row, place, piece).

    Equal rows of one task have equal pieces, which sorting puts side by side;
    the copies before the last are only counted.
    """
    last, held, times = None, None, 0
    for batch in batches:
        about = list(zip(*(batch.column(k).to_pylist() for k in range(7))))
        for row, place, piece in zip(about, batch.column(order).to_pylist(), batch.column("piece").to_pylist()):
            if held and (row, place) == (held[0], held[1]):
                times += 1
                continue
            if held:
                yield held[0], held[0] != last, times, held[1], held[2]
                last = held[0]
            held, times = (row, place, piece), 1
    if held:
        yield held[0], held[0] != last, times, held[1], held[2]


def _batched(rows: Iterator[tuple], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a few megabytes; the last column holds the bulk."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[-1])
        if size > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), types)], schema=types)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), types)], schema=types)


def digests(docs: DataFrame, seed: int = 1) -> DataFrame:
    """For each row of ``docs``: doc_id, n, form, prefix_chars, middle_chars, output_sha256 and restored_sha256.

    The output is digested as its pieces arrive in order. Marks and form then
    tell each piece's place in the original, and the partition is sorted
    again to digest the restored text. Null texts count as empty.
    """
    ordered = sorted_pieces(pieces(docs, seed))
    passed = StructType(ordered.schema.fields[:7] + StructType.fromDDL("copies int, back long, piece binary").fields)
    result = StructType([ordered.schema.fields[0], *ordered.schema.fields[3:7]] + StructType.fromDDL("output_sha256 string, restored_sha256 string").fields)
    passed_types, result_types = to_arrow_schema(passed), to_arrow_schema(result)
    ending = 1 << 40  # after all pieces of a text

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        row, digest, section, copies = None, None, 0, 0
        for found, new, times, place, piece in _streamed(batches, "place"):
            if new:
                if row:
                    yield *row, copies, ending, digest.hexdigest().encode()
                row, digest, section, copies = found, hashlib.sha256(), 0, times
            digest.update(piece)
            if row[4] != "plain" and piece in _PLACES:
                section = _PLACES[piece]
            else:
                yield *row, copies, (section << 32) + place, piece
        if row:
            yield *row, copies, ending, digest.hexdigest().encode()

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for batch in batches:
            for *row, copies, back, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if back < ending:
                    digest.update(piece)
                    continue
                for _ in range(copies):
                    yield row[0], *row[3:], piece.decode(), digest.hexdigest()
                digest = hashlib.sha256()

    again = ordered.mapInArrow(lambda b: _batched(assembled(b), passed_types), passed).sortWithinPartitions(*_ROW, "back")
    return again.mapInArrow(lambda b: _batched(restored(b), result_types), result)


def rearrange(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The training texts: doc_id, form and output of each row of ``docs``."""
    ordered = sorted_pieces(pieces(docs, seed))
    schema = StructType([ordered.schema.fields[0]] + StructType.fromDDL("form string, output string").fields)
    types = to_arrow_schema(schema)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        row, parts, copies = None, [], 0
        for found, new, times, _, piece in _streamed(batches, "place"):
            if new:
                yield from [(row[0], row[4], b"".join(parts).decode())] * copies if row else ()
                row, parts, copies = found, [], times
            parts.append(piece)
        yield from [(row[0], row[4], b"".join(parts).decode())] * copies if row else ()

    return ordered.mapInArrow(lambda b: _batched(joined(b), types), schema)


def restore(output: str, form: str) -> str:
    """The original of one output text."""
    if form == "plain":
        return output
    prefix, suffix, middle = (m.decode() for m in (PREFIX, SUFFIX, MIDDLE))
    if form == "psm":
        before, rest = output[len(prefix) :].split(suffix)
        after, between = rest.split(middle)
    else:
        after, rest = output[len(suffix) :].split(prefix)
        before, between = rest.split(middle)
    return before + between + after
