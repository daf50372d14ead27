"""Similarity join of documents by the Jaccard index of their word n-grams.

Two sets that are alike share something near the front of any common order of
the n-grams, so only a prefix of each set is indexed. The order puts rare
n-grams first. Rare ones are indexed one by one. Where a prefix reaches n-grams
that many documents share, it is extended, and these are indexed in pairs of
the same class, so a passage in thousands of documents does not bring them all
together. Documents with equal sets are one node. Nodes that share an index
entry are compared with one of them, the one nearest to the shared text; where
that leaves an entry's nodes unconnected, all of its pairs that can still be
alike are compared. Every comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.components import components
from shoptrail.llm.texts import WORD, from_texts, mix, portions, sent, shingle_hashes, word_hashes
from shoptrail.session import discard, materialize

_WORD_BITS = 18

#: N-grams found in more documents than this are frequent, whatever the size of the corpus, so few documents meet at a rare one.
FREQUENT = 32

#: Frequent n-grams are known by one of 2 ** 26 bits each: 8 MB, whatever the size of the corpus. Another n-gram with the
#: same bit counts as frequent too, which costs time and changes no result.
_FREQUENT_BITS, _BLOCK_BITS = 26, 20


def _sets(texts, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The distinct n-gram hashes of each text, the place of each one's first word, and the words' hashes."""
    for text in texts:
        words = word_hashes(text)
        grams, first = np.unique(shingle_hashes(words, width), return_index=True)
        yield grams, first, words


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - _WORD_BITS)).astype(np.int64)


def _key(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share and others do not."""
    with np.errstate(over="ignore"):
        return tuple(int(mix(grams ^ np.uint64(salt)).sum().view(np.int64)) for salt in (0, 0x5DEECE66D))


def _counts(width: int):
    """Counts of the words' buckets (kind 0), and (kind 1) of n-grams found more than once in a portion of the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, held, size = np.zeros(1 << _WORD_BITS, np.int64), [], 0

        def rows(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"kind": pa.array(np.full(len(keys), kind, np.int32)), "key": keys.view(np.int64), "n": n})

        def repeated() -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(held), return_counts=True)
            return rows(1, values[times > 1], times[times > 1])

        for batch in portions(batches):
            for grams, _, words in _sets(batch["text"].to_pylist(), width):
                np.add.at(totals, _buckets(words), 1)
                held.append(grams)
                size += len(grams)
                if size > 2_000_000:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()
        used = np.flatnonzero(totals)
        yield rows(0, used, totals[used])

    return count


def _bits(group: pa.Table) -> pa.Table:
    """The marked bits of one block of the table of frequent n-grams."""
    marks = np.zeros(1 << _BLOCK_BITS, bool)
    marks[group["bit"].to_numpy() & ((1 << _BLOCK_BITS) - 1)] = True
    return pa.table({"block": [group["bit"][0].as_py() >> _BLOCK_BITS], "bits": [np.packbits(marks).tobytes()]})


def _frequent_bits(often: DataFrame) -> np.ndarray:
    """One bit for each n-gram hash in ``often`` (key), packed in the tasks."""
    bits = often.select(F.shiftrightunsigned("key", 64 - _FREQUENT_BITS).alias("bit")).distinct()
    packed = np.zeros((1 << (_FREQUENT_BITS - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), np.uint8)
    for block, marks in bits.groupBy(F.shiftright("bit", _BLOCK_BITS)).applyInArrow(_bits, "block long, bits binary").collect():
        packed[block] = np.frombuffer(marks, np.uint8)
    return packed.ravel()


def _is_frequent(grams: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = (grams >> np.uint64(64 - _FREQUENT_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def _classes(size: int, percent: int) -> int:
    """How many classes frequent n-grams fall into, for sets of about this size."""
    return max(1, (1 << (size.bit_length() - 1)) * (100 - percent) // 100)


def _prefix(grams: np.ndarray, rarity: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of a set, and for each the largest size of a set that can be alike and first meet it there.

    ``lost`` n-grams before an entry are in one set alone, which bounds the
    overlap. All sets have their entries in the same order. At most ``spare`` of a set's n-grams are missing from a set like
    it. Rare n-grams give an entry each; of each class of frequent ones, all
    but one must be missing before no pair is left.
    """
    n = len(grams)
    spare = n * (100 - percent) // 100
    order = np.lexsort((grams, rarity, frequent))
    pairs = [np.zeros(0, np.uint64)]
    rare = n - int(frequent.sum())
    singles = grams[order[: min(rare, spare + 1)]]
    if rare <= spare:
        common = grams[order[rare:]]
        for classes in {_classes(s, percent) for s in (n, -(-n * percent // 100), n * 100 // percent)}:
            kinds = (common % np.uint64(classes)).astype(np.int64)
            by_kind = np.argsort(kinds, kind="stable")
            begins = np.r_[True, kinds[by_kind][1:] != kinds[by_kind][:-1]]
            later = np.ones(len(common), bool)
            later[by_kind[begins]] = False  # the first of each class closes nothing
            enough = np.searchsorted(np.cumsum(later), spare + 1 - rare) + 1
            for kind in np.unique(kinds[:enough]):
                own = common[:enough][kinds[:enough] == kind]
                a, b = np.triu_indices(len(own), 1)
                pairs.append(mix(mix(np.minimum(own[a], own[b])) ^ np.maximum(own[a], own[b]) ^ np.uint64(classes)))
    pairs = np.sort(np.concatenate(pairs))
    lost = np.r_[np.arange(len(singles)), np.full(len(pairs), rare)]
    return np.r_[singles, pairs], (n - lost) * (100 + percent) // percent - n


def _index(width: int, percent: int, rarity: np.ndarray, frequent: np.ndarray):
    """For each text, the key and size of its set, and its entries."""

    def index(texts: list[str | None]) -> Iterator[tuple]:
        for grams, first, words in _sets(texts, width):
            if not len(grams):
                yield 0, 0, 0, None, None
                continue
            seen = rarity[_buckets(words)]
            least = seen[first]
            for k in range(1, min(width, len(words))):
                least = np.minimum(least, seen[first + k])
            entries, reach = _prefix(grams, least, _is_frequent(grams, frequent), percent)
            yield *_key(grams), len(grams), entries.view(np.int64), reach

    return index


def _without_repeats(shared: DataFrame) -> DataFrame:
    """``shared`` with one of the entries that lie in the same sets: the first, at which the sets may differ most in size.

    Two long texts with a passage in common share hundreds of entries, which would all bring up the same pair.
    """
    name = F.xxhash64("id")
    members = [F.count("*"), F.sum(F.shiftrightunsigned(name, 33)), F.sum(name.bitwiseAND((1 << 31) - 1))]
    groups = shared.groupBy("entry").agg(*[m.alias(f"m{k}") for k, m in enumerate(members)], F.min(F.struct("id", "place")).alias("lead"))
    first = groups.groupBy("m0", "m1", "m2").agg(F.min(F.struct("lead.place", "entry")).alias("first")).select("first.entry")
    found = materialize(shared.join(first, "entry", "left_semi"), "index")
    discard(shared)
    return found


def _alike(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are at least ``percent`` alike; only the texts of these nodes are read again."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = materialize(nodes.join(ids, "id").select("id", F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")), "wanted")
    texts = docs.join(sent(wanted), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")))
    sets = from_texts(texts, lambda texts: ((g.view(np.int64),) for g, _, _ in _sets(texts, width)), "grams array<long>", ("id",))
    grams = materialize(sets, "grams")
    left, right = (grams.select(F.col("id").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    # a text in several equal rows gives equal pairs
    links = materialize(pairs.join(left, "a").join(right, "b").filter(100 * shared >= percent * union).select("a", "b").distinct(), "links")
    discard(wanted, grams)
    return links


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Two documents link if their sets of distinct ``width``-word n-grams are at
    least ``percent`` alike; component_id is the least doc_id that links lead
    to. A shorter text is one n-gram. Null, empty and blank texts have no
    n-grams and link with nothing. Rows that repeat a doc_id are documents of their own.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    counts = materialize(docs.select("text").mapInArrow(_counts(width), "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    rarity = np.zeros(1 << _WORD_BITS, np.int64)
    words = counts.filter("kind = 0").toPandas()
    rarity[words["key"]] = words["n"]
    frequent = _frequent_bits(counts.filter((F.col("kind") == 1) & (F.col("n") > FREQUENT)))
    discard(counts)

    schema = "key1 long, key2 long, n int, entries array<long>, reach array<long>"
    indexed = materialize(from_texts(docs, _index(width, percent, rarity, frequent), schema, ("doc_id", "text_hash")), "sets")
    rows = materialize(indexed.drop("entries", "reach"), "rows")
    # equal sets are one node, numbered by the place of its row and known by its least doc_id
    firsts = rows.filter("n > 0").groupBy("key1", "key2", "n").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    nodes = materialize(firsts.select("key1", "key2", "n", "row.*", F.monotonically_increasing_id().alias("id")), "nodes")
    firsts = nodes.select("id", "key1", "key2", F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
    own = ["key1", "key2"]
    entries = (
        indexed.join(sent(firsts), own).filter(F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")))
        .select("id", "n", F.posexplode(F.arrays_zip("entries", "reach")).alias("place", "e"))
        .select("id", "n", "place", F.col("e.entries").alias("entry"), F.col("e.reach").alias("reach"))
    )
    # most entries are in one set only and go no further
    common = entries.groupBy("entry").agg(F.count("*").alias("_n")).filter("_n > 1").select("entry")
    shared = materialize(entries.join(common, "entry", "left_semi").distinct(), "shared-entries")
    discard(indexed)
    shared = _without_repeats(shared)
    room = F.struct((F.col("reach") - F.col("n")).alias("room"), "id", "n", "reach")
    shared = shared.join(shared.groupBy("entry").agg(F.max(room).alias("centre")), "entry")
    fits = (F.col("n") <= F.col("centre.reach")) & (F.col("centre.n") <= F.col("reach")) & (F.col("id") != F.col("centre.id"))
    tried = materialize(shared.filter(fits).select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct(), "pairs")

    links = _alike(tried, docs, nodes, width, percent)
    found = components(links)
    placed = shared.select("entry", "id", "n", "reach", "place").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = materialize(placed, "placed")
    open_entries = placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("entry")
    rest = placed.join(open_entries, "entry", "left_semi")
    # two sets meet at their first common entry alone, not at all of them
    earlier = Window.partitionBy("id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rest = materialize(rest.withColumn("before", F.collect_list("entry").over(earlier)), "open-entries")
    x, y = (rest.select("entry", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "reach", "component", "before")]) for s in "xy")
    can = (F.col("component_x") < F.col("component_y")) & (F.col("n_x") <= F.col("reach_y")) & (F.col("n_y") <= F.col("reach_x"))
    can &= ~F.arrays_overlap("before_x", "before_y")
    others = x.join(y, (x["entry"] == y["entry"]) & can).select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")).distinct()
    late = _alike(materialize(others.join(tried, ["a", "b"], "left_anti"), "pairs"), docs, nodes, width, percent)
    found = components(links.unionByName(late))

    named = nodes.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("key1", "key2", "n", "component_id", "component")
    return rows.select("doc_id", "text_hash", "key1", "key2", "n").join(named, ["key1", "key2", "n"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "component", "text_hash"
    )


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of linked documents, that with the least doc_id; all columns stay.

    Rows without words link with nothing and all stay.
    """
    links = link_documents(docs, width, percent).filter("component is not null")
    # rows that repeat both id and text are told apart by nothing, so one of them is taken at the end
    rows = links.groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("_times"))
    kept = rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash", "_times")).alias("row"))
    kept = materialize(kept.select(F.xxhash64("row.doc_id", "row.text_hash").alias("_key"), F.col("row.text_hash").alias("_hash"), "row._times"), "kept")
    worded = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    marked = docs.filter(worded).withColumn("_hash", F.xxhash64("text")).withColumn("_key", F.xxhash64("doc_id", "_hash"))
    once, repeated = (marked.join(sent(kept.filter(which)), ["_key", "_hash"]) for which in ("_times = 1", "_times > 1"))
    return once.select(docs.columns).unionByName(repeated.dropDuplicates(["_key", "_hash"]).select(docs.columns)).unionByName(docs.filter(~worded))
