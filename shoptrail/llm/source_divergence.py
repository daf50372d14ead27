"""How much the sources of a language differ in the terms they use.

For each language, term counts form a matrix with a row for each source and a
column for each kept term. Most of it is zero. A quadtree splits the matrix
into K x K quadrants, down to single cells, and stores only those with a count.
Two sources are compared by walking the quadrants of both rows together: where
both are all zero, every term adds the same amount, which is priced at once;
only cells with a count in either row are priced one by one. The tree's top
levels are Spark's keys: each task holds a bounded block of terms for two
bounded blocks of sources.

Arithmetic is exact: probabilities and divergences are whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.texts import in_small_batches, portions
from shoptrail.session import discard, materialize

#: Quadrants on each side of a split.
K = 2

#: Probabilities are whole numbers of this unit.
UNIT = 1_000_000_000

#: Terms in fewer documents of their language are left out.
LEAST_DOCUMENTS = 3

#: Most terms and sources in a task's block of the matrix.
BLOCK_TERMS, BLOCK_SOURCES = 1 << 14, 1 << 8

#: Quadrants compared at a time.
_OPEN = 10_000

#: Lower-case ASCII letters and all bytes of longer characters stay, capitals become lower-case, the rest separates terms.
_TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per source and term of a portion of the documents, its occurrences and documents; the term '' counts documents."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in counts.items():
            terms = list(documents)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(terms)), "source": pa.array([source] * len(terms)), "term": pa.array(terms, pa.binary()).cast(pa.string()),
                "n": pa.array([uses[t] for t in terms], pa.int64()), "documents": pa.array([documents[t] for t in terms], pa.int64()),
            })

    for batch in portions(batches):
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            uses, documents = counts.setdefault((lang, source), (Counter(), Counter()))
            found = text.encode().translate(_TERM_BYTES).split()
            size -= len(documents)
            uses.update(found)
            documents.update(set(found))
            documents[b""] += 1
            size += len(documents)
        if size > 250_000:
            yield from counted()
            counts, size = {}, 0
    yield from counted()


def term_counts(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts of the kept terms by (lang, source, term), the kept terms of each language, and all (lang, source).

    Kept are terms in at least ``least`` documents of their language. Nulls count as ''.
    """
    rows = in_small_batches(docs).select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    tally = rows.mapInArrow(_tally, "lang string, source string, term string, n long, documents long")
    # a task's counts are summed already, so they are shuffled as they are
    tally = tally.repartition("lang", "source", "term")
    found = materialize(tally.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    cells, groups = found.filter("term != ''"), found.filter("term = ''").select("lang", "source")
    terms = cells.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    terms = materialize(terms.filter(F.col("documents") >= least).select("lang", "term", "lang_n"), "kept-terms")
    groups = materialize(groups, "groups")
    kept = materialize(cells.drop("documents").join(terms, ["lang", "term"]), "kept-counts")
    discard(found)
    return kept, terms, groups


def _share(count: Column | int, total: Column) -> Column:
    """The smoothed probability of a count in whole units; ``total`` includes the smoothing and is 0 where no term is kept."""
    exact = lambda value: F.lit(value).cast("decimal(28,0)") if isinstance(value, int) else value.cast("decimal(28,0)")
    return F.when(total > 0, F.call_function("div", (exact(count) + 1) * UNIT, exact(total)) + 1).otherwise(0).cast("long")


class CountTree:
    """A quadtree over a sparse matrix of values: which K x K quadrants of each level, from single cells up, hold any."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, depth: int) -> None:
        order = np.lexsort((columns, rows))
        self.values = values[order]
        self.levels = [np.unique((rows // K**level << 32) + columns // K**level) for level in range(depth + 1)]

    def find(self, level: int, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each of these quadrants holds a value, and its place among those of the level that do."""
        nodes, keys = self.levels[level], (rows << 32) + columns
        if not len(nodes):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.searchsorted(nodes, keys).clip(max=len(nodes) - 1)
        return nodes[at] == keys, at


def compare_rows(left: CountTree, right: CountTree, zero_left: np.ndarray, zero_right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Summed prices of all columns for each row of ``left`` against each of ``right``, and the other way round.

    ``zero_left`` and ``zero_right`` are the values of empty cells by row. The
    same tree on both sides is walked above its diagonal only.
    """
    shape, depth, same = (len(zero_left), len(zero_right)), len(left.levels) - 1, left is right
    there, back = np.zeros(shape[0] * shape[1], np.int64), np.zeros(shape[0] * shape[1], np.int64)
    empty = [np.zeros((-(-shape[0] // K**level), -(-shape[1] // K**level)), np.int64) for level in range(depth + 1)]
    open_quadrants = [(depth, *np.zeros((3, 1), np.int64))]
    parts = np.indices((K, K, K)).reshape(3, -1)
    while open_quadrants:
        level, a, b, c = open_quadrants.pop()
        (in_left, at_left), (in_right, at_right) = left.find(level, a, c), right.find(level, b, c)
        used, size = in_left | in_right, K**level
        np.add.at(empty[level], (a[~used], b[~used]), np.minimum((c[~used] + 1) * size, width) - c[~used] * size)
        if level == 0:
            a, b = a[used], b[used]
            p = np.where(in_left[used], left.values[at_left[used]] if len(left.values) else 0, zero_left[a])
            q = np.where(in_right[used], right.values[at_right[used]] if len(right.values) else 0, zero_right[b])
            square = (p - q) ** 2
            np.add.at(there, a * shape[1] + b, square // q)
            np.add.at(back, a * shape[1] + b, square // p)
            continue
        a, b, c = ((x[used, None] * K + part).ravel() for x, part in zip((a, b, c), parts))
        size //= K
        inside = (a * size < shape[0]) & (b * size < shape[1]) & (c * size < width) & ((a <= b) | (not same))
        a, b, c = a[inside], b[inside], c[inside]
        # depth first and in portions, so that little is open at a time
        open_quadrants += [(level - 1, *(x[k : k + _OPEN].copy() for x in (a, b, c))) for k in range(0, len(a), _OPEN)]
    both_zero = sum(e[np.ix_(np.arange(shape[0]) // K**level, np.arange(shape[1]) // K**level)] for level, e in enumerate(empty))
    p, q = zero_left[:, None], zero_right[None, :]
    price = lambda by: both_zero * ((p - q) ** 2 // np.maximum(by, 1))
    return there.reshape(shape) + price(q), back.reshape(shape) + price(p)


def _compare_block(block: pa.Table, block_sources: int) -> pa.Table:
    """Divergences (a, b, value) between the sources of two blocks over one block of terms.

    Rows without a term describe a source: its number and the value of its empty cells.
    """
    data = block.select(["number", "term", "p", "width"]).to_pandas()
    sources, cells = data[data["term"].isna()].drop_duplicates("number").sort_values("number"), data[data["term"].notna()]
    width = int(sources["width"].iloc[0])
    # terms of the same sources side by side leave larger empty quadrants
    numbers, names = cells["number"].to_numpy(np.int64), cells["term"].factorize()[0]
    uses, first = np.bincount(names, minlength=1), np.full(max(names.max(initial=0) + 1, 1), 1 << 40)
    np.minimum.at(first, names, numbers)
    place = np.empty(len(first), np.int64)
    place[np.lexsort((first, uses))] = np.arange(len(first))
    columns, values = place[names], cells["p"].to_numpy(np.int64)
    sides = [sources[sources["number"] // block_sources == k] for k in sorted(set(sources["number"] // block_sources))]
    depth = max(int(np.ceil(np.log(max(width, block_sources)) / np.log(K))), 1)
    trees = []
    for side in sides:
        start = int(side["number"].iloc[0])
        own = numbers // block_sources == start // block_sources
        trees.append(CountTree(numbers[own] - start, columns[own], values[own], depth))
    left, right = sides[0]["number"].to_numpy(np.int64), sides[-1]["number"].to_numpy(np.int64)
    there, back = compare_rows(trees[0], trees[-1], *(side["p"].to_numpy(np.int64) for side in (sides[0], sides[-1])), width)
    a, b = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
    wanted = a < b
    a, b, there, back = a[wanted], b[wanted], there.ravel()[wanted], back.ravel()[wanted]
    lang = block["lang"][0].as_py()
    return pa.table({"lang": [lang] * (2 * len(a)), "a": np.r_[a, b], "b": np.r_[b, a], "value": np.r_[there, back]}, schema=_PAIRS)


_PAIRS = pa.schema([("lang", pa.string()), ("a", pa.int64()), ("b", pa.int64()), ("value", pa.int64())])


def divergences(docs: DataFrame, most_terms: int = 200, block_terms: int = BLOCK_TERMS, block_sources: int = BLOCK_SOURCES) -> DataFrame:
    """How far each source of ``docs`` (lang, source, text) is from the others of its language, and by which terms it stands out.

    Part ``pair`` has a row for each other source, ``value`` being the summed
    (p - q)^2 / q over all kept terms of the language, with p the source's
    probability of a term and q the other's. Part ``term`` has the source's
    terms with p above q, the language's, up to ``most_terms``. Ranks go by
    falling value, then by name. Languages without kept terms diverge by 0.
    """
    cells, terms, groups = term_counts(docs)
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_n"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    groups = groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").select(
        "lang", "source", number.alias("number"), known("terms").alias("terms"), (known("n") + known("terms")).alias("total"), (known("lang_n") + known("terms")).alias("lang_total")
    )
    groups = materialize(groups, "sources")

    counted = cells.join(groups, ["lang", "source"])
    p, q = _share(F.col("n"), F.col("total")), _share(F.col("lang_n"), F.col("lang_total"))
    priced = counted.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    shown = priced.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= most_terms)

    blocks = F.greatest(F.ceil(F.col("terms") / block_terms), F.lit(1)).cast("int")
    term_block = F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block")
    widths = terms.join(langs.select("lang", "terms"), "lang").groupBy("lang", term_block).agg(F.count("*").alias("width"))
    source_blocks = groups.groupBy("lang").agg((F.floor(F.max("number") / block_sources)).cast("int").alias("last"))
    about = groups.select("lang", "number", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(None).cast("string").alias("term"), _share(0, F.col("total")).alias("p"))
    about = about.join(widths, ["lang", "block"], "left").withColumn("width", known("width"))
    matrix = counted.select("lang", "number", term_block, "term", p.alias("p"), F.lit(None).cast("long").alias("width")).unionByName(about)
    own = F.floor(F.col("number") / block_sources).cast("int")
    matrix = matrix.join(source_blocks, "lang").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
    matrix = matrix.withColumn("low", F.least(own, "other")).withColumn("high", F.greatest(own, "other")).drop("other", "last")
    pairs = matrix.groupBy("lang", "block", "low", "high").applyInArrow(lambda block: _compare_block(block, block_sources), "lang string, a long, b long, value long")
    pairs = pairs.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    names = groups.select("lang", F.col("number").alias("a"), "source"), groups.select("lang", F.col("number").alias("b"), F.col("source").alias("item"))
    pairs = pairs.join(names[0], ["lang", "a"]).join(names[1], ["lang", "b"]).withColumn("rank", F.row_number().over(ranked))

    part = lambda rows, name: rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs, "pair").unionByName(part(shown, "term"))
