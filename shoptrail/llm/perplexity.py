"""Quality by perplexity under an n-gram model of trusted text.

The model is interpolated modified Kneser-Ney over the bytes of UTF-8, so it
covers every script. Counts live in sharded tables, never in one place:
documents are cut into blocks, each block asks for the n-grams that occur in
it, a join answers with their probabilities, and the answers meet the block's
documents again for scoring. A document is rejected if its perplexity is above
nearly all trusted documents of its language that aren't much shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.texts import in_small_batches, portions, sent
from shoptrail.session import materialize

ORDER = 4

#: Bytes of text in a block of documents, and the least number of blocks.
BLOCK_BYTES = 32_000_000
LEAST_BLOCKS = 32

#: A text is compared with trusted texts from the longest of these lengths in characters that it reaches: the perplexity
#: of a few words varies widely and says nothing of long texts.
LENGTHS = (300, 100, 0)

#: Fewer trusted texts than this give no limit of their own to a length; the next shorter length's holds.
LEAST_TRUSTED = 30


def byte_grams(text: str | None) -> np.ndarray:
    """The n-gram that ends at each byte of a text, as one number; the text starts after line feeds."""
    data = np.frombuffer(("\n" * (ORDER - 1) + (text or "")).encode("utf-8", "replace"), np.uint8).astype(np.int64)
    grams = data[: len(data) - ORDER + 1].copy()
    for k in range(1, ORDER):
        grams = grams << 8 | data[k : len(data) - ORDER + 1 + k]
    return grams


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams and their counts, a portion of the texts at a time."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"gram": grams, "n": n})

    for batch in portions(batches):
        for text in batch["text"].to_pylist():
            held.append(byte_grams(text))
            size += len(held[-1])
            if size > 2_000_000:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def _levels(grams: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Order, n-grams and counts from the longest down to pairs; shorter ones count the different bytes before them."""
    for order in range(ORDER, 1, -1):
        yield order, grams, counts
        grams, counts = np.unique(grams & ((1 << 8 * (order - 1)) - 1), return_counts=True)


def _summary(group: pd.DataFrame) -> pd.DataFrame:
    """How many n-grams of each order occur once to four times; and, as order 1, how many bytes come before each byte."""
    found = []
    for order, grams, counts in _levels(*group.sort_values("gram")[["gram", "n"]].to_numpy().T):
        found += [(order, k, int((counts == k).sum())) for k in (1, 2, 3, 4)]
    found += [(1, int(g & 255), 1) for g in grams]
    return pd.DataFrame(found, columns=["order", "k", "n"])


class _KneserNey:
    """Discounts of each order and the probabilities of single bytes."""

    def __init__(self, summary: pd.DataFrame) -> None:
        self.discounts = {}
        for order in range(2, ORDER + 1):
            n = summary[summary["order"] == order].set_index("k")["n"].reindex([1, 2, 3, 4], fill_value=0).to_numpy(float) + 1
            y = n[0] / (n[0] + 2 * n[1])
            self.discounts[order] = np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.85])
        before = summary[summary["order"] == 1].set_index("k")["n"].reindex(range(256), fill_value=0).to_numpy(float)
        self.bytes = (before + 0.5) / (before + 0.5).sum()

    def answer(self, group: pd.DataFrame) -> pd.DataFrame:
        """Log probabilities of all n-grams of a group, whose ``n`` is 0 where the trusted text lacks them.

        All n-grams with the same last but one byte are together, so every
        shorter n-gram and every context that they need is too.
        """
        group = group.sort_values("gram")
        asked = group["gram"].to_numpy()
        known = group[group["n"] > 0]
        chance = self.bytes[asked & 255]
        for order, grams, counts in reversed(list(_levels(known["gram"].to_numpy(), known["n"].to_numpy()))):
            if not len(grams):
                continue
            cut = self.discounts[order][np.minimum(counts, 3)]
            contexts, own = np.unique(grams >> 8, return_inverse=True)
            total, freed = np.bincount(own, counts), np.bincount(own, cut)
            part = asked & ((1 << 8 * order) - 1)
            at, of = np.searchsorted(grams, part).clip(max=len(grams) - 1), np.searchsorted(contexts, part >> 8).clip(max=len(contexts) - 1)
            seen, heard = grams[at] == part, contexts[of] == part >> 8
            chance = np.where(heard, (np.where(seen, counts[at] - cut[at], 0) + freed[of] * chance) / total[of], chance)
        return pd.DataFrame({"gram": asked, "logp": np.log(chance)})


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``_trusted`` and ``_perplexity`` per byte under a model of the documents whose doc_id is in ``trusted``.

    Texts are read and never handed back, so ask for what else is needed of them before. Null and empty texts have no perplexity; without trusted text all bytes are as likely.
    """
    columns = in_small_batches(docs).columns
    ids = trusted.select(F.col("doc_id").alias("_id")).filter("_id is not null").distinct()
    marked = docs.join(sent(ids), docs["doc_id"] == F.col("_id"), "left").select(*columns, F.col("_id").isNotNull().alias("_trusted"))
    middle = F.shiftright("gram", 8).bitwiseAND(255)
    tally = marked.filter("_trusted").select("text").mapInArrow(_tally, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    tally = materialize(tally, "grams")
    summary = tally.groupBy(middle).applyInPandas(_summary, "order int, k int, n long").groupBy("order", "k").agg(F.sum("n").alias("n")).toPandas()
    model = _KneserNey(summary)

    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(LEAST_BLOCKS, size // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in portions(batches, 2000):
            for number, text in zip(batch["_block"].to_pylist(), batch["text"].to_pylist()):
                held.setdefault(number, []).append(np.unique(byte_grams(text)))
            for number, parts in held.items():
                held[number] = [np.unique(np.concatenate(parts))]
        for number, (grams,) in held.items():
            yield pa.RecordBatch.from_pydict({"_block": pa.array(np.full(len(grams), number, np.int32)), "gram": grams})

    asked = materialize(docs.select("text", block.alias("_block")).mapInArrow(ask, "_block int, gram long").distinct(), "asked")
    every = asked.select("gram", F.lit(0).cast("long").alias("n")).unionByName(tally).groupBy("gram").agg(F.max("n").alias("n"))
    answers = every.groupBy(middle).applyInPandas(lambda group: model.answer(group), "gram long, logp double")

    def score(documents: pa.Table, table: pa.Table) -> pa.Table:
        table = table.sort_by("gram")
        grams, logp = table["gram"].to_numpy(), table["logp"].to_numpy()
        texts = (t.as_py() for t in documents["text"])
        found = [float(np.exp(-logp[np.searchsorted(grams, byte_grams(t))].mean())) if t else None for t in texts]
        return documents.drop_columns(["_block", "text"]).append_column("_perplexity", pa.array(found, pa.float64()))

    schema = marked.drop("text").schema.add("_perplexity", "double")
    told = asked.join(answers, "gram")
    return marked.withColumn("_block", block).groupBy("_block").cogroup(told.groupBy("_block")).applyInArrow(score, schema)


def keep_fluent(docs: DataFrame, trusted: DataFrame, quantile: float = 0.999) -> DataFrame:
    """``docs`` without those that :func:`judge` rejects; all columns stay."""
    key = F.struct(F.xxhash64("doc_id", "lang", "text"), F.xxhash64("text"))
    scored = perplexities(docs.select("doc_id", "lang", "text", F.length("text").alias("_length"), key.alias("_key")), trusted)
    judged = judge(materialize(scored.drop("doc_id"), "perplexities"), quantile)
    rejected = sent(materialize(judged.filter("not _kept").select("_key").distinct(), "rejected"))
    return docs.join(rejected, key == rejected["_key"], "left_anti")


def judge(scored: DataFrame, quantile: float = 0.999) -> DataFrame:
    """``scored`` with ``_kept``: whether the perplexity is at most that quantile of the trusted documents of its language.

    Only trusted documents from the same of ``LENGTHS`` count, by ``_length``.
    Languages without trusted documents share the quantiles of all. Documents
    without a perplexity are kept, and so are all if none is trusted.
    """
    limits = []
    for length in LENGTHS:
        those = F.when(F.col("_length") >= length, F.col("_perplexity"))
        enough = F.count(those) >= (LEAST_TRUSTED if length else 1)
        limits.append(F.when(enough, F.percentile_approx(those, F.lit(quantile), F.lit(20000))).alias(f"_from{length}"))
    trusted = scored.filter("_trusted and _perplexity is not null")
    own = trusted.groupBy(F.col("lang").alias("_lang")).agg(*limits)
    overall = trusted.agg(*limits).first()
    reached = lambda limit: [F.when(F.col("_length") >= length, limit(f"_from{length}")) for length in LENGTHS]
    limit = F.coalesce(*reached(F.col), *reached(lambda name: F.lit(overall[name])))
    kept = F.coalesce(F.col("_perplexity") <= limit, F.lit(True))
    return scored.join(own, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn("_kept", kept).drop(*own.columns)
