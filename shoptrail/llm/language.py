"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
n-grams. Document frequencies are counted over all labelled documents. The
regression is fitted with the follow-the-regularised-leader rule and
elastic-net penalties on a bounded sample, in shards whose weights are
averaged; a temperature fitted on documents kept out of the fit calibrates the
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.texts import from_texts, mix

#: The answer for texts without a letter.
UNDETERMINED = "und"

BITS = 17
LONGEST = 4


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, its letter in lower case, or a space if it is no letter."""
    points = np.full(0x110000, 32, np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            points[point] = ord(lower) if len(lower) == 1 else point
    return points


def gram_buckets(text: str | None) -> np.ndarray:
    """Buckets of all character n-grams of one to four characters; none if there is no letter.

    Runs of other characters than letters count as one space.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
    points = _letters()[points]
    spaces = points == 32
    if spaces.all():
        return np.zeros(0, np.int64)
    keep = ~spaces
    keep[1:] |= ~spaces[:-1]
    points = points[keep]
    found = []
    grams = np.zeros(len(points), np.uint64)
    for n in range(1, min(LONGEST, len(points)) + 1):
        grams = (grams[: len(points) - n + 1] << np.uint64(16)) ^ points[n - 1 :] ^ (grams[: len(points) - n + 1] >> np.uint64(48))
        found.append(mix(grams + np.uint64(n << 60)) >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.int64)


@dataclass
class LanguageModel:
    """Fitted languages, inverse document frequencies, weights per bucket and language, and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        """Scores of a document: TF-IDF weights that sum to one, times the model's weights."""
        idf = self.idf[buckets]
        return idf @ self.weights[buckets] / idf.sum() + self.bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per bucket (language null) and per language (bucket -1) of one partition."""
    counts, seen, languages = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, bool), {}
    for batch in batches:
        for text, language in zip(batch["text"], batch["lang"]):
            buckets = gram_buckets(text)
            if len(buckets):
                languages[language] = languages.get(language, 0) + 1
                seen[buckets] = True
                counts += seen
                seen[buckets] = False
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"lang": None, "bucket": used, "n": counts[used]})
    yield pd.DataFrame({"lang": list(languages), "bucket": -1, "n": list(languages.values())})


def _train(texts: pd.Series, classes: np.ndarray, model: LanguageModel, passes: int, alpha: float, l1: float, l2: float):
    """Follow the regularised leader over one shard of the sample."""
    k = len(model.languages)
    z, n = np.zeros((1 + (1 << BITS), k)), np.zeros((1 + (1 << BITS), k))
    documents = []
    for text in texts:
        buckets, times = np.unique(gram_buckets(text), return_counts=True)
        tfidf = times * model.idf[buckets]
        documents.append((np.r_[buckets, 1 << BITS], np.r_[tfidf / tfidf.sum(), 0.02]))
    for _ in range(passes):
        for (rows, x), label in zip(documents, classes):
            zr, nr = z[rows], n[rows]
            w = -np.sign(zr) * np.maximum(np.abs(zr) - l1, 0) / ((1 + np.sqrt(nr)) / alpha + l2)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            sigma = (np.sqrt(nr + g * g) - np.sqrt(nr)) / alpha
            z[rows], n[rows] = zr + g - sigma * w, nr + g * g
    return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / alpha + l2)


def fit(
    labelled: DataFrame,
    sample_per_language: int = 2000,
    shards: int = 6,
    passes: int = 3,
    alpha: float = 200.0,
    l1: float = 1e-5,
    l2: float = 1e-6,
) -> LanguageModel | None:
    """Fit a model on (doc_id, text, lang) rows; None if no row has both a letter and a language.

    All rows count towards document frequencies. ``sample_per_language`` bounds
    the rows of each language in the fit, picked by a hash of the text.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("text", "lang")
    counts = labelled.mapInPandas(_frequencies, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    per_language = counts[counts["bucket"] < 0].set_index("lang")["n"].sort_index()
    if per_language.empty:
        return None
    languages, total = list(per_language.index), int(per_language.sum())
    df = np.zeros(1 << BITS)
    terms = counts[counts["bucket"] >= 0]
    df[terms["bucket"]] = terms["n"]
    k = len(languages)
    model = LanguageModel(languages, np.log((1 + total) / (1 + df)) + 1, np.zeros((1 << BITS, k)), np.zeros(k))

    share = F.create_map(*[F.lit(x) for lang, n in per_language.items() for x in (lang, sample_per_language / n)])
    spot = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.filter(spot < share[F.col("lang")]).withColumn("shard", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(10 * shards)))

    def train(group: pd.DataFrame) -> pd.DataFrame:
        group = group[[len(gram_buckets(t)) > 0 for t in group["text"]]].sort_values(["text", "lang"]).sample(frac=1, random_state=7)
        weights = _train(group["text"], group["lang"].map(languages.index).to_numpy(int), model, passes, alpha, l1, l2)
        rows, classes = np.nonzero(weights)
        return pd.DataFrame({"bucket": rows, "class": classes, "weight": weights[rows, classes] * len(group), "docs": len(group)})

    # a tenth of the sample is kept for the temperature
    fitted = sample.filter(F.col("shard") >= shards).withColumn("shard", F.col("shard") % shards)
    weights = (
        fitted.groupBy("shard").applyInPandas(train, "bucket long, class int, weight double, docs long")
        .groupBy("bucket", "class").agg(F.sum("weight").alias("weight")).toPandas()
    )
    summed = np.zeros((1 + (1 << BITS), k))
    summed[weights["bucket"], weights["class"]] = weights["weight"]
    summed /= max(1, fitted.count())
    model.weights, model.bias = summed[:-1].astype(np.float32), summed[-1] * 0.02

    temperatures = np.geomspace(0.05, 20, 61)

    def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(temperatures))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if len(buckets := gram_buckets(text)):
                    right = _softmax(model.logits(buckets) / temperatures[:, None])[:, languages.index(lang)]
                    total -= np.log(np.maximum(right, 1e-12))
        yield pd.DataFrame({"k": range(len(temperatures)), "loss": total})

    kept = sample.filter(F.col("shard") < shards).mapInPandas(losses, "k int, loss double").groupBy("k").agg(F.sum("loss").alias("loss")).toPandas()
    if len(kept) and kept["loss"].max() > 0:
        model.temperature = float(temperatures[kept.sort_values(["loss", "k"])["k"].iloc[0]])
    return model


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score (the calibrated probability) for every row of ``docs``.

    Texts that are null, empty or without letters, and all texts if there is
    no model, get ``und`` and 0.
    """

    def score(text: str | None) -> tuple[str, float]:
        buckets = gram_buckets(text)
        if model is None or not len(buckets):
            return UNDETERMINED, 0.0
        odds = _softmax(model.logits(buckets) / model.temperature)
        return model.languages[int(odds.argmax())], float(odds.max())

    return from_texts(docs, lambda texts: [score(t) for t in texts], "lang_pred string, score double")
