"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Word counts, symbols and repeats of each document become a vector. For every
language and source, the minimum covariance determinant estimate finds the
centre and spread of the most compact three quarters of its vectors, so junk
documents cannot widen it; documents far from the centre by Mahalanobis distance
are rejected. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.texts import SPACES
from shoptrail.session import materialize

#: Windows of so many words count as repeated if found again in the text.
WINDOW = 8

#: Fewer documents than this do not make an estimate of their own.
LEAST_GROUP = 200

#: Squared distances beyond this are outliers: chance puts fewer than one normal vector in a million there.
CUTOFF = 37.0

#: The median of the squared length of a standard normal vector of five numbers.
_CHI_MEDIAN = 4.351

#: The vector's numbers in SQL, each with a spread below which differences do not matter.
_FEATURES = {
    "ln(1 + n_words)": 0.5,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.05,
    "ln(1 + n_dup_lines)": 0.5,
    "n_repeat_words / n_words": 0.1,
}


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and five counts of each text; all 0 for null, empty and blank texts.

    n_words; word_chars, the code points in words; n_symbols; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words, words that lie in
    an eight-word window found at least twice in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    blanks = " \t\n\u000b\f\r"
    base = docs.select(
        "doc_id", "lang", "source",
        F.filter(F.split(text, f"[{SPACES}]+"), lambda x: x != "").alias("words"),
        F.length(F.translate(text, blanks, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    starts = F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))
    windows = base.select(
        "*", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("windows"),
    ).drop("words", "lines")
    # only texts with a repeated window need their windows sorted
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("ordered", F.when(repeated, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("ordered", k)["h"] == x["h"], F.lit(False))
    again = F.filter("ordered", lambda x, k: same(x, k - 1) | same(x, k + 1))
    places = ordered.withColumn("places", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return places.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _grouped(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``part``: the language and source, or the language, or ``all``, whichever has enough rows."""
    sizes = vectors.groupBy("lang", "source").agg(F.count("*").alias("n"))
    rest = sizes.filter(F.col("n") < LEAST_GROUP).groupBy("lang").agg(F.sum("n").alias("rest")).withColumnRenamed("lang", "_of")
    own = F.to_json(F.struct("lang", "source"))
    parts = sizes.join(rest, F.col("lang").eqNullSafe(F.col("_of")), "left").select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.when(F.col("n") >= LEAST_GROUP, own).when(F.col("rest") >= LEAST_GROUP, F.to_json(F.struct("lang"))).otherwise("all").alias("part"),
    )
    return vectors.join(parts, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))).drop("_lang", "_source")


def _estimates(rows: DataFrame) -> DataFrame:
    """Per part: means ``m0``.. and the matrix ``w..`` that makes its rows' spread a unit sphere."""
    k = range(len(_FEATURES))
    moments = [F.avg(f"x{i}").alias(f"m{i}") for i in k] + [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in k for j in k if j <= i]
    table = rows.groupBy("part").agg(F.count("*").alias("n"), *moments).filter(F.col("n") >= LEAST_GROUP // 4)
    # Cholesky factor of the covariance, then the inverse of the factor, one column at a time
    for i in k:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{p}") * F.col(f"l{j}{p}") for p in range(j)), F.lit(0.0))
            least = list(_FEATURES.values())[i] ** 2
            table = table.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least) if i == j else rest / F.col(f"l{j}{j}"))
    for i in k:
        for j in range(i + 1):
            rest = F.lit(1.0 if i == j else 0.0) - sum((F.col(f"l{i}{p}") * F.col(f"w{p}{j}") for p in range(j, i)), F.lit(0.0))
            table = table.withColumn(f"w{i}{j}", rest / F.col(f"l{i}{i}"))
    return table.select("part", *[f"m{i}" for i in k], *[f"w{i}{j}" for i in k for j in k if j <= i])


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance; null if their part has no estimate."""
    k = range(len(_FEATURES))
    parts = [sum(F.col(f"w{i}{j}") * (F.col(f"x{j}") - F.col(f"m{j}")) for j in range(i + 1)) for i in k]
    columns = [F.col(c) for c in rows.columns]
    return rows.join(estimates, "part", "left").select(*columns, sum(F.pow(p, F.lit(2.0)) for p in parts).alias("distance"))


def judge(stats: DataFrame, steps: int = 4) -> DataFrame:
    """``stats`` with base_failed and kept.

    base_failed: under 20 words, or over 30% of them in repeated windows. Rows
    that pass are kept unless they are outliers of their language and source;
    where these have too few documents, of the language, or of all such
    documents. Documents of a group that is too small even then are kept.
    ``steps`` are the concentration steps from the first, robust estimate.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = materialize(stats.withColumn("base_failed", failed), "statistics")
    good = stats.filter(~F.col("base_failed")).select("*", *[F.expr(f"double({value})").alias(f"x{i}") for i, value in enumerate(_FEATURES)])
    rows = materialize(_grouped(good), "vectors")

    # first distance: from the medians, in units of the median deviation
    k = range(len(_FEATURES))
    floors = list(_FEATURES.values())
    quartiles = rows.groupBy("part").agg(*[F.percentile_approx(f"x{i}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(f"q{i}") for i in k])
    far = sum(F.pow((F.col(f"x{i}") - F.col(f"q{i}")[1]) / (F.col(f"q{i}")[2] - F.col(f"q{i}")[0] + floors[i]), F.lit(2.0)) for i in k)
    ranked = rows.join(quartiles, "part").select("part", *[f"x{i}" for i in k], far.alias("distance"))
    for _ in range(steps):
        limits = ranked.groupBy("part").agg(F.percentile_approx("distance", F.lit(0.75), F.lit(1000)).alias("limit"))
        compact = ranked.join(limits, "part").filter(F.col("distance") <= F.col("limit"))
        estimates = materialize(_estimates(compact), "estimates")
        ranked = _distances(rows.select("part", *[f"x{i}" for i in k]), estimates)

    scales = ranked.groupBy("part").agg((F.greatest(F.percentile_approx("distance", F.lit(0.5), F.lit(1000)), F.lit(_CHI_MEDIAN)) / _CHI_MEDIAN).alias("scale"))
    judged = _distances(rows, estimates).join(scales, "part").withColumn("distance", F.col("distance") / F.col("scale"))
    judged = judged.select(*stats.columns, "distance", F.coalesce(F.col("distance") <= CUTOFF, F.lit(True)).alias("kept"))
    return judged.unionByName(stats.filter("base_failed").withColumn("kept", F.lit(False)), allowMissingColumns=True)


def verdicts(docs: DataFrame) -> DataFrame:
    """Counts, base_failed, distance and kept for each row of ``docs`` (doc_id, text, lang, source)."""
    return judge(statistics(docs))

