"""The corpus jobs as queries: each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (
    decontamination, fill_middle, jaccard_join, language, main_text, mixing, perplexity, quality_outliers, repeated_passages, secret_scan, source_divergence, toxicity,
    web_archive,
)
from shoptrail.llm.texts import fold_of
from shoptrail.session import fresh_dir, materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False))
    model = language.fit(docs.filter(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    return mixing.words_taken(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False))
    model = toxicity.fit(docs.filter(~held_out), _table(spark, folder, "labels"))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality_outliers.verdicts(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and where it starts."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word n-grams are at least 90% alike."""
    return jaccard_join.link_documents(_table(spark, folder, "documents"), width=3, percent=90).select("doc_id", "n_shingles", "component_id")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of the good ones, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text", F.length("text").alias("_length"))
    scored = perplexity.perplexities(docs, _table(spark, folder, "labels").filter("quality = 1"))
    return perplexity.judge(materialize(scored, "perplexities")).select("doc_id", "lang", F.col("_perplexity").alias("perplexity"), F.col("_kept").alias("kept"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to a content-addressed archive and read back from it."""
    path = fresh_dir(spark, "archive")
    web_archive.write_archive(web_archive.to_records(_table(spark, folder, "pages")), path)
    number = lambda header: F.regexp_extract(web_archive.header_value(header), "urn:page:(-?[0-9]+)", 1).try_cast("long")
    return web_archive.read_archive(spark, path).select(
        number("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        web_archive.header_value("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms by which each stands out."""
    return source_divergence.divergences(_table(spark, folder, "documents"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages of 20 words or more, and a digest of the others."""
    kept = repeated_passages.remove_repeats(_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fill_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for learning to fill gaps, with digests of the output and of the text restored from it."""
    return fill_middle.digests(_table(spark, folder, "documents"))
