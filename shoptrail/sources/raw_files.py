"""Landed raw files: gzipped JSON Lines, one event per line.

Landed files are read as text lines and parsed with the strict record rule of
:mod:`shoptrail.functions.parsing`, so a malformed line never fails a job and
never turns into a half-parsed row. Gzip files cannot be split: each file is
read by one task, so producers should land several files per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.parsing import numeric_double
from shoptrail.operators.cleaning import parse_lines
from shoptrail.schemas import EVENT_FIELDS, MINUTE_KEYS

# Only a newline ends a line; a stray carriage return stays inside the line.
LINE_OPTIONS = {"lineSep": "\n"}


def read_landed_lines(spark: SparkSession, root: str | None = None, paths: list[str] | None = None) -> DataFrame:
    """Lines of every file under ``root`` at any depth, whatever its suffix,
    or of the given file ``paths``. Columns: ``line``, ``file_path``."""
    reader = spark.read.options(**LINE_OPTIONS)
    if paths is not None:
        if not paths:
            return spark.createDataFrame([], "line string, file_path string")
        df = reader.text(paths)
    else:
        df = reader.option("recursiveFileLookup", "true").text(root)
    return df.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))


def scan_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed records as the nine fields in text, with ``malformed`` flags.

    Blank lines are dropped; malformed lines stay visible with NULL fields.
    """
    lines = read_landed_lines(spark, root)
    return parse_lines(lines).where(~F.col("blank")).select("file_path", *EVENT_FIELDS, "malformed")


def scan_inferred_schema(spark: SparkSession, root: str):
    """The schema Spark infers from the landed JSON, for drift logging."""
    return spark.read.option("recursiveFileLookup", "true").json(root).schema


def _integer_text(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("int"))


def typed_bronze(parsed: DataFrame) -> DataFrame:
    """The raw table's typed view: quantity as int where the text is an
    integer, price as double where it is a number, else NULL."""
    return parsed.withColumn("quantity", _integer_text(F.col("quantity"))).withColumn(
        "price", numeric_double(F.col("price"))
    )


def landing_minute_keys(ts: Column) -> list[Column]:
    """Zero-padded year, month, day, hour and minute strings of a UTC time."""
    fmts = ("yyyy", "MM", "dd", "HH", "mm")
    return [F.date_format(ts, f).alias(k) for f, k in zip(fmts, MINUTE_KEYS)]


def write_bronze(records: DataFrame, root: str, landed_at: str = "landed_at") -> None:
    """Write records as gzipped JSON Lines under minute partitions of landing time.

    Every one of the nine keys is written, NULL as JSON null. The nine fields
    are written as JSON strings (their text), so reading back gives the same
    text. Files are rebalanced by minute so a busy minute is split into
    several files rather than one oversized one.
    """
    out = records.select(*EVENT_FIELDS, *landing_minute_keys(F.col(landed_at)))
    (
        out.hint("rebalance", *MINUTE_KEYS)
        .write.mode("append")
        .partitionBy(*MINUTE_KEYS)
        .option("compression", "gzip")
        .option("ignoreNullFields", "false")
        .json(root)
    )


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Read files written by :func:`write_bronze`: nine text fields and the
    five landing partitions as zero-padded strings."""
    schema = ", ".join([f"`{f}` string" for f in EVENT_FIELDS] + [f"{k} string" for k in MINUTE_KEYS])
    return spark.read.schema(schema).json(root)
