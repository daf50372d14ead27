"""From raw lines to clean event rows.

The chain is narrow: no shuffle, one pass, JVM expressions only. Each step is a
``DataFrame -> DataFrame`` function so it can be reused on a stream, and
``clean_events`` chains them in order. Only ``drop_incomplete`` removes rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.parsing import (
    INT_MAX,
    is_blank,
    iso_instant,
    numeric_double,
    number_spelling,
    sole_record,
    wrapped_records,
)
from shoptrail.schemas import CLEAN_COLUMNS, EVENT_FIELDS, REQUIRED_FIELDS


# --- raw lines -> records -------------------------------------------------


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``blank``, ``malformed`` and the nine fields as text, one row per line.

    Blank lines (empty or only spaces) are not records. Any other line that is
    not exactly one strict JSON object is malformed and has NULL fields.

    The record is decided on and taken out by a generator (an outer explode
    of one element). Filters on the fields cannot move below a generator, so
    the optimizer never copies the JSON parse into a pushed-down filter: each
    line is parsed once.
    """
    line = F.col(line_col)
    cols = lines.columns
    wrapped = lines.select(*cols, wrapped_records(line).alias("_arr"))
    split = wrapped.select(*cols, F.explode_outer(F.array(sole_record(line, F.col("_arr")))).alias("_rec"))
    return (
        split
        .withColumn("blank", is_blank(line))
        .withColumn("malformed", ~F.col("blank") & F.col("_rec").isNull())
        .select(*cols, "blank", "malformed", *[F.col("_rec").getField(f).alias(f) for f in EVENT_FIELDS])
    )


def raw_event_parse(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: file_id, line_no, the nine fields as text, malformed."""
    fields = [number_spelling(F.col("line"), f, F.col(f)).alias(f) for f in EVENT_FIELDS]
    return (
        parse_lines(lines)
        .where(~F.col("blank"))
        .select("file_id", "line_no", *fields, "malformed")
    )


def records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed records only: the nine text fields plus the ``keep`` columns."""
    return (
        parse_lines(lines)
        .where(~F.col("blank") & ~F.col("malformed"))
        .select(*keep, *EVENT_FIELDS)
    )


# --- the cleaning steps, in order -----------------------------------------


def drop_incomplete(df: DataFrame, required=REQUIRED_FIELDS) -> DataFrame:
    """Drop rows with a NULL required field; empty strings pass."""
    return df.dropna(subset=list(required))


def normalize_event_type(df: DataFrame) -> DataFrame:
    """Trim spaces and lower-case; unknown types are kept as they are."""
    return df.withColumn("event_type", F.lower(F.trim("event_type")))


def trim_category(df: DataFrame) -> DataFrame:
    """Trim spaces only; case is kept and a blank category becomes ''."""
    return df.withColumn("category", F.trim("category"))


def parse_event_time(df: DataFrame) -> DataFrame:
    """``timestamp`` text with a zone -> ``event_ts`` (UTC instant) or NULL."""
    return df.withColumn("event_ts", iso_instant(F.col("timestamp")))


def derive_event_date(df: DataFrame) -> DataFrame:
    """Calendar day of ``event_ts`` in the session zone (UTC)."""
    return df.withColumn("event_date", F.to_date("event_ts"))


def derive_time_partitions(df: DataFrame) -> DataFrame:
    """Zero-padded string year, month, day and 24-hour hour of ``event_ts``."""
    ts = F.col("event_ts")
    return (
        df.withColumn("year", F.date_format(ts, "yyyy"))
        .withColumn("month", F.date_format(ts, "MM"))
        .withColumn("day", F.date_format(ts, "dd"))
        .withColumn("hour", F.date_format(ts, "HH"))
    )


def cast_quantity(df: DataFrame) -> DataFrame:
    """Number or numeric text -> int, truncating fractions; NULL beyond int range."""
    q = numeric_double(F.col("quantity").cast("string"))
    in_range = (q > -(INT_MAX + 2.0)) & (q < INT_MAX + 1.0)
    return df.withColumn("quantity", F.when(in_range, q.try_cast("int")))


def cast_price(df: DataFrame) -> DataFrame:
    """Number or numeric text -> double; NULL otherwise."""
    return df.withColumn("price", numeric_double(F.col("price").cast("string")))


def null_negative_quantity(df: DataFrame) -> DataFrame:
    """A negative quantity becomes NULL; zero and the row are kept."""
    return df.withColumn("quantity", F.when(F.col("quantity") >= 0, F.col("quantity")))


def null_negative_price(df: DataFrame) -> DataFrame:
    """A negative price becomes NULL; zero and the row are kept."""
    return df.withColumn("price", F.when(F.col("price") >= 0, F.col("price")))


def derive_revenue(df: DataFrame) -> DataFrame:
    """price * quantity on purchases; NULL on other events or a NULL factor."""
    return df.withColumn(
        "revenue",
        F.when(F.col("event_type") == "purchase", F.col("price") * F.col("quantity")),
    )


CLEANING_STEPS = (
    drop_incomplete,
    normalize_event_type,
    trim_category,
    parse_event_time,
    derive_event_date,
    derive_time_partitions,
    cast_quantity,
    cast_price,
    null_negative_quantity,
    null_negative_price,
    derive_revenue,
)


def clean_records(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply every cleaning step to records of nine text fields.

    Returns the fifteen clean columns, after any ``keep`` columns.
    """
    out = recs
    for step in CLEANING_STEPS:
        out = out.transform(step)
    return out.select(*keep, *CLEAN_COLUMNS)


def clean_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw lines (``file_id, line_no, line``) -> clean event rows.

    Repeats stay; one row per surviving record. ``keep`` carries lineage
    columns such as ``file_id`` and ``line_no`` in front of the fifteen.
    """
    return clean_records(records(lines, keep=keep), keep=keep)
