"""Order-dependent steps within a group, without one task per group.

A window partitioned by a session or user puts all of that key's rows in one
task, so a single hot key (a crawler, a load test) stalls the stage. Here a
group is split into time buckets: rows are shuffled once by (group, bucket),
ordered work runs per bucket, and what crosses a bucket boundary is carried by
a summary with one row per (group, bucket). That summary's size per group is
bounded by the group's time span, not by its row count. Every branch reads the
same shuffle, so the input is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width for splitting a group's rows by event time.
BUCKET_SECONDS = 60


def time_bucket(ts: Column, seconds: int = BUCKET_SECONDS) -> Column:
    """A monotone bucket number of a timestamp."""
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000)).cast("long")


def bucketed(df: DataFrame, group: list[str], bucket: Column) -> DataFrame:
    """Add the bucket column ``_b`` and shuffle once by (group, bucket)."""
    return df.withColumn("_b", bucket).repartition(*group, "_b")


def _row(order: list[str], value: str) -> Column:
    """A struct that sorts like ``order`` and carries ``value`` last."""
    return F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("_v"))


def consecutive_pair_counts(
    df: DataFrame, group: list[str], order: list[str], value: str, bucket: Column
) -> DataFrame:
    """How often ``<value>`` b directly follows a within a group under the
    total order ``order``: rows (``prev_<value>``, ``<value>``, ``pairs``).

    ``bucket`` must be non-decreasing in ``order``. Pairs inside a bucket are
    counted from a window over the bucket. Pairs that cross buckets come from
    a second branch over the same shuffle, which keeps only the first and last
    row of each bucket; the window over a group runs on these alone, so no
    stage holds more than one bucket of a group's rows.
    """
    prev_name = f"prev_{value}"
    b = bucketed(df.select(*group, *order, value), group, bucket)
    w = Window.partitionBy(*group, "_b").orderBy(*order)
    inner = (
        b.select(
            F.lag(F.col(value)).over(w).alias(prev_name),
            F.col(value),
            F.lag(F.lit(1)).over(w).isNull().alias("_first"),
        )
        .where(~F.col("_first"))
        .groupBy(prev_name, value)
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    row = _row(order, value)
    ends = b.groupBy(*group, "_b").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    before = F.lag("_hi").over(Window.partitionBy(*group).orderBy("_b"))
    crossing = (
        ends.select(before.alias("_before"), "_lo")
        .where(F.col("_before").isNotNull())
        .groupBy(F.col("_before._v").alias(prev_name), F.col("_lo._v").alias(value))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    return inner.unionByName(crossing).groupBy(prev_name, value).agg(F.sum("pairs").alias("pairs"))


def gap_session_fragments(
    df: DataFrame, group: list[str], ts: str, gap_micros: int, bucket: Column, measures: dict[str, Column]
) -> DataFrame:
    """Number gap-separated sessions within each group and aggregate them.

    A session starts at a group's first row and at every row whose time is
    more than ``gap_micros`` after the previous row's. Returns one row per
    (group, ``session_seq``) with ``session_start``, ``session_end`` and the
    ``measures`` (name -> aggregate Column whose partial results can be
    summed, such as counts and sums).

    Within a bucket, rows are cut into fragments at internal gaps and each
    fragment is aggregated. Fragments are then few (per group, about one per
    bucket plus one per session), so a window over a group's fragments in
    order numbers the sessions: a fragment opens a session when it follows an
    internal gap or when the gap from the previous fragment's end is too long.
    The plan is one line of stages: no branch re-reads the input.
    """
    b = bucketed(df, group, bucket)
    w = Window.partitionBy(*group, "_b").orderBy(ts)
    prev = F.lag(ts).over(w)
    cut = prev.isNotNull() & ((F.unix_micros(ts) - F.unix_micros(prev)) > gap_micros)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    cuts = b.withColumn("_cut", cut.cast("int")).withColumn("_frag", F.sum("_cut").over(run))
    frags = cuts.groupBy(*group, "_b", "_frag").agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), *[m.alias(n) for n, m in measures.items()]
    )
    wf = Window.partitionBy(*group).orderBy("_b", "_frag")
    prev_end = F.lag("_end").over(wf)
    opens = (
        prev_end.isNull()
        | (F.col("_frag") > 0)
        | ((F.unix_micros("_start") - F.unix_micros(prev_end)) > gap_micros)
    ).cast("long")
    numbered = frags.withColumn("_opens", opens).withColumn(
        "session_seq", F.sum("_opens").over(wf.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy(*group, "session_seq").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        *[F.sum(n).alias(n) for n in measures],
    )
