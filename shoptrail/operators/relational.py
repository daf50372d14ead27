"""Generic filters, aggregates, orderings and a size-checked join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import guarded_ratio
from shoptrail.schemas import HOUR_KEYS

# A side is broadcast only when a count proves it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def filter_event_type(df: DataFrame, event_type: str) -> DataFrame:
    """Rows whose (already normalised) event_type equals the value, case-sensitive."""
    return df.where(F.col("event_type") == event_type)


def filter_present(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every named column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def grouped_count(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Row count per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def type_count(event_type: str) -> Column:
    """Rows of one event type, 0 when none match."""
    return F.count_if(F.col("event_type") == event_type)


def count_by_event_type(df: DataFrame, keys, types: dict[str, str]) -> DataFrame:
    """One conditional count per event type in a single aggregate.

    ``types`` maps output column name to event type.
    """
    return df.groupBy(*keys).agg(*[type_count(t).alias(n) for n, t in types.items()])


def sum_units(df: DataFrame, keys, name: str = "units_sold") -> DataFrame:
    """Sum of quantity, skipping NULLs; NULL when all are NULL."""
    return df.groupBy(*keys).agg(F.sum("quantity").alias(name))


def sum_revenue(df: DataFrame, keys, name: str = "total_revenue") -> DataFrame:
    """Sum of price times quantity, recomputed from the factors."""
    return df.groupBy(*keys).agg(F.sum(F.col("price") * F.col("quantity")).alias(name))


def distinct_counts(df: DataFrame, keys, cols: dict[str, str]) -> DataFrame:
    """Several exact distinct counts in one aggregate (output name -> column)."""
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(n) for n, c in cols.items()])


def daily_buckets(df: DataFrame, keys=(), *aggs: Column, day: str = "event_day") -> DataFrame:
    """Aggregate per UTC day of event_ts (NULL day for NULL times) and keys."""
    return df.groupBy(F.to_date("event_ts").alias(day), *keys).agg(*aggs)


def hourly_buckets(df: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate per event-time hour partition (year, month, day, hour)."""
    return df.groupBy(*HOUR_KEYS).agg(*aggs)


def count_input_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows read."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def sort_ascending(df: DataFrame, keys) -> DataFrame:
    """Total ascending order on the keys, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def top_k(df: DataFrame, metric: str, k: int, tiebreak=()) -> DataFrame:
    """The k rows with the largest metric; ties broken by ``tiebreak`` ascending.

    ``orderBy`` directly followed by ``limit`` plans as a top-k
    (TakeOrderedAndProject): each task keeps k rows, no full sort.
    """
    order = [F.desc_nulls_last(metric)] + [F.asc_nulls_last(t) for t in tiebreak]
    return df.orderBy(*order).limit(k)


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows; the whole input when it has fewer."""
    return df.limit(n)


def project_over_aggregate(aggregated: DataFrame, *exprs) -> DataFrame:
    """An aliased projection over an aggregate, as a query over a named subquery.

    Catalyst inlines the subquery, so the projection runs in the aggregate's stage.
    """
    return aggregated.select(*exprs)


def rate(num: str, den: str) -> Column:
    """Guarded ratio of two count columns."""
    return guarded_ratio(F.col(num), F.col(den))


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it is small.

    The count runs on the (small) table alone. Beyond the bound the frame is
    returned unmarked and Spark plans a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
