"""User activity over time and hourly traffic.

Everything starts from one row per (user, day) or per hour, so the windows
below run over calendar days or hours, never over raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.relational import filter_present
from shoptrail.session import materialize


def user_days(silver: DataFrame) -> DataFrame:
    """One row per (user_id, day) with activity, and whether the user bought then."""
    return filter_present(silver, "event_ts").groupBy(
        "user_id", F.col("event_date").alias("day")
    ).agg(F.max(F.col("event_type") == "purchase").alias("bought"))


ROLLING_WINDOWS = (("dau", 1), ("wau", 7), ("mau", 28))


def rolling_active_users(silver: DataFrame) -> DataFrame:
    """Exact daily, 7-day and 28-day distinct active users for every day.

    For each user, an active day covers itself and the next L-1 days, up to
    the user's next active day, so coverage intervals never overlap and a
    running sum of interval starts minus ends counts distinct users. User-days
    are first counted by day and days until the user's next one, so all that
    follows runs on a few rows per calendar day.
    """
    ud = user_days(silver).select("user_id", "day")
    nxt = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    longest = F.lit(max(length for _, length in ROLLING_WINDOWS))
    gap = F.least(longest, F.datediff(nxt, "day"))  # without a next day, the longest window
    ud = ud.select("day", gap.alias("gap")).groupBy("day", "gap").agg(F.count(F.lit(1)).alias("users"))
    zeros = [F.lit(0).cast("long")] * len(ROLLING_WINDOWS)
    changes = [F.struct(F.col("day").alias("d"), F.lit(True).alias("active"), *[F.col("users").alias(n) for n, _ in ROLLING_WINDOWS])]
    for i, (name, length) in enumerate(ROLLING_WINDOWS):
        end = F.date_add("day", F.least(F.lit(length), "gap"))
        deltas = list(zeros)
        deltas[i] = -F.col("users")
        changes.append(
            F.struct(end.alias("d"), F.lit(False).alias("active"), *[c.alias(n) for c, (n, _) in zip(deltas, ROLLING_WINDOWS)])
        )
    per_day = (
        ud.select(F.explode(F.array(*changes)).alias("c"))
        .groupBy(F.col("c.d").alias("day"))
        .agg(F.max("c.active").alias("active"), *[F.sum(f"c.{n}").alias(n) for n, _ in ROLLING_WINDOWS])
    )
    bounds = per_day.where("active").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # Calendar days only: one row per day of the event range.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(per_day, "day", "left")
    return joined.select(
        "day",
        *[F.sum(F.coalesce(n, F.lit(0))).over(running).cast("long").alias(n) for n, _ in ROLLING_WINDOWS],
    )


def retention_cohorts(silver: DataFrame, max_offset: int = 13) -> DataFrame:
    """Day-N retention of users grouped by their first active day."""
    ud = materialize(user_days(silver).select("user_id", "day"))
    ud = ud.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    last_day = ud.agg(F.max("day")).scalar()
    active = (
        ud.withColumn("day_offset", F.datediff("day", "cohort_day"))
        .where(F.col("day_offset") <= max_offset)
        .groupBy("cohort_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    sizes = ud.where(F.col("day") == F.col("cohort_day")).groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    grid = sizes.select(
        "cohort_day", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("day_offset")
    ).where(F.date_add("cohort_day", F.col("day_offset")) <= last_day)
    return grid.join(active, ["cohort_day", "day_offset"], "left").select(
        "cohort_day",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        (F.coalesce("retained", F.lit(0)) / F.col("cohort_size")).alias("rate"),
    )


def new_vs_returning_users(silver: DataFrame) -> DataFrame:
    """Each day's active users split into first-time and returning."""
    ud = user_days(silver)
    ud = ud.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    out = ud.groupBy(F.col("day").alias("event_day")).agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        F.count_if("bought").alias("purchasing_users"),
    )
    return out.select(
        "event_day",
        "active_users",
        "new_users",
        (F.col("active_users") - F.col("new_users")).alias("returning_users"),
        "purchasing_users",
    )


def hourly_counts(silver: DataFrame) -> DataFrame:
    """Rows per UTC hour from the first to the last event hour, 0 when empty."""
    per_hour = materialize(
        filter_present(silver, "event_ts")
        .groupBy(F.date_trunc("hour", "event_ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    bounds = per_hour.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return grid.join(per_hour, "hour_start", "left").select(
        "hour_start", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )


def hourly_traffic_profile(silver: DataFrame) -> DataFrame:
    """Mean and peak events per (weekday, hour of day), empty hours counted as 0."""
    hc = hourly_counts(silver)
    weekday = ((F.dayofweek("hour_start") + 5) % 7 + 1).cast("int")
    return hc.groupBy(
        weekday.alias("weekday"), F.hour("hour_start").cast("int").alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("events").alias("avg_events"),
        F.max("events").alias("max_events"),
    )


def hourly_volume_anomalies(silver: DataFrame, window_hours: int = 24, threshold: float = 3.0) -> DataFrame:
    """Hours whose count departs from the trailing window by more than ``threshold`` z.

    The hourly series has one row per calendar hour, so the ordered window
    runs over hours, not events.
    """
    hc = hourly_counts(silver)
    w = Window.orderBy("hour_start")
    trailing = w.rowsBetween(-window_hours, -1)
    scored = (
        hc.withColumn("_i", F.row_number().over(w))
        .withColumn("trailing_mean", F.avg("events").over(trailing))
        .withColumn("trailing_stddev", F.stddev_pop("events").over(trailing))
        .where(F.col("_i") > window_hours)
    )
    z = F.when(
        F.col("trailing_stddev") != 0,
        (F.col("events") - F.col("trailing_mean")) / F.col("trailing_stddev"),
    )
    return (
        scored.withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select("hour_start", "events", "trailing_mean", "trailing_stddev", "z")
    )
