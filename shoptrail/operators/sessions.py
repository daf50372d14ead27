"""Session analytics: producer sessions, ordered navigation and rebuilt sessions.

Per-session measures are partial-plus-final aggregates, so a huge session
never sits in one task. Steps that need a session's order use
:mod:`shoptrail.operators.ordered`; steps that need a session-level value
per row (its first view, its first purchase) join rows with a one-row-per-
session table, where adaptive execution splits a skewed session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import guarded_ratio, whole_seconds_between
from shoptrail.operators.ordered import bucketed, consecutive_pair_counts, gap_session_fragments, time_bucket
from shoptrail.operators.relational import filter_present, small_side, type_count
from shoptrail.operators.reports import search_terms
from shoptrail.session import materialize

# Session length buckets: label and inclusive lower bound, ascending.
LENGTH_BUCKETS = (("1", 1), ("2-3", 2), ("4-7", 4), ("8-15", 8), ("16-31", 16), ("32+", 32))

# Ordering of rows within a session: event time, then the file's landing,
# then the file and the line within it.
NAVIGATION_ORDER = ["event_ts", "landed_at", "file_id", "line_no"]


def _per_session_user(silver: DataFrame) -> DataFrame:
    """Reduce rows to one per (session, user) with the measures sessions need."""
    return silver.groupBy("session_id", "user_id").agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        type_count("page_view").alias("page_views"),
        type_count("add_to_cart").alias("adds"),
        type_count("purchase").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )


def session_summary(silver: DataFrame) -> DataFrame:
    """One row per producer session: users, span, activity and revenue."""
    out = _per_session_user(silver).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.sum("page_views").alias("page_views"),
        F.sum("adds").alias("adds"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )
    return out.select(
        "session_id",
        "users",
        "first_ts",
        "last_ts",
        whole_seconds_between(F.col("last_ts"), F.col("first_ts")).alias("duration_seconds"),
        "events",
        "page_views",
        "adds",
        "purchases",
        "revenue",
    )


def session_user_conflicts(silver: DataFrame) -> DataFrame:
    """Sessions whose events carry more than one user id."""
    return (
        _per_session_user(silver)
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("events").alias("events"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .where(F.col("users") >= 2)
    )


def session_length_histogram(silver: DataFrame) -> DataFrame:
    """Producer sessions bucketed by their number of events."""
    lengths = silver.groupBy("session_id").agg(F.count(F.lit(1)).alias("length"))
    label = F.lit(None).cast("string")
    for name, lower in LENGTH_BUCKETS:
        label = F.when(F.col("length") >= lower, F.lit(name)).otherwise(label)
    return lengths.groupBy(label.alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("length").alias("events")
    )


def _timed(silver: DataFrame) -> DataFrame:
    return filter_present(silver, "event_ts")


def cart_abandonment(silver: DataFrame) -> DataFrame:
    """Per day of a session's first event: cart sessions and those that bought nothing."""
    per_session = _timed(silver).groupBy("session_id").agg(
        F.to_date(F.min("event_ts")).alias("session_day"),
        F.max(F.col("event_type") == "add_to_cart").alias("carted"),
        F.max(F.col("event_type") == "purchase").alias("bought"),
    )
    out = per_session.groupBy("session_day").agg(
        F.count_if("carted").alias("cart_sessions"),
        F.count_if(F.col("carted") & ~F.col("bought")).alias("abandoned_sessions"),
    )
    return out.withColumn(
        "abandonment_rate", guarded_ratio(F.col("abandoned_sessions"), F.col("cart_sessions"))
    )


def sequential_funnel(silver: DataFrame) -> DataFrame:
    """Sessions that viewed, then added to cart, then purchased, in time order."""
    # Distinct (session, type, time) rows carry everything the funnel needs.
    # Other event types only matter for the session's first time.
    step = F.when(
        F.col("event_type").isin("page_view", "add_to_cart", "purchase"), F.col("event_type")
    ).otherwise(F.lit("other"))
    timed = materialize(
        _timed(silver).select("session_id", step.alias("event_type"), "event_ts").distinct()
    )
    first = timed.groupBy("session_id").agg(
        F.min("event_ts").alias("first_ts"),
        F.min(F.when(F.col("event_type") == "page_view", F.col("event_ts"))).alias("first_view"),
    )
    adds = timed.where(F.col("event_type") == "add_to_cart").join(
        first.where(F.col("first_view").isNotNull()).select("session_id", "first_view"), "session_id"
    )
    first_add = (
        adds.where(F.col("event_ts") >= F.col("first_view"))
        .groupBy("session_id")
        .agg(F.min("event_ts").alias("first_add"))
    )
    buys = timed.where(F.col("event_type") == "purchase").join(first_add, "session_id")
    bought = (
        buys.where(F.col("event_ts") >= F.col("first_add"))
        .select("session_id")
        .distinct()
        .withColumn("purchased", F.lit(True))
    )
    per_session = (
        first.join(first_add, "session_id", "left")
        .join(bought, "session_id", "left")
        .select(
            F.to_date("first_ts").alias("session_day"),
            F.col("first_view").isNotNull().alias("viewed"),
            F.col("first_add").isNotNull().alias("added"),
            F.coalesce(F.col("purchased"), F.lit(False)).alias("purchased"),
        )
    )
    return per_session.groupBy("session_day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed").alias("viewed"),
        F.count_if("added").alias("added"),
        F.count_if("purchased").alias("purchased"),
    )


def time_to_first_purchase(silver: DataFrame) -> DataFrame:
    """Per purchasing session: time from its first event to its first purchase."""
    # Rows reduced to (session, time, purchase?) with counts, stored once.
    per_time = materialize(
        _timed(silver)
        .groupBy("session_id", "event_ts")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("event_type") == "purchase").alias("bought"))
    )
    per_session = (
        per_time.groupBy("session_id")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.min(F.when(F.col("bought"), F.col("event_ts"))).alias("first_purchase_ts"),
        )
        .where(F.col("first_purchase_ts").isNotNull())
    )
    before = (
        per_time.join(per_session.select("session_id", "first_purchase_ts"), "session_id")
        .where(F.col("event_ts") < F.col("first_purchase_ts"))
        .groupBy("session_id")
        .agg(F.sum("n").alias("events_before"))
    )
    return per_session.join(before, "session_id", "left").select(
        "session_id",
        "first_ts",
        "first_purchase_ts",
        whole_seconds_between(F.col("first_purchase_ts"), F.col("first_ts")).alias("seconds"),
        F.coalesce(F.col("events_before"), F.lit(0)).cast("long").alias("events_before"),
    )


def navigation_rows(clean_with_origin: DataFrame, files: DataFrame) -> DataFrame:
    """Timed clean rows with the landing time of their file, for ordering."""
    landing = small_side(files.select("file_id", "landed_at"))
    return _timed(clean_with_origin).join(landing, "file_id", "left")


def event_transition_counts(nav: DataFrame) -> DataFrame:
    """How often one event type follows another within a session.

    ``nav`` is :func:`navigation_rows` output.
    """
    pairs = consecutive_pair_counts(
        nav,
        group=["session_id"],
        order=NAVIGATION_ORDER,
        value="event_type",
        bucket=time_bucket(F.col("event_ts")),
    )
    return pairs.select(
        F.col("prev_event_type").alias("from_type"),
        F.col("event_type").alias("to_type"),
        F.col("pairs").alias("transitions"),
    )


def sessionize_by_inactivity(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Rebuild per-user sessions from event time with an inactivity gap.

    A session starts at a user's first row and wherever the gap to the
    previous row exceeds ``gap_minutes`` (exactly the gap continues it).
    """
    rows = _timed(silver).select("user_id", "event_ts", "event_type", "revenue")
    out = gap_session_fragments(
        rows,
        group=["user_id"],
        ts="event_ts",
        gap_micros=gap_minutes * 60 * 1_000_000,
        bucket=time_bucket(F.col("event_ts"), 3600),
        measures={
            "events": F.count(F.lit(1)),
            "purchases": type_count("purchase"),
            "revenue": F.sum("revenue"),
        },
    )
    return out.select(
        "user_id", "session_seq", "session_start", "session_end", "events", "purchases", "revenue"
    )


def session_landing_spread(clean_with_origin: DataFrame, files: DataFrame) -> DataFrame:
    """Per producer session: how many landed files carry its rows and over what
    landing span, which bounds how long a streaming job must keep its state.

    Rows are reduced to (session, file) first, so the manifest meets one row
    per pair rather than one per event.
    """
    per_file = clean_with_origin.groupBy("session_id", "file_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_file.join(files.select("file_id", "landed_at"), "file_id")
    out = joined.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").alias("events"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return out.withColumn(
        "landing_span_seconds", whole_seconds_between(F.col("last_landed_at"), F.col("first_landed_at"))
    ).select("session_id", "files", "events", "first_landed_at", "last_landed_at", "landing_span_seconds")


def products_after_search(silver: DataFrame) -> DataFrame:
    """Per search term and product: what searching sessions went on to view and buy.

    A view or purchase is credited to the session's latest strictly earlier
    search, once to each distinct term searched at that time. Rows are shuffled
    by (session, time bucket); only each bucket's last search is carried on, so
    no task holds a whole session.
    """
    searches = search_terms(silver).groupBy("session_id", "event_ts").agg(F.collect_set("term").alias("terms"))
    goods = silver.where(F.col("event_type").isin("page_view", "purchase") & F.col("product_id").isNotNull() & F.col("event_ts").isNotNull())
    rows = goods.select("session_id", "event_ts", "product_id", "event_type", "revenue").unionByName(searches, allowMissingColumns=True)
    rows = bucketed(rows.withColumn("_at", F.unix_micros("event_ts")), ["session_id"], time_bucket(F.col("event_ts")))
    earlier = Window.partitionBy("session_id", "_b").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    last = rows.where(F.col("terms").isNotNull()).groupBy("session_id", "_b").agg(F.max_by("terms", "_at").alias("_last"))
    buckets = rows.select("session_id", "_b").distinct().join(last, ["session_id", "_b"], "left")
    before = Window.partitionBy("session_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("session_id", "_b", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    credited = (
        rows.withColumn("_own", F.last("terms", ignorenulls=True).over(earlier))
        .where(F.col("product_id").isNotNull())
        .join(carried, ["session_id", "_b"])
        .withColumn("term", F.explode(F.coalesce("_own", "_carried")))
    )
    per_session = credited.groupBy("term", "product_id", "session_id").agg(
        F.count_if(F.col("event_type") == "page_view").alias("views"), F.count_if(F.col("event_type") == "purchase").alias("purchases"), F.sum("revenue").alias("revenue")
    )
    return per_session.groupBy("term", "product_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("views").alias("views"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )


def product_return_rate(silver: DataFrame) -> DataFrame:
    """Per product and week: units put into carts, and those the same session took out again.

    A removal takes out at most what the cart holds then. With ``low`` the
    lowest running total of adds minus removals (0 if that never falls below),
    a cart ends with total minus low units, so time buckets of a session need
    only their sum and their lowest point to be combined.
    """
    rows = silver.where(
        F.col("event_type").isin("add_to_cart", "remove_from_cart") & F.col("product_id").isNotNull() & F.col("quantity").isNotNull() & F.col("event_ts").isNotNull()
    )
    added = F.col("event_type") == "add_to_cart"
    change = F.when(added, F.col("quantity")).otherwise(-F.col("quantity")).cast("long")
    group = ["session_id", "product_id"]
    moves = bucketed(rows.select(*group, "event_ts", (~added).alias("_out"), change.alias("_change")), group, time_bucket(F.col("event_ts")))
    so_far = Window.partitionBy(*group, "_b").orderBy("event_ts", "_out").rowsBetween(Window.unboundedPreceding, 0)
    buckets = moves.withColumn("_total", F.sum("_change").over(so_far)).groupBy(*group, "_b").agg(
        F.sum("_change").alias("_sum"),
        F.min("_total").alias("_low"),
        F.sum(F.when(~F.col("_out"), F.col("_change"))).alias("_added"),
        F.min(F.when(~F.col("_out"), F.col("event_ts"))).alias("_first_add"),
    )
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carts = buckets.withColumn("_low", F.coalesce(F.sum("_sum").over(before), F.lit(0)) + F.col("_low")).groupBy(*group).agg(
        F.sum("_added").alias("added"), F.min("_first_add").alias("first_add"), (F.sum("_sum") - F.least(F.min("_low"), F.lit(0))).alias("left")
    )
    week = F.to_date(F.date_trunc("week", "first_add")).alias("week")
    weekly = carts.where(F.col("first_add").isNotNull()).groupBy("product_id", week).agg(
        F.sum("added").alias("added_units"), F.sum(F.col("added") - F.col("left")).alias("removed_units")
    )
    return weekly.withColumn("return_rate", guarded_ratio(F.col("removed_units"), F.col("added_units")))


def purchase_consideration(silver: DataFrame) -> DataFrame:
    """Per product: how many visits, and how long, users look at it before they buy.

    A buying moment is a time at which a user buys a product. Views count for
    the user's next buying moment of that product, so those after the last one
    count for none. Rows are shuffled by (user, product, day); only each day's
    first moment is carried back, so no task holds all views of a crawler.
    """
    viewed = F.col("event_type") == "page_view"
    rows = silver.where(
        F.col("event_type").isin("page_view", "purchase") & F.col("product_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("user_id").rlike(r"\S")
    )
    group = ["user_id", "product_id"]
    bought = F.when(~viewed, F.col("event_ts")).alias("_bought")
    rows = bucketed(rows.select(*group, "event_ts", F.when(viewed, F.col("session_id")).alias("_session"), bought), group, time_bucket(F.col("event_ts"), 86_400))
    from_last = Window.partitionBy(*group, "_b").orderBy(F.desc("event_ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    visits = rows.withColumn("_moment", F.min("_bought").over(from_last)).groupBy(*group, "_b", "_moment", "_session").agg(F.min("event_ts").alias("_since"))
    later = Window.partitionBy(*group).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*group, "_b").agg(F.min("_bought").alias("_first")).withColumn("_next", F.min("_first").over(later)).drop("_first")
    moment = F.coalesce("_moment", "_next").alias("_moment")
    per_visit = visits.join(carried, [*group, "_b"]).select(*group, moment, "_session", "_since").where(F.col("_moment").isNotNull())
    per_visit = per_visit.groupBy(*group, "_moment", "_session").agg(F.min("_since").alias("_since"))
    first_view = F.min(F.when(F.col("_session").isNotNull(), F.col("_since")))
    moments = per_visit.groupBy(*group, "_moment").agg(F.count("_session").alias("_sessions"), first_view.alias("_since"))
    hours = (F.unix_micros("_moment") - F.unix_micros("_since")) / 3.6e9
    return moments.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("_since").alias("viewed_purchases"),
        F.avg(F.when(F.col("_sessions") > 0, F.col("_sessions"))).alias("mean_sessions"),
        F.avg(hours).alias("mean_hours"),
    )
