"""Gold reports over clean event rows.

Each function takes the clean table (the fifteen columns, batch) and returns
the report. All run as partial-plus-final hash aggregates; none collects rows
to the driver. Where a report needs a per-group order (ranks, percentiles) it
first reduces the rows to one per distinct key so that no group holds raw
events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import guarded_ratio
from shoptrail.operators.relational import (
    filter_event_type,
    filter_present,
    project_over_aggregate,
    rate,
    small_side,
    sort_ascending,
    top_k,
    type_count,
)
from shoptrail.schemas import HOUR_KEYS, PRICED_TYPES
from shoptrail.session import materialize

# --- the five reports the shop runs after every load ------------------------


def conversion_funnel(silver: DataFrame, limit: int = 1000) -> DataFrame:
    """Views, adds, purchases and their three ratios per product, most viewed first.

    Not a sequential funnel: users, sessions and order are ignored, so a rate
    can exceed 1. Ties in views are broken by product_id.
    """
    counts = filter_present(silver, "product_id").groupBy("product_id").agg(
        type_count("page_view").alias("views"),
        type_count("add_to_cart").alias("adds"),
        type_count("purchase").alias("purchases"),
    )
    ranked = top_k(counts, "views", limit, tiebreak=("product_id",))
    return project_over_aggregate(
        ranked,
        "product_id",
        "views",
        "adds",
        "purchases",
        rate("adds", "views").alias("view_to_add_rate"),
        rate("purchases", "adds").alias("add_to_purchase_rate"),
        rate("purchases", "views").alias("view_to_purchase_rate"),
    )


def hourly_revenue(silver: DataFrame) -> DataFrame:
    """Revenue, units and purchase count per event hour that has purchases.

    Purchases without a time form one row with NULL keys. A purchase with a
    NULL price or quantity still counts as a purchase event.
    """
    out = filter_event_type(silver, "purchase").groupBy(*HOUR_KEYS).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("total_revenue"),
        F.sum("quantity").alias("units_sold"),
        F.count(F.lit(1)).alias("purchase_events"),
    )
    return sort_ascending(out, HOUR_KEYS)


def top_viewed_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k (product, category) pairs with the most page views.

    The key is the pair, so one product under two category spellings ranks
    twice, and a NULL category is a value of its own.
    """
    counts = (
        filter_present(filter_event_type(silver, "page_view"), "product_id")
        .groupBy("product_id", "category")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )
    return top_k(counts, "view_count", k, tiebreak=("product_id", "category"))


def category_performance(silver: DataFrame) -> DataFrame:
    """Total and per-type event counts per day and category (case kept)."""
    out = filter_present(silver, "category").groupBy(
        F.col("event_date").alias("event_day"), "category"
    ).agg(
        F.count(F.lit(1)).alias("total_events"),
        type_count("page_view").alias("page_views"),
        type_count("add_to_cart").alias("adds"),
        type_count("remove_from_cart").alias("removes"),
        type_count("purchase").alias("purchases"),
        type_count("search").alias("searches"),
    )
    return sort_ascending(out, ("event_day", "category"))


def daily_user_activity(silver: DataFrame) -> DataFrame:
    """Exact distinct users, distinct sessions and events per day."""
    out = silver.groupBy(F.col("event_date").alias("event_day")).agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.count(F.lit(1)).alias("total_events"),
    )
    return sort_ascending(out, ("event_day",))


# --- daily product and category tables --------------------------------------


def product_daily_metrics(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (event_day, product_id) with counts, units and revenue."""
    is_purchase = F.col("event_type") == "purchase"
    daily = filter_present(silver, "product_id", "event_ts").groupBy(
        F.col("event_date").alias("event_day"), "product_id"
    ).agg(
        type_count("page_view").alias("views"),
        type_count("add_to_cart").alias("adds"),
        type_count("remove_from_cart").alias("removes"),
        type_count("purchase").alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("quantity"))), F.lit(0)).cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    cats = small_side(
        catalog.select("product_id", F.col("category").alias("catalog_category"))
    )
    return daily.join(cats, "product_id", "left").select(
        "event_day",
        "product_id",
        "views",
        "adds",
        "removes",
        "purchases",
        "units",
        "revenue",
        "catalog_category",
    )


def category_revenue_share(silver: DataFrame) -> DataFrame:
    """Each category's share of its day's purchase revenue."""
    per_cat = materialize(
        filter_present(filter_event_type(silver, "purchase"), "revenue", "event_ts", "category")
        .groupBy(F.col("event_date").alias("event_day"), "category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    per_day = small_side(
        per_cat.groupBy("event_day").agg(F.sum("revenue").alias("day_total"))
    )
    return per_cat.join(per_day, "event_day").select(
        "event_day",
        "category",
        "revenue",
        guarded_ratio(F.col("revenue"), F.col("day_total")).alias("share"),
    )


def net_cart_units(silver: DataFrame) -> DataFrame:
    """Units added to and removed from carts per day and product, and the net."""
    rows = filter_present(silver, "product_id", "event_ts").where(
        F.col("event_type").isin("add_to_cart", "remove_from_cart")
    )
    out = rows.groupBy(F.col("event_date").alias("event_day"), "product_id").agg(
        F.coalesce(
            F.sum(F.when(F.col("event_type") == "add_to_cart", F.col("quantity"))), F.lit(0)
        ).cast("long").alias("added_units"),
        F.coalesce(
            F.sum(F.when(F.col("event_type") == "remove_from_cart", F.col("quantity"))), F.lit(0)
        ).cast("long").alias("removed_units"),
    )
    return out.withColumn("net_units", F.col("added_units") - F.col("removed_units"))


def price_history(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily price range per product from cart and purchase events, with list price."""
    rows = filter_present(silver, "product_id", "price", "event_ts").where(
        F.col("event_type").isin(*PRICED_TYPES)
    )
    daily = rows.groupBy(F.col("event_date").alias("event_day"), "product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.count(F.lit(1)).alias("observations"),
    )
    prices = small_side(catalog.select("product_id", "list_price"))
    return daily.join(prices, "product_id", "left").select(
        "event_day", "product_id", "min_price", "max_price", "avg_price", "observations", "list_price"
    )


def _with_catalog_category(rows: DataFrame, catalog: DataFrame, missing=None) -> DataFrame:
    """Replace the event's category by the catalog's (``missing`` when absent)."""
    cats = small_side(catalog.select("product_id", F.col("category").alias("_cat")))
    how = "inner" if missing is None else "left"
    out = rows.drop("category").join(cats, "product_id", how)
    cat = F.col("_cat") if missing is None else F.coalesce(F.col("_cat"), F.lit(missing))
    return out.withColumn("category", cat).drop("_cat")


def revenue_rollup(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchase revenue by day and catalog category, with day subtotals and a total.

    level 2 rows are (day, category), level 1 rows are a day over all
    categories (category NULL), level 0 is the grand total (both NULL).
    Unknown products fall under category 'unknown'.
    """
    rows = filter_present(filter_event_type(silver, "purchase"), "revenue", "event_ts")
    rows = _with_catalog_category(
        rows.select(F.col("event_date").alias("event_day"), "product_id", "category", "revenue"),
        catalog,
        missing="unknown",
    )
    return rows.rollup("event_day", "category").agg(
        (F.lit(2) - F.grouping("event_day") - F.grouping("category")).cast("int").alias("level"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
    ).select("level", "event_day", "category", "revenue", "purchases")


def daily_top_products_per_category(silver: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """The k most viewed catalog products in each catalog category per day."""
    views = filter_present(filter_event_type(silver, "page_view"), "event_ts").select(
        F.col("event_date").alias("event_day"), "product_id", "category"
    )
    views = _with_catalog_category(views, catalog)
    counts = views.groupBy("event_day", "category", "product_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    w = Window.partitionBy("event_day", "category").orderBy(F.desc("views"), F.asc("product_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("event_day", "category", "rank", "product_id", "views")
    )


def catalog_conformance(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product id: whether the catalog has it and how events disagree with it."""
    per_spelling = filter_present(silver, "product_id").groupBy(
        "product_id", F.lower("category").alias("lower_category")
    ).agg(F.count(F.lit(1)).alias("n"))
    cats = small_side(catalog.select("product_id", F.col("category").alias("catalog_category")))
    joined = per_spelling.join(cats, "product_id", "left")
    in_catalog = F.col("catalog_category").isNotNull()
    mismatch = in_catalog & F.col("lower_category").isNotNull() & (
        F.col("lower_category") != F.col("catalog_category")
    )
    return joined.groupBy("product_id").agg(
        F.max(in_catalog).alias("in_catalog"),
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(mismatch, F.col("n"))), F.lit(0)).cast("long").alias("category_mismatch"),
        F.coalesce(F.sum(F.when(F.col("lower_category").isNull(), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("null_category"),
    )


def exact_price_medians(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exact median and mean purchase price per day and catalog category.

    Rows are first reduced to (day, category, price, count), so the median
    runs over distinct prices weighted by their counts.
    """
    rows = filter_present(filter_event_type(silver, "purchase"), "price", "event_ts").select(
        F.col("event_date").alias("event_day"), "product_id", "category", "price"
    )
    rows = _with_catalog_category(rows, catalog)
    weighted = rows.groupBy("event_day", "category", "price").agg(F.count(F.lit(1)).alias("n"))
    return weighted.groupBy("event_day", "category").agg(
        F.sum("n").alias("rows"),
        F.expr("percentile(price, 0.5, n)").alias("median_price"),
        (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("mean_price"),
    )


def price_outliers(silver: DataFrame, k: float = 5.0) -> DataFrame:
    """(product, price) pairs whose deviation from the product median exceeds k MADs."""
    rows = filter_present(silver, "product_id", "price").where(
        F.col("event_type").isin(*PRICED_TYPES)
    )
    weighted = materialize(rows.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("occurrences")))
    medians = weighted.groupBy("product_id").agg(
        F.expr("percentile(price, 0.5, occurrences)").alias("median_price")
    )
    dev = weighted.join(medians, "product_id").withColumn(
        "abs_dev", F.abs(F.col("price") - F.col("median_price"))
    )
    mads = dev.groupBy("product_id").agg(
        F.expr("percentile(abs_dev, 0.5, occurrences)").alias("mad")
    )
    return (
        dev.join(mads, "product_id")
        .where((F.col("mad") > 0) & (F.col("abs_dev") > F.lit(k) * F.col("mad")))
        .select("product_id", "price", "occurrences", "median_price", "mad")
    )


# --- users ------------------------------------------------------------------


def top_customers_by_revenue(silver: DataFrame, k: int = 100) -> DataFrame:
    """The k users with the most purchase revenue, ranked 1..k (ties by user_id)."""
    per_user = (
        filter_present(filter_event_type(silver, "purchase"), "revenue")
        .groupBy("user_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("purchases"),
            F.min("event_ts").alias("first_purchase"),
            F.max("event_ts").alias("last_purchase"),
        )
    )
    top = top_k(per_user, "revenue", k, tiebreak=("user_id",))
    # The window runs over the k rows kept by the top-k, not over the input.
    w = Window.orderBy(F.desc_nulls_last("revenue"), F.asc("user_id"))
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "user_id", "revenue", "purchases", "first_purchase", "last_purchase"
    )


def crawler_user_detection(silver: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Users with at least ``min_share`` of a day's events, with their page-view share."""
    timed = filter_present(silver, "event_ts")
    per_user = materialize(
        timed.groupBy("user_id", F.col("event_date").alias("event_day")).agg(
            F.count(F.lit(1)).alias("events"),
            type_count("page_view").alias("page_views"),
        )
    )
    per_day = small_side(
        per_user.groupBy("event_day").agg(F.sum("events").alias("day_events"))
    )
    return (
        per_user.join(per_day, "event_day")
        .withColumn("share", F.col("events") / F.col("day_events"))
        .where(F.col("share") >= min_share)
        .select(
            "user_id",
            "event_day",
            "events",
            "share",
            (F.col("page_views") / F.col("events")).alias("page_view_share"),
        )
    )


def search_terms(silver: DataFrame) -> DataFrame:
    """Search rows with a time and a non-empty normalised ``term``.

    The term is the query with surrounding white space (Unicode) removed and
    lower-cased, so case and padding never split a term.
    """
    rows = filter_present(filter_event_type(silver, "search"), "search_query", "event_ts")
    term = F.lower(F.regexp_replace("search_query", r"(?U)^\s+|\s+$", ""))
    return rows.withColumn("term", term).where(F.col("term") != "")


def search_term_daily(silver: DataFrame) -> DataFrame:
    """Searches and distinct searching sessions per day and term."""
    return search_terms(silver).groupBy(F.col("event_date").alias("event_day"), "term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
    )


def search_to_purchase(silver: DataFrame) -> DataFrame:
    """Per term: searching sessions and those that purchased after their first search."""
    # One pass: search rows keep their term, purchase rows a NULL term.
    purchases = filter_present(filter_event_type(silver, "purchase"), "event_ts").withColumn(
        "term", F.lit(None).cast("string")
    )
    rows = materialize(
        search_terms(silver)
        .select("session_id", "term", "event_ts")
        .unionByName(purchases.select("session_id", "term", "event_ts"))
        .groupBy("session_id", "term")
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    first_search = rows.where(F.col("term").isNotNull()).select(
        "session_id", "term", F.col("first_ts").alias("first_search")
    )
    last_purchase = rows.where(F.col("term").isNull()).select(
        "session_id", F.col("last_ts").alias("last_purchase")
    )
    joined = first_search.join(last_purchase, "session_id", "left")
    converted = F.col("last_purchase") > F.col("first_search")
    return joined.groupBy("term").agg(
        F.count(F.lit(1)).alias("searching_sessions"),
        F.count_if(converted).alias("converting_sessions"),
    ).withColumn(
        "conversion_rate", rate("converting_sessions", "searching_sessions")
    )



def cart_value_funnel(silver: DataFrame) -> DataFrame:
    """Per day and category: value put into carts, taken out, and bought.

    Values are price times quantity of add_to_cart, remove_from_cart and
    purchase rows (rows with a NULL factor add nothing); ``kept_share`` is
    bought value over added value, 0.0 when nothing was added.
    """
    rows = filter_present(silver, "event_ts", "category").where(F.col("event_type").isin(*PRICED_TYPES))
    value = F.col("price") * F.col("quantity")

    def value_of(event_type: str):
        return F.coalesce(F.sum(F.when(F.col("event_type") == event_type, value)), F.lit(0.0))

    out = rows.groupBy(F.col("event_date").alias("event_day"), "category").agg(
        value_of("add_to_cart").alias("added_value"),
        value_of("remove_from_cart").alias("removed_value"),
        value_of("purchase").alias("purchased_value"),
    )
    return out.withColumn("kept_share", guarded_ratio(F.col("purchased_value"), F.col("added_value")))
