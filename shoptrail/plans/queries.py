"""Reports and audits as ``(spark, tables_dir) -> DataFrame`` jobs.

Every job reads the raw lines and cleans them in the same plan, so a report
over a folder of tables needs no prior load. Each pins the session time zone
to UTC first: event days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import activity, cleaning, graph, quality, reports, sessions
from shoptrail.operators.relational import preview_rows, small_side
from shoptrail.plans import maintenance
from shoptrail.session import fresh_dir, shared_dir, use_utc
from shoptrail.sources import raw_files, tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.event_lines(spark, tables_dir)


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen-column clean rows of every raw line."""
    return cleaning.clean_events(_lines(spark, tables_dir))


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_events(spark, tables_dir)


def _silver_with_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_events(_lines(spark, tables_dir), keep=("file_id", "line_no"))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.product_catalog(spark, tables_dir)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.landed_files(spark, tables_dir)


# --- raw lines ---------------------------------------------------------------


def raw_event_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines as nine text fields, malformed lines flagged instead of failing."""
    return cleaning.raw_event_parse(_lines(spark, tables_dir))


def infer_raw_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of the raw records with the JSON kinds seen for each."""
    return quality.infer_raw_schema(_lines(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row reconciling raw lines with clean rows."""
    return quality.load_reconciliation(_lines(spark, tables_dir))


def data_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily defect counts by landing day."""
    return quality.data_quality_scorecard(_lines(spark, tables_dir), _files(spark, tables_dir))


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported against found lines per landed file."""
    return quality.manifest_reconciliation(_lines(spark, tables_dir), _files(spark, tables_dir))


def reupload_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file line for line."""
    return quality.reupload_detection(_lines(spark, tables_dir), _files(spark, tables_dir))


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows and late rows per event-time hour partition."""
    return quality.partition_row_counts(_lines(spark, tables_dir), _files(spark, tables_dir))


def event_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of event-to-landing delay per landing day."""
    return quality.event_landing_lag(_lines(spark, tables_dir), _files(spark, tables_dir))


# --- the five gold reports ------------------------------------------------------


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, adds, purchases and ratios per product, most viewed first."""
    return reports.conversion_funnel(_silver(spark, tables_dir))


def hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and purchases per event hour."""
    return reports.hourly_revenue(_silver(spark, tables_dir))


def top_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed (product, category) pairs."""
    return reports.top_viewed_products(_silver(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily event counts per category, total and per type."""
    return reports.category_performance(_silver(spark, tables_dir))


def daily_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, sessions and events per day."""
    return reports.daily_user_activity(_silver(spark, tables_dir))


# --- more gold ---------------------------------------------------------------------


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of the day's purchase revenue."""
    return reports.category_revenue_share(_silver(spark, tables_dir))


def net_cart_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units added to and removed from carts per day and product."""
    return reports.net_cart_units(_silver(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price range per product against its list price."""
    return reports.price_history(_silver(spark, tables_dir), _catalog(spark, tables_dir))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by day and catalog category with subtotals and a grand total."""
    return reports.revenue_rollup(_silver(spark, tables_dir), _catalog(spark, tables_dir))


def daily_top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most viewed products per catalog category and day."""
    return reports.daily_top_products_per_category(
        _silver(spark, tables_dir), _catalog(spark, tables_dir)
    )


def catalog_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event products and categories checked against the catalog."""
    return reports.catalog_conformance(_silver(spark, tables_dir), _catalog(spark, tables_dir))


def exact_price_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and mean purchase price per day and catalog category."""
    return reports.exact_price_medians(_silver(spark, tables_dir), _catalog(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices far (in MADs) from the product's median price."""
    return reports.price_outliers(_silver(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred users with the most purchase revenue."""
    return reports.top_customers_by_revenue(_silver(spark, tables_dir))


def crawler_user_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users sending an outsized share of a day's events."""
    return reports.crawler_user_detection(_silver(spark, tables_dir))


def search_term_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily searches and searching sessions per normalised term."""
    return reports.search_term_daily(_silver(spark, tables_dir))


def search_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, sessions that purchased after searching for it."""
    return reports.search_to_purchase(_silver(spark, tables_dir))


def duplicate_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats among clean rows per event day."""
    return quality.duplicate_event_audit(_silver(spark, tables_dir))


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows without exact repeats."""
    return quality.dedup_events(_silver(spark, tables_dir))


def preview_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five clean rows for inspection."""
    return preview_rows(_silver(spark, tables_dir), 5)


# --- sessions and users ------------------------------------------------------------


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, activity and revenue per producer session."""
    return sessions.session_summary(_silver(spark, tables_dir))


def session_user_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions carrying more than one user id."""
    return sessions.session_user_conflicts(_silver(spark, tables_dir))


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer sessions by number of events."""
    return sessions.session_length_histogram(_silver(spark, tables_dir))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of cart sessions that bought nothing."""
    return sessions.cart_abandonment(_silver(spark, tables_dir))


def sequential_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered view -> cart -> purchase funnel per day."""
    return sessions.sequential_funnel(_silver(spark, tables_dir))


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from a session's first event to its first purchase."""
    return sessions.time_to_first_purchase(_silver(spark, tables_dir))


def event_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one event type following another within a session."""
    nav = sessions.navigation_rows(_silver_with_origin(spark, tables_dir), _files(spark, tables_dir))
    return sessions.event_transition_counts(nav)


def sessionize_by_inactivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user sessions rebuilt with a thirty-minute inactivity gap."""
    return sessions.sessionize_by_inactivity(_silver(spark, tables_dir))


def product_co_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products viewed together in sessions."""
    return graph.product_co_views(_silver(spark, tables_dir))


def co_purchase_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules between products bought in the same session."""
    return graph.co_purchase_rules(_silver(spark, tables_dir))


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids stitched into clusters through shared sessions."""
    return graph.identity_clusters(_silver(spark, tables_dir))


def product_navigation_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of products over page-view navigation."""
    return graph.product_navigation_rank(
        _silver_with_origin(spark, tables_dir), _files(spark, tables_dir)
    )


# --- estimates ---------------------------------------------------------------------


# --- the load job's own logs ---------------------------------------------------


def landing_gap_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute slots in which the scheduled producer landed nothing."""
    use_utc(spark)
    return quality.landing_gap_monitor(_files(spark, tables_dir))


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files not yet committed, with their load attempts."""
    use_utc(spark)
    return quality.pending_files(
        _files(spark, tables_dir),
        tables.run_files(spark, tables_dir),
        tables.job_runs(spark, tables_dir),
    )


def run_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, commits, retries, duration and failure streak per run."""
    use_utc(spark)
    return quality.run_history_audit(tables.job_runs(spark, tables_dir), tables.run_files(spark, tables_dir))


# --- activity over time --------------------------------------------------------


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily, weekly and four-weekly active users per day."""
    return activity.rolling_active_users(_silver(spark, tables_dir))


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-N retention by first active day."""
    return activity.retention_cohorts(_silver(spark, tables_dir))


def new_vs_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily first-time and returning users."""
    return activity.new_vs_returning_users(_silver(spark, tables_dir))


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and peak events per weekday and hour of day."""
    return activity.hourly_traffic_profile(_silver(spark, tables_dir))


def hourly_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose volume departs sharply from the trailing day."""
    return activity.hourly_volume_anomalies(_silver(spark, tables_dir))


# --- jobs that write files and read their output back -----------------------------


def write_bronze_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed raw records written back as gzipped JSON Lines under
    landing-minute partitions, then read back."""
    lines = _lines(spark, tables_dir)
    records = cleaning.raw_event_parse(lines).where(~F.col("malformed"))
    landing = small_side(_files(spark, tables_dir).select("file_id", "landed_at"))
    root = fresh_dir(spark, "bronze")
    raw_files.write_bronze(records.join(landing, "file_id"), root)
    return raw_files.read_bronze(spark, root)


HOURLY_REVENUE_SCHEMA = (
    "year string, month string, day string, hour string, total_revenue double, "
    "units_sold bigint, purchase_events bigint"
)


def product_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product daily metrics gold table, written partitioned by event_day."""
    root = fresh_dir(spark, "gold") + "/product_daily_metrics"
    metrics = reports.product_daily_metrics(_silver(spark, tables_dir), _catalog(spark, tables_dir))
    maintenance.write_gold_daily_metrics(metrics, root)
    return spark.read.parquet(root).select(*metrics.columns)


# --- models ------------------------------------------------------------------------


def late_arrivals_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landing after their event hour closed, per landing day and producer."""
    return quality.late_arrivals_by_producer(_lines(spark, tables_dir), _files(spark, tables_dir))


def cart_value_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart value added, removed and bought per day and category."""
    return reports.cart_value_funnel(_silver(spark, tables_dir))


def session_landing_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files and landing span per producer session."""
    return sessions.session_landing_spread(_silver_with_origin(spark, tables_dir), _files(spark, tables_dir))


def products_after_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the searchers of each term went on to view and buy."""
    return sessions.products_after_search(_silver(spark, tables_dir))


def product_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the units added to carts that were taken out again, per product and week."""
    return sessions.product_return_rate(_silver(spark, tables_dir))


def purchase_consideration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and hours between a user's first look at a product and buying it, per product."""
    return sessions.purchase_consideration(_silver(spark, tables_dir))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's revenue grew as late files landed."""
    return quality.revenue_restatements(_lines(spark, tables_dir), _files(spark, tables_dir))
