"""Reminders for carts that were left, from the stream of landed files.

A session falls quiet at the landing time of its last rows once half an hour of
landing time has passed without more of them. The first time it does so with
products still in its cart, it gets one reminder. Time is landing time
throughout, as event times may be missing or wrong; it stands still while
nothing lands, so the outcome depends on what landed, not on when the stream ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.relational import small_side
from shoptrail.session import discard, materialize, use_utc
from shoptrail.streaming.ingest import _write_version, adaptive_plans, landed_lines_stream, object_key

REMINDER = "session_id string, quiet_since timestamp, open_products long, open_units long"

#: Carts that are followed on: units per session and product, at the session's last landing time (microseconds).
#: A row without a session holds the newest landing time of all.
CART = "session_id string, at long, product_id string, units long"


def cart_moves(clean: DataFrame) -> DataFrame:
    """Per clean row its session, landing time in microseconds (``at``), product, and the units it adds to the cart.

    Rows that move nothing stay, with 0 units: they show that the session is active.
    """
    units = F.coalesce(F.col("quantity").cast("long"), F.lit(0))
    signed = (
        F.when(F.col("product_id").isNull(), 0)
        .when(F.col("event_type") == "add_to_cart", units)
        .when(F.col("event_type").isin("remove_from_cart", "purchase"), -units)
        .otherwise(0)
    )
    product = F.coalesce(F.col("product_id").cast("string"), F.lit(""))
    return clean.select("session_id", F.unix_micros("landed_at").alias("at"), product.alias("product_id"), signed.cast("long").alias("units"))


def quiet_spells(moves: DataFrame, quiet_micros: int) -> DataFrame:
    """Each session's spells of activity, with what its cart holds at the end of each.

    A spell ends where no row follows for longer than ``quiet_micros``. Columns:
    session_id, spell (from 0), at (of its last rows), open_products, open_units.
    """
    by_time = Window.partitionBy("session_id").orderBy("at")
    starts = F.coalesce((F.col("at") - F.lag("at").over(by_time) > quiet_micros).cast("int"), F.lit(0))
    per_product = (
        moves.withColumn("_starts", starts)
        .withColumn("spell", F.sum("_starts").over(by_time))
        .groupBy("session_id", "spell", "product_id")
        .agg(F.max("at").alias("at"), F.sum("units").alias("units"))
    )
    # A product's change of what is open, summed over products and spells, is the open cart.
    so_far = Window.partitionBy("session_id", "product_id").orderBy("spell").rowsBetween(Window.unboundedPreceding, 0)
    held = per_product.withColumn("_now", F.sum("units").over(so_far)).withColumn("_before", F.col("_now") - F.col("units"))
    spells = held.groupBy("session_id", "spell").agg(
        F.max("at").alias("at"),
        F.sum((F.col("_now") > 0).cast("long") - (F.col("_before") > 0).cast("long")).alias("_products"),
        F.sum(F.greatest("_now", F.lit(0)) - F.greatest("_before", F.lit(0))).alias("_units"),
    )
    until = Window.partitionBy("session_id").orderBy("spell").rowsBetween(Window.unboundedPreceding, 0)
    return spells.select(
        "session_id", "spell", "at", F.sum("_products").over(until).alias("open_products"), F.sum("_units").over(until).alias("open_units")
    )


def _follow_carts(batch: DataFrame, number: int, results_root: str, carts_root: str, quiet_micros: int) -> None:
    """Write a batch's reminders, and the carts to follow on, each under the batch's number."""
    spark = batch.sparkSession
    moves = batch.groupBy("session_id", "at", "product_id").agg(F.sum("units").alias("units"))
    if number:
        reminded = spark.read.schema(f"{REMINDER}, version long").parquet(results_root).where(F.col("version") < number)
        carts = spark.read.schema(CART).parquet(f"{carts_root}/version={number - 1}")
        moves = carts.unionByName(moves.join(reminded, "session_id", "left_anti"))
    moves = materialize(moves, "cart-moves")
    newest = moves.agg(F.max("at")).first()[0] or 0
    known = moves.where("session_id IS NOT NULL")
    spells = materialize(quiet_spells(known, quiet_micros), "cart-spells")
    over = F.lit(newest) - F.col("at") > quiet_micros
    latest = spells.groupBy("session_id").agg(F.max("spell").alias("spell"))
    quiet = spells.join(latest.withColumnRenamed("spell", "_latest"), "session_id").where((F.col("spell") < F.col("_latest")) | over)
    due = quiet.where("open_products > 0").groupBy("session_id").agg(
        F.min_by(F.struct("at", "open_products", "open_units"), "spell").alias("_first")
    )
    due = materialize(due.select("session_id", F.timestamp_micros("_first.at").alias("quiet_since"), "_first.open_products", "_first.open_units"), "cart-reminders")
    _write_version(due, number, results_root)
    ends = known.groupBy("session_id").agg(F.max("at").alias("at"))
    left = known.join(due, "session_id", "left_anti").groupBy("session_id", "product_id").agg(F.sum("units").alias("units"))
    # A quiet session whose cart balances out is dropped, as a new one would be equal.
    left = left.join(ends, "session_id").where((F.col("units") != 0) | ~over).select("session_id", "at", "product_id", "units")
    mark = spark.createDataFrame([(None, newest, None, 0)], CART)
    left.unionByName(mark).write.mode("overwrite").parquet(f"{carts_root}/version={number}")
    discard(moves, spells, due)


def start_cart_reminders(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    results_root: str,
    checkpoint: str,
    quiet_minutes: int = 30,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append a reminder for each session that falls quiet with products in its cart.

    ``manifest`` gives each file's ``object_key`` and ``landed_at``; rows of
    files it doesn't list have no landing time and are left out. The cart is
    what was added less what was removed or bought, per product; it may be below
    zero. The carts followed on lie next to the checkpoint's own files, a version
    for each batch, so they outlast restarts; only sessions that are active or
    whose cart doesn't balance are among them. Each batch writes its reminders
    and carts under its own number, so a repeated batch replaces itself.
    """
    use_utc(spark)
    lines = landed_lines_stream(spark, landing_root, max_files_per_trigger)
    keyed = lines.withColumn("object_key", object_key(F.col("file_path"), landing_root, spark))
    landed = small_side(manifest.groupBy("object_key").agg(F.min("landed_at").alias("landed_at")).where("landed_at IS NOT NULL"))
    moves = cart_moves(clean_events(keyed, keep=("object_key",)).join(landed, "object_key"))

    def commit(batch: DataFrame, number: int) -> None:
        with adaptive_plans(batch.sparkSession):
            _follow_carts(batch, number, results_root, f"{checkpoint.rstrip('/')}/carts", quiet_minutes * 60_000_000)

    return moves.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_cart_reminders(spark: SparkSession, results_root: str) -> DataFrame:
    """All reminders so far, one per session."""
    return spark.read.schema(REMINDER).parquet(results_root).select("session_id", "quiet_since", "open_products", "open_units")
