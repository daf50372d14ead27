"""Jobs that keep the clean and gold tables in shape after loads."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import content_sum
from shoptrail.operators import reports
from shoptrail.operators.cleaning import clean_events
from shoptrail.plans import catalog
from shoptrail.schemas import CLEAN_COLUMNS, CLEAN_DATA_SCHEMA, HOUR_KEYS
from shoptrail.session import discard, matching_paths, materialize, use_utc
from shoptrail.sources.sinks import BATCH_KEY, export_result, read_silver, write_silver

# Compaction target: at most one file per this many bytes of a partition.
TARGET_FILE_BYTES = 128 * 1024 * 1024

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


# Rows of reprocessed hours form a batch of their own; loads count theirs from 0 up.
REPROCESSED_BATCH = -1


def reprocess_hours(lines: DataFrame, clean_root: str, hours: list[str], batched: bool = False) -> None:
    """Rebuild the named event hours (``yyyy-MM-ddTHH``) from raw lines.

    Only those hour partitions are overwritten (dynamic partition overwrite);
    every other partition keeps its files. A named hour without raw rows is
    left empty. In a table written in batches (``batched``), the hour's rows
    become one batch and its earlier batches are emptied. Running it twice
    gives the same table.
    """
    keys = [(h[0:4], h[5:7], h[8:10], h[11:13]) for h in hours]
    wanted = F.struct(*[F.col(k) for k in HOUR_KEYS]).isin(
        [F.struct(*[F.lit(v) for v in key]) for key in keys]
    )
    rows = clean_events(lines).where(wanted)
    spark = lines.sparkSession
    folders = {key: "/".join([clean_root.rstrip("/"), *(f"{k}={v}" for k, v in zip(HOUR_KEYS, key))]) for key in keys}
    written = f"{BATCH_KEY}={REPROCESSED_BATCH}/*" if batched else "*"
    before = {key: matching_paths(spark, f"{folder}/{written}") for key, folder in folders.items()}
    if batched:
        write_silver(rows, clean_root, batch_id=REPROCESSED_BATCH)
    else:
        replace_hours(rows, clean_root)
    # Dynamic overwrite leaves partitions alone that get no rows; the others now hold files of new names.
    empty = spark.createDataFrame([], rows.select(*CLEAN_COLUMNS).drop(*HOUR_KEYS).schema)
    for key, folder in folders.items():
        stale = matching_paths(spark, f"{folder}/{BATCH_KEY}=*" if batched else folder)
        if not set(matching_paths(spark, f"{folder}/{written}")) <= set(before[key]):
            stale = [f for f in stale if batched and not f.endswith(f"={REPROCESSED_BATCH}")]
        for path in stale:
            empty.write.mode("overwrite").parquet(path)


def remove_uncommitted_rows(committed: DataFrame, clean_root: str) -> DataFrame:
    """Bring a clean folder back to the rows of the committed raw lines, after loads wrote rows and failed before they committed.

    Hours are compared by their number of rows and a sum of row hashes, so rows
    that repeat because lines do are right and stay. Only hours that differ
    are written anew; those that should hold nothing are emptied. Returns
    stored, right and surplus rows of each hour as they were before. Running
    it again changes nothing.
    """
    spark = use_utc(committed.sparkSession)
    mark = content_sum(*CLEAN_COLUMNS)
    right = materialize(clean_events(committed), "committed-rows")  # parsed once for the comparisons and the repair

    def compared() -> DataFrame:
        stored = read_silver(spark, clean_root).groupBy(*HOUR_KEYS).agg(F.count(F.lit(1)).alias("stored_rows"), mark.alias("_mark"))
        wanted = right.groupBy(*[F.col(k).alias(f"_{k}") for k in HOUR_KEYS]).agg(F.count(F.lit(1)).alias("right_rows"), mark.alias("_right_mark"))
        joined = stored.join(wanted, F.expr(" AND ".join(f"{k} <=> _{k}" for k in HOUR_KEYS)), "full")
        keys = [F.coalesce(k, f"_{k}").alias(k) for k in HOUR_KEYS]
        rows = [F.coalesce(c, F.lit(0)).alias(c) for c in ("stored_rows", "right_rows")]
        return joined.select(*keys, *rows, (~F.col("_mark").eqNullSafe(F.col("_right_mark"))).alias("differs"))

    before = materialize(compared(), "hours-before")
    wrong = before.where("differs").select(*[F.col(k).alias(f"_{k}") for k in HOUR_KEYS], "right_rows").collect()  # one row per hour
    if wrong:
        hours = F.broadcast(spark.createDataFrame(wrong, ", ".join(f"_{k} string" for k in HOUR_KEYS) + ", right_rows long").drop("right_rows"))
        rows = right.join(hours, F.expr(" AND ".join(f"{k} <=> _{k}" for k in HOUR_KEYS))).select(*CLEAN_COLUMNS)
        replace_hours(rows, clean_root)
        for *key, n in wrong:
            if not n:
                folder = "/".join([clean_root.rstrip("/"), *(f"{k}={v or DEFAULT_PARTITION}" for k, v in zip(HOUR_KEYS, key))])
                spark.createDataFrame([], CLEAN_DATA_SCHEMA).write.mode("overwrite").parquet(folder)
        if not compared().where("differs").isEmpty():
            raise RuntimeError("the clean table still differs from the committed lines")
    discard(right)
    surplus = F.greatest(F.col("stored_rows") - F.col("right_rows"), F.lit(0)).alias("surplus_rows")
    return before.where("stored_rows > 0").select(*HOUR_KEYS, "stored_rows", "right_rows", surplus)


def replace_hours(rows: DataFrame, clean_root: str) -> None:
    """Write clean rows in place of what their hour partitions hold; other partitions keep their files."""
    (
        rows.select(*CLEAN_COLUMNS)
        .hint("rebalance", *HOUR_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*HOUR_KEYS)
        .parquet(clean_root)
    )


def _partition_spec(row) -> str:
    parts = []
    for k in HOUR_KEYS:
        v = row[k]
        parts.append(f"{k}='{DEFAULT_PARTITION if v is None else v}'")
    return ", ".join(parts)


def partition_sizes(spark: SparkSession, table: str) -> list[tuple]:
    """(year, month, day, hour, data files, bytes) of each partition.

    Metadata only: the table's current files come from its file index
    (``inputFiles``, which follows each partition's catalog location), and
    their sizes from one summary per partition folder, however many files it
    holds. No data is read.
    """
    current = set(spark.table(table).inputFiles())
    folders = Counter(f.rsplit("/", 1)[0] for f in current)
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for folder, files in folders.items():
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        size = fs.getContentSummary(path).getLength()
        keys = dict(seg.split("=", 1) for seg in folder.split("/") if "=" in seg)
        values = [keys.get(k) for k in HOUR_KEYS]
        values = [None if v == DEFAULT_PARTITION else v for v in values]
        out.append((*values, files, size))
    return out


def compact_clean_partitions(
    spark: SparkSession, table: str, work_root: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite each hour partition with too many files into
    ceil(bytes / target_bytes) files.

    Which partitions to rewrite is decided from file-system metadata (see
    :func:`partition_sizes`). The new files go to a fresh folder under
    ``work_root``; each partition is then switched to its new location in the
    catalog, one atomic metadata change per partition, so readers see either
    all old or all new files.
    Old files are left in place for a retention job. Returns rows per
    partition after compaction.
    """
    use_utc(spark)
    sizes = spark.createDataFrame(
        partition_sizes(spark, table),
        "year string, month string, day string, hour string, files long, bytes long",
    )
    targets = sizes.withColumn(
        "target", F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int")
    ).where(F.col("files") > F.col("target"))
    todo = targets.collect()
    if todo:
        out = f"{work_root.rstrip('/')}/compacted-{uuid.uuid4().hex[:12]}"
        wanted = targets.select(*[F.col(k).alias(f"_{k}") for k in HOUR_KEYS], "target")
        same_partition = F.expr(" AND ".join(f"{k} <=> _{k}" for k in HOUR_KEYS))
        rows = spark.table(table).join(F.broadcast(wanted), same_partition)
        # Spread a partition over `target` tasks, one output file each.
        slot = F.pmod(F.xxhash64(*CLEAN_COLUMNS), F.col("target"))
        (
            rows.withColumn("_slot", slot)
            .repartition(*HOUR_KEYS, "_slot")
            .select(*CLEAN_COLUMNS)
            .write.mode("overwrite")
            .partitionBy(*HOUR_KEYS)
            .parquet(out)
        )
        for row in todo:
            location = out + "/" + "/".join(
                f"{k}={DEFAULT_PARTITION if row[k] is None else row[k]}" for k in HOUR_KEYS
            )
            spark.sql(
                f"ALTER TABLE {table} PARTITION ({_partition_spec(row)}) SET LOCATION '{location}'"
            )
        spark.catalog.refreshTable(table)
    return spark.table(table).groupBy(*HOUR_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def write_gold_daily_metrics(metrics: DataFrame, gold_root: str) -> None:
    """Write product daily metrics partitioned by event_day, replacing the
    partitions of the days in ``metrics`` and no others."""
    (
        metrics.repartition("event_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_day")
        .parquet(gold_root)
    )


def upsert_gold_daily_metrics(
    all_clean: DataFrame, new_clean: DataFrame, catalog_df: DataFrame, gold_root: str
) -> None:
    """Merge newly loaded rows into the product daily metrics table.

    Days touched by a new row are recomputed from all loaded rows and their
    partitions replaced; untouched days keep their files. Merging the same
    rows again changes nothing.
    """
    touched = new_clean.where(F.col("event_ts").isNotNull() & F.col("product_id").isNotNull()).select(
        F.col("event_date").alias("event_day")
    ).distinct()
    touched = materialize(touched, "touched-days")
    scope = all_clean.join(touched.withColumnRenamed("event_day", "event_date"), "event_date", "left_semi")
    write_gold_daily_metrics(reports.product_daily_metrics(scope, catalog_df), gold_root)


GOLD_REPORTS = {
    "conversion_funnel": reports.conversion_funnel,
    "hourly_revenue": reports.hourly_revenue,
    "top_viewed_products": reports.top_viewed_products,
    "category_performance": reports.category_performance,
    "daily_user_activity": reports.daily_user_activity,
}


def refresh_gold_reports(spark: SparkSession, clean_table: str, results_root: str) -> DataFrame:
    """Recompute the five reports from the clean table and save each to
    ``<results_root>/<report>``. Returns (report, result_rows saved)."""
    use_utc(spark)
    silver = catalog.scan_silver_table(spark, clean_table)
    counts = []
    for name, report in GOLD_REPORTS.items():
        path = f"{results_root.rstrip('/')}/{name}"
        export_result(report(silver), path, fmt="parquet")
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, result_rows bigint")

