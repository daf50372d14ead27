"""Audits of landed data and of the load job.

Line-level counts are reduced per file before they meet the (much smaller)
manifest, so the join never shuffles raw lines. Joins that need a per-row
attribute of the file (its landing time) broadcast the manifest only behind a
size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import guarded_ratio, whole_seconds_between
from shoptrail.functions.parsing import is_blank, iso_instant, strict_record
from shoptrail.operators.cleaning import CLEANING_STEPS, clean_events, parse_lines
from shoptrail.operators.relational import small_side
from shoptrail.schemas import CLEAN_COLUMNS, EVENT_TYPES, HOUR_KEYS, PRICED_TYPES, REQUIRED_FIELDS


def _missing_reason() -> Column:
    """'missing_<field>' for the first NULL required field, else NULL."""
    out = F.lit(None).cast("string")
    for f in reversed(REQUIRED_FIELDS):
        out = F.when(F.col(f).isNull(), F.lit(f"missing_{f}")).otherwise(out)
    return out


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Every non-blank line with ``reason`` (NULL when it becomes a clean row)
    and ``null_event_ts`` for clean rows whose time does not parse."""
    parsed = parse_lines(lines).where(~F.col("blank"))
    reason = F.when(F.col("malformed"), F.lit("malformed")).otherwise(_missing_reason())
    return parsed.withColumn("reason", reason)


def load_reconciliation(lines: DataFrame) -> DataFrame:
    """One row accounting for every non-blank raw line, in a single pass.

    raw_rows = malformed + incomplete + silver_rows, so ``unaccounted`` is 0.
    The counts use the same expressions as the cleaning transform.
    """
    parsed = parse_lines(lines)
    complete = F.lit(True)
    for f in REQUIRED_FIELDS:
        complete = complete & F.col(f).isNotNull()
    record = ~F.col("blank") & ~F.col("malformed")
    silver = record & complete
    counts = parsed.agg(
        F.count_if(~F.col("blank")).alias("raw_rows"),
        F.count_if(F.col("malformed")).alias("malformed"),
        F.count_if(record & ~complete).alias("incomplete"),
        F.count_if(silver).alias("silver_rows"),
        F.count_if(silver & iso_instant(F.col("timestamp")).isNull()).alias("null_event_ts"),
    )
    return counts.withColumn(
        "unaccounted",
        F.col("raw_rows") - F.col("malformed") - F.col("incomplete") - F.col("silver_rows"),
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line that yields no clean row, with the reason."""
    return (
        line_outcomes(lines)
        .where(F.col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def data_quality_scorecard(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Daily defect counts by landing day (UTC date of the file's landed_at).

    One pass: every non-blank line is parsed once, the cleaning steps run as
    projections with a ``clean`` flag instead of a filter, and all counts are
    taken per file before the (much smaller) per-file rows meet the manifest.
    """
    parsed = parse_lines(lines).where(~F.col("blank"))
    missing = _missing_reason()
    flagged = parsed.withColumn("_incomplete", ~F.col("malformed") & missing.isNotNull()).withColumn(
        "_clean", ~F.col("malformed") & missing.isNull()
    )
    for step in CLEANING_STEPS[1:]:
        flagged = flagged.transform(step)
    clean = F.col("_clean")
    priced = clean & F.col("event_type").isin(*PRICED_TYPES)
    per_file = flagged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("malformed")).alias("malformed"),
        F.count_if("_incomplete").alias("incomplete"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(clean & F.col("event_ts").isNull()).alias("null_event_ts"),
        F.count_if(clean & ~F.col("event_type").isin(*EVENT_TYPES)).alias("unknown_type"),
        F.count_if(priced & F.col("quantity").isNull()).alias("bad_quantity"),
        F.count_if(priced & F.col("price").isNull()).alias("bad_price"),
    )
    days = files.select("file_id", F.to_date("landed_at").alias("landing_day"))
    return per_file.join(days, "file_id").groupBy("landing_day").agg(
        *[
            F.sum(c).cast("long").alias(c)
            for c in (
                "lines",
                "malformed",
                "incomplete",
                "clean_rows",
                "null_event_ts",
                "unknown_type",
                "bad_quantity",
                "bad_price",
            )
        ]
    )


def manifest_reconciliation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each landed file's reported event count against the lines found in it."""
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines_found"),
        F.count_if(~is_blank(F.col("line")) & strict_record(F.col("line")).isNotNull()).alias(
            "records_found"
        ),
    )
    out = files.select("file_id", "object_key", "reported_events").join(per_file, "file_id", "left")
    lines_found = F.coalesce(F.col("lines_found"), F.lit(0)).cast("long")
    shortfall = F.col("reported_events").cast("long") - lines_found
    status = (
        F.when(F.col("reported_events").isNull(), "unreported")
        .when(shortfall == 0, "match")
        .when(shortfall > 0, "short")
        .otherwise("excess")
    )
    return out.select(
        "file_id",
        "object_key",
        "reported_events",
        lines_found.alias("lines_found"),
        F.coalesce(F.col("records_found"), F.lit(0)).cast("long").alias("records_found"),
        shortfall.alias("shortfall"),
        status.alias("status"),
    )


def _json_kind(value: Column) -> Column:
    """The JSON kind of a VARIANT value: string, integer, fractional, boolean,
    object or array; NULL for JSON null."""
    t = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit(None))
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        # Integers beyond the long range are stored as wide decimals of scale 0;
        # a literal like 10.0 also loses its scale but stays narrow.
        .when(t.rlike(r"^DECIMAL\((19|[2-3][0-9]),0\)$"), "integer")
        .otherwise("fractional")
    )


def infer_raw_schema(lines: DataFrame) -> DataFrame:
    """Top-level keys of strict JSON object lines with the value kinds seen.

    Malformed and blank lines are ignored. ``kinds`` is sorted; it is empty for
    a key that was only ever null.
    """
    objects = lines.where(~is_blank(F.col("line")) & strict_record(F.col("line")).isNotNull())
    pairs = objects.select(
        F.explode(F.from_json("line", "map<string,variant>")).alias("field", "value")
    ).select("field", _json_kind(F.col("value")).alias("kind"))
    per_kind = pairs.groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n"))
    return per_kind.groupBy("field").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.sum("n").alias("lines_present"),
        F.coalesce(F.sum(F.when(F.col("kind").isNull(), F.col("n"))), F.lit(0)).cast("long").alias(
            "lines_null"
        ),
    )


def _with_landing(clean: DataFrame, files: DataFrame) -> DataFrame:
    landing = small_side(files.select("file_id", "landed_at"))
    return clean.join(landing, "file_id")


def partition_row_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Clean rows per event-time hour partition, and those landed late.

    A row is late when its file landed more than one hour after the end of the
    row's hour. The NULL partition is one row with NULL keys.
    """
    clean = clean_events(lines, keep=("file_id",)).select("file_id", "event_ts", *HOUR_KEYS)
    # Reduce to (file, hour) before meeting the manifest: lateness depends only on both.
    per_file_hour = clean.groupBy("file_id", *HOUR_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.date_trunc("hour", "event_ts")).alias("hour_start")
    )
    joined = per_file_hour.join(files.select("file_id", "landed_at"), "file_id", "left")
    late = F.col("landed_at") > F.col("hour_start") + F.expr("INTERVAL 2 HOURS")
    return joined.groupBy(*HOUR_KEYS).agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).cast("long").alias("late_rows"),
    )


def nearest_rank(values: DataFrame, group: str, value: str, count: str, shares: dict[str, int]) -> DataFrame:
    """Nearest-rank percentiles from (group, value, count) rows.

    For each output name -> percent p, the smallest value whose cumulative
    count reaches p% of the group's rows. Works on distinct values with
    counts, so a group holds one row per distinct value, not per event.
    """
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = values.withColumn("_cum", F.sum(count).over(w)).withColumn(
        "_n", F.sum(count).over(Window.partitionBy(group))
    )
    return cum.groupBy(group).agg(
        *[
            F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(name)
            for name, p in shares.items()
        ]
    )


def event_landing_lag(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Delay from event time to file landing, per landing day.

    Lags are reduced to (day, lag, count) before ranking, so a day holds one
    row per distinct lag second.
    """
    clean = clean_events(lines, keep=("file_id",)).where(F.col("event_ts").isNotNull())
    rows = _with_landing(clean.select("file_id", "event_ts"), files).select(
        F.to_date("landed_at").alias("landing_day"),
        whole_seconds_between(F.col("landed_at"), F.col("event_ts")).alias("lag"),
    )
    counts = rows.groupBy("landing_day", "lag").agg(F.count(F.lit(1)).alias("n"))
    summary = counts.groupBy("landing_day").agg(
        F.sum("n").alias("rows"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.coalesce(F.sum(F.when(F.col("lag") < 0, F.col("n"))), F.lit(0)).cast("long").alias("ahead_rows"),
    )
    pct = nearest_rank(counts, "landing_day", "lag", "n", {"p50_lag": 50, "p95_lag": 95, "p99_lag": 99})
    return summary.join(pct, "landing_day").select(
        "landing_day", "rows", "min_lag", "p50_lag", "p95_lag", "p99_lag", "max_lag", "ahead_rows"
    )


def duplicate_event_audit(silver: DataFrame) -> DataFrame:
    """Total, distinct and repeated clean rows per event day (NULLs equal)."""
    groups = silver.groupBy(*CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy(F.col("event_date").alias("event_day")).agg(
        F.sum("n").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def dedup_events(silver: DataFrame) -> DataFrame:
    """Clean rows with exact repeats removed (all fifteen columns, NULLs equal)."""
    return silver.dropDuplicates(list(CLEAN_COLUMNS))


def reupload_detection(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose lines repeat an earlier file's, line for line.

    Each file gets an order-independent fingerprint of its (line_no, line)
    pairs: the XOR of two 64-bit hashes of each pair (pairs are unique within
    a file), computed as a plain aggregate. Files that
    share a fingerprint are then compared line by line against the group's
    original, so the result is exact.
    """
    h1 = F.xxhash64("line_no", "line")
    h2 = F.xxhash64(F.lit("fingerprint"), "line", "line_no")
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(h1).alias("_h1"),
        F.bit_xor(h2).alias("_h2"),
    )
    meta = prints.join(files.select("file_id", "landed_at"), "file_id")
    w = Window.partitionBy("lines", "_h1", "_h2").orderBy("landed_at", "file_id")
    grouped = meta.withColumn("original_file_id", F.first("file_id").over(w)).withColumn(
        "original_landed_at", F.first("landed_at").over(w)
    )
    candidates = grouped.where(F.col("file_id") != F.col("original_file_id"))
    # Verify candidates: every line must equal the original's line at the same number.
    pairs = candidates.select("file_id", "original_file_id")
    copy_lines = lines.join(pairs, "file_id").select(
        "file_id", "original_file_id", "line_no", F.col("line").alias("copy_line")
    )
    originals = pairs.select(F.col("original_file_id").alias("file_id")).distinct()
    orig_lines = lines.join(originals, "file_id", "left_semi").select(
        F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("orig_line")
    )
    mismatched = (
        copy_lines.join(orig_lines, ["original_file_id", "line_no"], "left")
        .where(~F.col("copy_line").eqNullSafe(F.col("orig_line")))
        .select("file_id")
        .distinct()
    )
    return candidates.join(mismatched, "file_id", "left_anti").select(
        "file_id",
        "original_file_id",
        "lines",
        whole_seconds_between(F.col("landed_at"), F.col("original_landed_at")).alias(
            "landed_after_seconds"
        ),
    )


def landing_gap_monitor(files: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Five-minute slots, aligned to the hour, with no scheduler file."""
    sched = files.where(F.col("producer") == "scheduler")
    slot_seconds = slot_minutes * 60
    slot = F.timestamp_seconds(
        F.floor(F.unix_seconds(F.col("landed_at")) / slot_seconds) * slot_seconds
    )
    occupied = sched.select(slot.alias("slot_start")).distinct()
    bounds = occupied.agg(F.min("slot_start").alias("lo"), F.max("slot_start").alias("hi"))
    grid = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence("lo", "hi", F.expr(f"INTERVAL {slot_minutes} MINUTES"))
        ).alias("slot_start")
    )
    return grid.join(occupied, "slot_start", "left_anti")


def pending_files(files: DataFrame, run_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed files no run has committed, with attempts and the latest attempt's status."""
    attempts = run_files.join(runs.select("run_id", "started_at", "status"), "run_id", "left")
    per_file = attempts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("committed_at").isNotNull()).alias("committed"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
    )
    return (
        files.select("file_id", "landed_at")
        .join(per_file, "file_id", "left")
        .where(~F.coalesce(F.col("committed"), F.lit(False)))
        .select(
            "file_id",
            "landed_at",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
            "last_status",
        )
    )


def run_history_audit(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Per run: files taken up, committed and retried, duration and failure streak."""
    order = ("started_at", "run_id")
    taken = run_files.join(runs.select("run_id", *order[:1]), "run_id")
    per_file = Window.partitionBy("file_id").orderBy(*order)
    flagged = taken.withColumn("retried", F.row_number().over(per_file) > 1)
    per_run = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("committed_at").isNotNull()).alias("committed"),
        F.count_if("retried").alias("retried"),
    )
    # The run log is small (a row per run); one ordered pass over it.
    w = Window.orderBy(*order)
    seq = runs.withColumn("_i", F.row_number().over(w)).withColumn(
        "_last_ok",
        F.max(F.when(F.col("status") == "SUCCEEDED", F.col("_i"))).over(
            w.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    failed_before = (F.col("_i") - 1 - F.coalesce(F.col("_last_ok"), F.lit(0))).cast("int")
    return seq.join(per_run, "run_id", "left").select(
        "run_id",
        "status",
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.col("committed"), F.lit(0)).cast("long").alias("committed"),
        F.coalesce(F.col("retried"), F.lit(0)).cast("long").alias("retried"),
        whole_seconds_between(F.col("ended_at"), F.col("started_at")).alias("duration_seconds"),
        failed_before.alias("failed_before"),
    )


def late_arrivals_by_producer(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per landing day and producer: clean rows, and those that arrived after
    their event hour had closed (their file landed more than one hour after
    the hour ended), with the number of closed hours they reopened.

    Shows which producer paths (scheduled, backfill, manual) force hour
    partitions to be rewritten. Rows are reduced to (file, hour) counts
    before they meet the manifest.
    """
    clean = clean_events(lines, keep=("file_id",)).where(F.col("event_ts").isNotNull())
    per_file_hour = clean.groupBy("file_id", F.date_trunc("hour", "event_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    joined = per_file_hour.join(files.select("file_id", "landed_at", "producer"), "file_id")
    late = F.col("landed_at") > F.col("hour_start") + F.expr("INTERVAL 2 HOURS")
    out = joined.groupBy(F.to_date("landed_at").alias("landing_day"), "producer").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).cast("long").alias("late_rows"),
        F.count_distinct(F.when(late, F.col("hour_start"))).alias("reopened_hours"),
    )
    return out.withColumn("late_share", F.col("late_rows") / F.col("rows")).select(
        "landing_day", "producer", "rows", "late_rows", "late_share", "reopened_hours"
    )


def revenue_restatements(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per event day and landing day: the purchases that landed then, and the day's revenue as known at its end.

    Purchases are summed per file before they meet the manifest.
    """
    sales = clean_events(lines, keep=("file_id",)).where(
        (F.col("event_type") == "purchase") & F.col("revenue").isNotNull() & F.col("event_ts").isNotNull()
    )
    per_file = sales.groupBy("file_id", F.col("event_date").alias("event_day")).agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
    daily = per_file.join(files.select("file_id", F.to_date("landed_at").alias("landing_day")), "file_id").groupBy("event_day", "landing_day").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("added_revenue")
    )
    day = Window.partitionBy("event_day")
    so_far = day.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, 0)
    known = daily.withColumn("known_revenue", F.sum("added_revenue").over(so_far)).withColumn("_all", F.max("known_revenue").over(day))
    return known.withColumn("known_share", guarded_ratio(F.col("known_revenue"), F.col("_all"))).drop("_all")
