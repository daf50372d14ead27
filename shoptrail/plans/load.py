"""Bronze-to-silver loads: the full load and the bookmark-driven incremental load."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.quality import quarantine_bad_lines
from shoptrail.plans import catalog
from shoptrail.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from shoptrail.session import materialize, path_exists, use_utc
from shoptrail.sources.raw_files import read_landed_lines
from shoptrail.sources.sinks import BATCH_KEY, append_to_table, read_silver, write_quarantine, write_silver

log = logging.getLogger("shoptrail.load")


@dataclass
class LoadResult:
    """Where a load wrote and what it saw."""

    raw_table: str
    clean_table: str
    raw_lines: int
    batch_id: int | None = None


def _log_raw_schema(spark: SparkSession, raw_table: str) -> None:
    log.info("raw schema: %s", catalog.scan_bronze_table(spark, raw_table).schema.simpleString())


def load_landed_files(
    spark: SparkSession, landing_root: str, clean_root: str, deployment_id: str
) -> LoadResult:
    """Read every landed file, clean it, append it to the clean table and
    publish both tables.

    Files are read at any depth whatever their suffix. The raw line count is
    gathered while the data is written (no second pass) and logged with the
    raw and the clean schema. An empty landing root writes nothing.
    """
    use_utc(spark)
    raw_table, clean_table = catalog.publish(spark, deployment_id, landing_root, clean_root)
    _log_raw_schema(spark, raw_table)
    lines = read_landed_lines(spark, landing_root)
    seen = Observation("raw_lines")
    observed = lines.observe(seen, F.count(F.lit(1)).alias("lines"))
    raw_lines = 0
    if not lines.isEmpty():
        clean = clean_events(observed)
        log.info("clean schema: %s", clean.schema.simpleString())
        append_to_table(clean, clean_table)
        raw_lines = int(seen.get["lines"])
    log.info("raw lines read: %d", raw_lines)
    return LoadResult(raw_table, clean_table, raw_lines)


BOOKMARK_SCHEMA = "file_id bigint, batch_id bigint, committed_at timestamp"


def read_bookmark(spark: SparkSession, bookmark_root: str) -> DataFrame:
    """Files already committed: file_id, batch_id, committed_at."""
    if not path_exists(spark, bookmark_root):
        return spark.createDataFrame([], BOOKMARK_SCHEMA)
    return spark.read.schema(BOOKMARK_SCHEMA).parquet(bookmark_root)


def incremental_load(
    spark: SparkSession,
    manifest: DataFrame,
    landing_root: str,
    clean_root: str,
    bookmark_root: str,
    deployment_id: str,
) -> DataFrame:
    """Load only landed files the bookmark has not committed.

    ``manifest`` lists landed objects (``file_id``, ``object_key`` relative to
    ``landing_root``). A file counts as done only when the bookmark holds it;
    every other file is new, however old. The new files are written as one
    batch under a ``batch_id`` partition that is overwritten on retry, and
    recorded in the bookmark only after the write succeeded, so a failed run
    is retried without doubling rows. Lines that give no clean row are stored
    with their reason under the same batch. Late events go to their own event
    hour. The raw and the clean table are published either way. Returns the rows this run appended (empty when nothing was new).
    """
    use_utc(spark)
    done = read_bookmark(spark, bookmark_root)
    new_files = manifest.select("file_id", "object_key").join(
        done.select("file_id"), "file_id", "left_anti"
    )
    # stored, so the files loaded are the files recorded even if the manifest changes meanwhile
    new_files = materialize(new_files, "new-files")
    root = landing_root.rstrip("/")
    # One path per new file: file metadata, as a file listing would bring.
    paths = [f"{root}/{r.object_key}" for r in new_files.select("object_key").collect()]
    raw_table, clean_table = catalog.publish(spark, deployment_id, landing_root, clean_root, batched=True)
    _log_raw_schema(spark, raw_table)
    if not paths:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    last = done.agg(F.max("batch_id")).first()[0]
    batch_id = (last or 0) + 1
    lines = read_landed_lines(spark, paths=paths)
    write_silver(clean_events(lines), clean_root, batch_id=batch_id)
    write_quarantine(quarantine_bad_lines(lines), clean_root, batch_id=batch_id)
    (
        new_files.select(
            "file_id", F.lit(batch_id).cast("long").alias("batch_id"),
            F.current_timestamp().alias("committed_at"),
        )
        .write.mode("append")
        .parquet(bookmark_root)
    )
    catalog.recover_partitions(spark, clean_table)
    return (
        read_silver(spark, clean_root, batched=True)
        .where(F.col(BATCH_KEY) == batch_id)
        .select(*CLEAN_COLUMNS)
    )
