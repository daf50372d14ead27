"""An archive of raw lines, so event hours can be rebuilt after the landed files have expired.

The landing store deletes its files thirty days after they land. This job copies
the lines of files about to expire into a few large Parquet files, reads them
back and compares them with the landing files, and only then lists the files as
archived. It never deletes a landing file: the store's expiry does, or whoever
owns the files, for the files that :func:`archived_files` names.

``lines/run=<id>/landing_day=<day>`` holds the lines and ``files`` the archived
files with the run that copied them. A run that stops half way is not listed, so
its lines are never read and the next run copies the same files again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import content_sum
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.relational import small_side
from shoptrail.session import path_exists, use_utc
from shoptrail.sources.raw_files import read_landed_lines
from shoptrail.streaming.ingest import object_key

#: How long the landing store keeps a file.
KEPT_FOR = timedelta(days=30)

_FILES = "file_id long, object_key string, landing_day date, lines long, run string"
_LINES = "object_key string, position long, line string, run string, landing_day date"


class ArchiveMismatch(Exception):
    """The archived lines differ from those of the landing files."""


def archived_files(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archived files: file_id, object_key, landing_day, lines, run."""
    if not path_exists(spark, f"{archive_root}/files"):
        return spark.createDataFrame([], _FILES)
    return spark.read.schema(_FILES).parquet(f"{archive_root}/files")


def archived_lines(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archived lines: object_key, position (which orders the lines of a file), line, landing_day."""
    if not path_exists(spark, f"{archive_root}/lines"):
        return spark.createDataFrame([], _LINES).drop("run")
    runs = archived_files(spark, archive_root).select("run").distinct()
    return spark.read.schema(_LINES).parquet(f"{archive_root}/lines").join(F.broadcast(runs), "run", "left_semi").drop("run")


def _contents(lines: DataFrame) -> DataFrame:
    """Each file's lines as their number and a sum of hashes, which any other lines would change."""
    return lines.groupBy("object_key").agg(F.count(F.lit(1)).alias("lines"), content_sum("line").alias("hashes"))


def archive_expiring_files(spark: SparkSession, manifest: DataFrame, landing_root: str, archive_root: str, as_of: datetime) -> DataFrame:
    """Archive every landed file that expires within a day of ``as_of``; returns all files archived so far.

    ``manifest`` gives file_id, object_key and landed_at. Files archived before
    are left out, so repeating a run changes nothing. Lines keep their text,
    blank and repeated ones included.
    """
    use_utc(spark)
    done = archived_files(spark, archive_root).select("object_key")
    due = manifest.filter(F.col("landed_at") <= F.lit(as_of + timedelta(days=1) - KEPT_FOR)).join(done, "object_key", "left_anti")
    files = due.select("file_id", "object_key", F.to_date("landed_at").alias("landing_day")).collect()  # names of files, as a listing brings them
    if not files:
        return archived_files(spark, archive_root)
    run = uuid.uuid4().hex
    due = spark.createDataFrame(files, "file_id long, object_key string, landing_day date")
    days = small_side(due.groupBy("object_key").agg(F.min("landing_day").alias("landing_day")))
    landed = read_landed_lines(spark, paths=sorted({f"{landing_root}/{r.object_key}" for r in files}))
    landed = landed.select(object_key(F.col("file_path"), landing_root, spark).alias("object_key"), F.monotonically_increasing_id().alias("position"), "line")
    folder = f"{archive_root}/lines/run={run}"
    landed.join(days, "object_key").hint("rebalance", "landing_day").write.partitionBy("landing_day").parquet(folder)

    stored = _contents(spark.read.schema(_LINES).parquet(folder)).withColumnRenamed("lines", "stored").withColumnRenamed("hashes", "stored_hashes")
    both = _contents(landed).join(stored, "object_key", "full")
    wrong = both.filter("not (lines <=> stored and hashes <=> stored_hashes)").select("object_key").first()
    if wrong:
        raise ArchiveMismatch(f"the archived lines of {wrong.object_key} differ from the landing file's; nothing was listed as archived")
    counted = due.join(stored.select("object_key", "stored"), "object_key", "left")
    listed = counted.select("file_id", "object_key", "landing_day", F.coalesce("stored", F.lit(0)).cast("long").alias("lines"), F.lit(run).alias("run"))
    listed.coalesce(1).write.mode("append").parquet(f"{archive_root}/files")
    return archived_files(spark, archive_root)


def all_raw_lines(spark: SparkSession, landing_root: str, archive_root: str) -> DataFrame:
    """``object_key`` and ``line`` of every file ever landed, from the archive if it is there, else from the landing folder."""
    done = small_side(archived_files(spark, archive_root).select("object_key").distinct())
    landed = read_landed_lines(spark, landing_root).select(object_key(F.col("file_path"), landing_root, spark).alias("object_key"), "line")
    return archived_lines(spark, archive_root).select("object_key", "line").unionByName(landed.join(done, "object_key", "left_anti"))


def archive_summary(spark: SparkSession, archive_root: str) -> DataFrame:
    """Files, lines and the clean rows they give, by the UTC day on which the files landed."""
    files = archived_files(spark, archive_root).groupBy("landing_day").agg(F.count(F.lit(1)).alias("files"))
    lines = archived_lines(spark, archive_root)
    counts = lines.groupBy("landing_day").agg(F.count(F.lit(1)).alias("lines"))
    clean = clean_events(lines, keep=("landing_day",)).groupBy("landing_day").agg(F.count(F.lit(1)).alias("clean_rows"))
    found = files.join(counts, "landing_day", "left").join(clean, "landing_day", "left")
    return found.select("landing_day", "files", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "clean_rows")])
