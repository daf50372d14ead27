"""Copies of landed files without the lines of users who asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.erasure import mark_lines_of
from shoptrail.operators.relational import small_side
from shoptrail.session import materialize, use_utc
from shoptrail.sources.raw_files import read_landed_lines
from shoptrail.streaming.ingest import object_key


def copy_landed_files_without(spark: SparkSession, landing_root: str, users: DataFrame, copies_root: str) -> DataFrame:
    """Write each landed file that holds lines of ``users`` (user_id) anew, without them, under ``copies_root``.

    Returns object_key and copy: the gzipped file to put in the landed file's
    place, or null if none of its lines is left. Other lines keep their text
    and order. Landed files themselves are left as they are, since their owner
    has to replace them; a run that finds nothing to erase returns no rows.
    """
    use_utc(spark)
    landed = read_landed_lines(spark, landing_root).withColumn("position", F.monotonically_increasing_id())
    marked = mark_lines_of(landed, users)
    held = materialize(marked.filter("erased").select("file_path").distinct(), "files_to_erase")
    key = F.sha1("file_path").alias("file")
    left = marked.join(small_side(held), "file_path", "left_semi").filter("not erased").select(key, "position", "line")
    ordered = left.repartition("file").sortWithinPartitions("file", "position")
    ordered.select("file", "line").write.partitionBy("file").option("compression", "gzip").text(copies_root)
    copies = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(copies_root)
    copies = copies.select(F.regexp_extract("path", "/file=([^/]*)/", 1).alias("file"), F.col("path").alias("copy"))
    return held.select(key, object_key(F.col("file_path"), landing_root, spark).alias("object_key")).join(copies, "file", "left").drop("file")
