"""Read the shop's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read, one Parquet file or folder each.
EVENT_LINES = "event_lines"
LANDED_FILES = "landed_files"
PRODUCT_CATALOG = "product_catalog"
JOB_RUNS = "job_runs"
RUN_FILES = "run_files"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (columns pruned lazily)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields fewer
    partitions than there are cores.

    Parsing raw lines is CPU-bound and runs before any shuffle, so a file
    written as one large row group would otherwise be parsed by one task. At
    scale the scan already has many more splits than cores and this is a
    no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed lines: file_id, line_no, line."""
    return spread(read_table(spark, tables_dir, EVENT_LINES))


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of landed objects: file_id, object_key, landed_at, reported_events, producer."""
    return read_table(spark, tables_dir, LANDED_FILES)


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product catalog: product_id, category, product_name, list_price, launched_on."""
    return read_table(spark, tables_dir, PRODUCT_CATALOG)


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of load job runs."""
    return read_table(spark, tables_dir, JOB_RUNS)


def run_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files taken up by each run, with the commit time when the run succeeded."""
    return read_table(spark, tables_dir, RUN_FILES)
