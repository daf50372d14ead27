"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event days and hours are defined in UTC; Spark derives them from the
    session zone, so every job calls this before building its plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Where neither is set, a local session gets a private folder; on
    a cluster, whose executors would not see it, this is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="shoptrail-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern with ``*`` for any name."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [p.toString() for p in hadoop.FileUtil.stat2Paths(found)] if found else []


_stored: set[str] = set()


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used for intermediate results that several later steps read, and for each
    round of an iterative algorithm, so the input behind them is computed once
    and the plan does not grow. Unlike ``checkpoint()``, which computes its
    input a second time to write it, this is a single pass; the stored table
    survives the loss of an executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    _stored.add(path.rsplit("/", 1)[-1])
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables) -> None:
    """Delete tables that :func:`materialize` stored in this process, once nothing reads them any more.

    Large intermediate results would otherwise stay until the shared folder is cleaned.
    """
    for table in tables:
        for folder in {f.rsplit("/", 1)[0] for f in table.inputFiles()}:
            if folder.rsplit("/", 1)[-1] in _stored:
                path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
