"""A clean table that changes by commits, so upkeep and loads can take turns on it.

Loads, compaction and rebuilds write new files under a batch number of their
own and never touch files that readers may hold. What readers see is named by
one small table, the commits: the batches that make up each event hour, the
landed files taken up, and a log row for each load. A commit writes that table
anew and switches the catalog to it in one step. So a reader sees all of a
change or nothing of it, over all hours at once; a run that stops before its
commit leaves no trace, and its repetition overwrites the same batch.

The tables lie in the deployment's analytics namespace: ``events_clean`` and
``events_quarantine`` are for readers, the others are internal. One job writes
at a time. Batches that no hour names any more can be deleted once no reader
holds them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.parsing import is_blank
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.erasure import mark_lines_of, plain_user, requested_users
from shoptrail.operators.quality import infer_raw_schema, quarantine_bad_lines
from shoptrail.plans import catalog
from shoptrail.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, HOUR_KEYS
from shoptrail.session import matching_paths, use_utc
from shoptrail.sources.raw_files import read_landed_lines

#: A partition's files are merged until each holds about this many bytes.
TARGET_FILE_BYTES = 128 * 1024 * 1024

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_RUN = "struct<run_day:date,files:long,raw_lines:long,malformed:long,incomplete:long,clean_rows:long,raw_fields:array<string>>"
#: One row for each batch of an hour (kind 'hour'), batch of the quarantine ('rejected'), file taken up ('file') and load ('run').
_COMMITS = f"kind string, batch_id long, year string, month string, day string, hour string, files long, bytes long, file_id long, run {_RUN}"

_SAME_HOUR = " AND ".join(f"w.{k} <=> c.{k}" for k in HOUR_KEYS)


class CommittedTable:
    """The clean and the quarantine table of a deployment; created if absent."""

    def __init__(self, spark: SparkSession, deployment_id: str, root: str) -> None:
        self.spark, self.root = use_utc(spark), root.rstrip("/")
        self.staging, db = catalog.create_namespaces(spark, deployment_id)
        self.clean, self.quarantine = f"{db}.events_clean", f"{db}.events_quarantine"
        self._rows, self._bad, self._commits = f"{db}.events_written", f"{db}.lines_rejected", f"{db}.events_commits"
        self._create(self._rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA) + ", batch_id BIGINT", ("batch_id", *HOUR_KEYS), "rows")
        self._create(self._bad, "line STRING, file_path STRING, reason STRING, batch_id BIGINT", ("batch_id",), "rejected")
        self._create(self._commits, _COMMITS, (), f"commits/{uuid.uuid4().hex}")
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.clean} AS SELECT {', '.join(CLEAN_COLUMNS)} FROM {self._rows} w "
            f"LEFT SEMI JOIN {self._commits} c ON c.kind = 'hour' AND w.batch_id = c.batch_id AND {_SAME_HOUR}"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.quarantine} AS SELECT line, file_path, reason FROM {self._bad} w "
            f"LEFT SEMI JOIN {self._commits} c ON c.kind = 'rejected' AND w.batch_id = c.batch_id"
        )

    def _create(self, table: str, columns: str, keys: tuple[str, ...], folder: str) -> None:
        parted = f"PARTITIONED BY ({', '.join(keys)})" if keys else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {parted} LOCATION '{self.root}/{folder}'")

    def commits(self) -> DataFrame:
        """What the last commit says."""
        return self.spark.table(self._commits)

    def runs(self) -> DataFrame:
        """The log: one row per load."""
        return self.commits().filter("kind = 'run'").select("run.*")

    def hours(self) -> DataFrame:
        """The partitions that readers see: year, month, day, hour, and their batches, files and bytes."""
        return self.commits().filter("kind = 'hour'").groupBy(*HOUR_KEYS).agg(F.count("*").alias("batches"), F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))

    def _next_batch(self) -> int:
        return (self.commits().agg(F.max("batch_id")).first()[0] or 0) + 1

    def _commit(self, state: DataFrame) -> None:
        path = f"{self.root}/commits/{uuid.uuid4().hex}"
        state.coalesce(1).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {self._commits} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self._commits)

    def recover(self) -> None:
        """Add the partitions of all committed batches to the catalog, where it has lost any; what readers see stays."""
        hours = F.collect_list(F.struct(*HOUR_KEYS))
        for batch, named in self.commits().filter("kind = 'hour'").groupBy("batch_id").agg(hours).collect():
            self._add_partitions(batch, named)

    def _add_partitions(self, batch: int, hours: list[Row]) -> None:
        for k in range(0, len(hours), catalog.PARTITIONS_PER_CALL):
            specs = [", ".join(f"{name} = '{r[name] or NULL_PARTITION}'" for name in HOUR_KEYS) for r in hours[k : k + catalog.PARTITIONS_PER_CALL]]
            self.spark.sql(f"ALTER TABLE {self._rows} ADD IF NOT EXISTS " + " ".join(f"PARTITION (batch_id = {batch}, {s})" for s in specs))

    def _state(self, rows: DataFrame) -> DataFrame:
        """Rows with some of the columns of the commits table as rows of it."""
        fields = self.commits().schema.fields
        return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])

    def _write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store rows as a batch, in place of what a stopped run left of it; returns its hours as rows of the commits table."""
        folder = f"{self.root}/rows/batch_id={batch}"
        rows.write.mode("overwrite").partitionBy(*HOUR_KEYS).parquet(folder)
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
        key = lambda k: F.nullif(F.regexp_extract("path", f"/{k}=([^/]*)/", 1), F.lit(NULL_PARTITION)).alias(k)
        hours = listed.groupBy(*map(key, HOUR_KEYS)).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        found = hours.collect()  # one row per hour of the batch
        self.spark.sql(f"ALTER TABLE {self._rows} DROP IF EXISTS PARTITION (batch_id = {batch})")
        self._add_partitions(batch, found)
        kept = self.spark.createDataFrame(found, hours.schema)
        return self._state(kept.withColumn("kind", F.lit("hour")).withColumn("batch_id", F.lit(batch)))

    def _reject(self, lines: DataFrame, batch: int) -> DataFrame:
        """Store a batch of the quarantine; returns it as a row of the commits table."""
        lines.select("line", "file_path", "reason").write.mode("overwrite").parquet(f"{self.root}/rejected/batch_id={batch}")
        self.spark.sql(f"ALTER TABLE {self._bad} ADD IF NOT EXISTS PARTITION (batch_id = {batch})")
        self.spark.catalog.refreshTable(self._bad)
        return self._state(self.spark.createDataFrame([("rejected", batch)], "kind string, batch_id long"))

    def load(self, manifest: DataFrame, landing_root: str, run_day: date | None = None, before_commit: Callable[[], None] | None = None) -> Row | None:
        """Take up the landed files (file_id, object_key) that no earlier load committed; returns the log row, or None without new files.

        Clean rows go to their event hour, all other lines that aren't blank to
        the quarantine with their reason, and both show together with the log
        row. ``before_commit`` runs when all is written but nothing committed.
        """
        done = self.commits().filter("kind = 'file'").select("file_id")
        new = manifest.select("file_id", "object_key").join(done, "file_id", "left_anti").collect()  # names of files, as a listing brings them
        if not new:
            return None
        batch, root = self._next_batch(), landing_root.rstrip("/")
        lines = read_landed_lines(self.spark, paths=[f"{root}/{r.object_key}" for r in new])
        hours = self._write(clean_events(lines).select(*CLEAN_COLUMNS).hint("rebalance", *HOUR_KEYS), batch)
        rejected = self._reject(quarantine_bad_lines(lines), batch)
        malformed, bad = self.spark.table(self._bad).filter(F.col("batch_id") == batch).agg(F.count_if(F.col("reason") == "malformed"), F.count("*")).first()
        clean = self.spark.table(self._rows).filter(F.col("batch_id") == batch).count()
        fields = sorted(r.field for r in infer_raw_schema(lines.filter(~is_blank(F.col("line")))).select("field").collect())
        run = (run_day, len(new), clean + bad, malformed, bad - malformed, clean, fields)
        files = self.spark.createDataFrame([("file", batch, r.file_id) for r in new], "kind string, batch_id long, file_id long")
        log = self.spark.createDataFrame([("run", batch, run)], f"kind string, batch_id long, run {_RUN}")
        if before_commit:
            before_commit()
        self._commit(self.commits().unionByName(hours).unionByName(rejected).unionByName(self._state(files)).unionByName(self._state(log)))
        return log.select("run.*").first()

    def _replace(self, hours: DataFrame, rows: DataFrame) -> None:
        """Commit ``rows`` as all that the ``hours`` hold."""
        self._commit(self._replaced(hours, rows, self._next_batch()))

    def _replaced(self, hours: DataFrame, rows: DataFrame, batch: int) -> DataFrame:
        """The commits table once ``rows``, stored as a batch, are all that the ``hours`` hold."""
        written = self._write(rows, batch)
        gone = hours.select(*[F.col(k).alias(f"_{k}") for k in HOUR_KEYS])
        same = F.expr(" AND ".join(f"{k} <=> _{k}" for k in HOUR_KEYS)) & (F.col("kind") == "hour")
        return self.commits().join(F.broadcast(gone), same, "left_anti").unionByName(written)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Merge the files of each hour that has more than its bytes need; returns how many hours that were."""
        wanted = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes)).cast("int")
        hours = self.hours().withColumn("target", wanted).filter("files > target").select(*HOUR_KEYS, "target")
        hours = self.spark.createDataFrame(hours.collect(), hours.schema)  # one row per hour, fixed before the commits change
        if hours.isEmpty():
            return 0
        named = hours.select(*[F.col(k).alias(f"_{k}") for k in HOUR_KEYS], "target")
        rows = self.spark.table(self.clean).join(F.broadcast(named), F.expr(" AND ".join(f"{k} <=> _{k}" for k in HOUR_KEYS)))
        slot = F.pmod(F.xxhash64(*CLEAN_COLUMNS), F.col("target"))
        self._replace(hours, rows.withColumn("_slot", slot).repartition(*HOUR_KEYS, "_slot").select(*CLEAN_COLUMNS))
        return hours.count()

    def rebuild(self, lines: DataFrame, hours: DataFrame) -> None:
        """Replace the event ``hours`` (year, month, day, hour; null for rows without a time) by the clean rows of raw ``lines``."""
        hours = self.spark.createDataFrame(hours.select(*HOUR_KEYS).distinct().collect(), hours.select(*HOUR_KEYS).schema)
        named = hours.select(*[F.col(k).alias(f"_{k}") for k in HOUR_KEYS])
        rows = clean_events(lines).join(F.broadcast(named), F.expr(" AND ".join(f"{k} <=> _{k}" for k in HOUR_KEYS)))
        self._replace(hours, rows.select(*CLEAN_COLUMNS).hint("rebalance", *HOUR_KEYS))

    def erase(self, users: DataFrame) -> bool:
        """Take ``users`` (user_id) out of the clean and the quarantine table in one commit; returns whether any were there.

        Only the hours and quarantine batches that hold them are written anew.
        The files written before stay until :meth:`superseded` ones are deleted.
        """
        named = requested_users(users)
        theirs = plain_user(F.col("user_id")) == F.col("_user")
        clean = self.spark.table(self.clean)
        found = clean.join(named, theirs, "left_semi").select(*HOUR_KEYS).distinct().collect()  # one row per hour
        batches = self.commits().filter("kind = 'rejected'").select("batch_id")
        marked = mark_lines_of(self.spark.table(self._bad).join(F.broadcast(batches), "batch_id", "left_semi"), users)
        old = [r.batch_id for r in marked.filter("erased").select("batch_id").distinct().collect()]
        if not found and not old:
            return False
        batch = self._next_batch()
        hours = self.spark.createDataFrame(found, clean.select(*HOUR_KEYS).schema)
        gone = hours.select(*[F.col(k).alias(f"_{k}") for k in HOUR_KEYS])
        rows = clean.join(F.broadcast(gone), F.expr(" AND ".join(f"{k} <=> _{k}" for k in HOUR_KEYS)), "left_semi").join(named, theirs, "left_anti")
        state = self._replaced(hours, rows.select(*CLEAN_COLUMNS).hint("rebalance", *HOUR_KEYS), batch)
        if old:
            kept = self._reject(marked.filter(F.col("batch_id").isin(old) & ~F.col("erased")), batch)
            state = state.filter(~((F.col("kind") == "rejected") & F.col("batch_id").isin(old))).unionByName(kept)
        self._commit(state)
        return True

    def superseded(self) -> list[str]:
        """Folders of rows and lines that no commit names any more, erased ones among them; delete them once no reader holds them."""
        named = set()
        for r in self.commits().filter("kind IN ('hour', 'rejected')").collect():  # one row per hour and batch
            hour = "".join(f"/{k}={r[k] or NULL_PARTITION}" for k in HOUR_KEYS) if r.kind == "hour" else ""
            named.add(f"{'rows' if hour else 'rejected'}/batch_id={r.batch_id}{hour}")
        found = []
        for kind, keys in (("rows", HOUR_KEYS), ("rejected", ())):
            stored = matching_paths(self.spark, f"{self.root}/{kind}/batch_id=*" + "".join(f"/{k}=*" for k in keys))
            found += [p for p in stored if f"{kind}/batch_id={p.rsplit('/batch_id=', 1)[1]}" not in named]
        return found

    def hours_of_run(self, batch: int | None = None) -> DataFrame:
        """The event hours that a load wrote to, by default the last one."""
        runs = self.commits().filter("kind = 'run'")
        batch = batch or runs.agg(F.max("batch_id")).first()[0]
        return self.spark.table(self._rows).filter(F.col("batch_id") == batch).select(*HOUR_KEYS).distinct()
