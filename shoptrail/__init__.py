"""shoptrail: clickstream analytics for an online shop on Apache Spark.

Raw events land as gzipped JSON Lines (bronze). A cleaning transform turns each
line into typed, hour-partitioned rows (silver). Reports and audits are plain
DataFrame functions over those rows (gold).

Sub-packages:

* ``functions`` - Column expressions: strict JSON records, numeric text, ISO times.
* ``sources``   - table readers, raw file readers and writers, result export.
* ``operators`` - DataFrame -> DataFrame transforms: cleaning, reports, sessions,
  graphs, sketches and models.
* ``plans``     - runnable jobs: ``(spark, tables_dir) -> DataFrame`` queries,
  the catalog, batch and incremental loads.
* ``streaming`` - Structured Streaming ingest and continuous aggregates.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
