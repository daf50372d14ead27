"""Compaction, hour reprocessing and the gold merge on built rows."""

import os

from pyspark.sql import functions as F

from shoptrail.operators import cleaning, reports
from shoptrail.plans import load, maintenance

from tests.conftest import lines_frame
from tests.test_golden import GOLDEN


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_gold_merge_equals_full_recompute_and_is_idempotent(spark, scratch):
    lines = lines_frame(spark, GOLDEN)
    catalog_df = spark.createDataFrame([("p_1", "books"), ("p_3", "toys")], "product_id string, category string")
    old = cleaning.clean_events(lines.where(F.col("line_no") <= 6))
    new = cleaning.clean_events(lines.where(F.col("line_no") > 6))
    full = cleaning.clean_events(lines)
    gold = f"{scratch}/gold"
    maintenance.write_gold_daily_metrics(reports.product_daily_metrics(old, catalog_df), gold)
    for _ in range(2):
        maintenance.upsert_gold_daily_metrics(full, new, catalog_df, gold)
    want = reports.product_daily_metrics(full, catalog_df)
    got = spark.read.parquet(gold).select(*want.columns)
    assert _bag(got) == _bag(want)


def _counted(spark, lines):
    """The same lines, and a counter of how many of them were read."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    return lines.mapInPandas(count, lines.schema), read


def test_reprocess_reads_each_raw_line_once(spark, scratch):
    lines, read = _counted(spark, lines_frame(spark, GOLDEN))
    maintenance.reprocess_hours(lines, f"{scratch}/clean", ["2024-03-01T10"])
    assert read.value == len(GOLDEN)
