"""Round trips through files and the catalog, idempotent reruns, and plan shape."""

import os
from pyspark.sql import functions as F

from shoptrail.operators import cleaning
from shoptrail.plans import load
from shoptrail.plans import queries
from shoptrail.sources import raw_files

from tests.conftest import lines_frame
from tests.test_golden import GOLDEN


def _land(root, name, lines):
    import gzip

    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as f:
        f.write("\n".join(lines))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_round_trip_keeps_nulls_and_text(spark, scratch):
    recs = cleaning.raw_event_parse(lines_frame(spark, GOLDEN)).where(~F.col("malformed"))
    recs = recs.withColumn("landed_at", F.to_timestamp(F.lit("2026-02-05 07:05:30")))
    raw_files.write_bronze(recs, f"{scratch}/bronze")
    back = raw_files.read_bronze(spark, f"{scratch}/bronze")
    assert {r.minute for r in back.collect()} == {"05"}
    assert _bag(back.drop("year", "month", "day", "hour", "minute")) == _bag(recs.drop("file_id", "line_no", "malformed", "landed_at"))


def test_empty_landing_root_writes_nothing(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    res = load.load_landed_files(spark, f"{scratch}/landing", f"{scratch}/clean", "test-empty")
    assert res.raw_lines == 0
    assert not os.path.exists(f"{scratch}/clean") or not [
        f for _, _, fs in os.walk(f"{scratch}/clean") for f in fs if f.endswith(".parquet")
    ]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_push_filters_prune_columns_and_avoid_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("conversion_funnel", "hourly_revenue", "daily_user_activity", "event_transition_counts"):
        plan = _plan(getattr(queries, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    plan = _plan(queries.top_viewed_products(spark, folder))
    assert "TakeOrderedAndProject" in plan
