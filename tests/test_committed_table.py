"""The committed clean table: what readers see after loads, upkeep and stopped runs."""

import json
import os
from collections import Counter

import pytest

from shoptrail.plans.committed import CommittedTable
from shoptrail.schemas import HOUR_KEYS


def _line(hour, user, kind="page_view"):
    return json.dumps({"timestamp": f"2026-02-03T{hour:02d}:10:00Z", "user_id": user, "session_id": "s", "event_type": kind})


@pytest.fixture()
def landing(spark, scratch):
    """Four files of made-up events: (file_id, object_key), and the users of each."""
    users = {k: [f"u{k}", f"u{k}", "both"] for k in range(4)}
    for k, names in users.items():
        os.makedirs(f"{scratch}/in/day={k}")
        lines = [_line(5 + k % 2, u) for u in names] + ["{broken", "", json.dumps({"user_id": "x", "extra": 1})]
        with open(f"{scratch}/in/day={k}/events.jsonl", "w") as f:
            f.write("\n".join(lines))
    manifest = spark.createDataFrame([(k, f"day={k}/events.jsonl") for k in users], "file_id long, object_key string")
    return f"{scratch}/in", manifest, users


def _users(spark, table):
    return Counter(r.user_id for r in spark.table(table.clean).collect())


def test_loads_and_upkeep_take_turns(spark, scratch, landing):
    root, manifest, users = landing
    table = CommittedTable(spark, f"turns{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/lake")
    assert table.compact() == 0 and spark.table(table.clean).count() == 0
    seen = Counter()
    for k in range(3):
        run = table.load(manifest.where(f"file_id <= {k}"), root)
        seen += Counter(users[k])
        assert tuple(run)[1:] == (1, 5, 1, 1, 3, ["event_type", "extra", "session_id", "timestamp", "user_id"])
        assert _users(spark, table) == seen
        table.compact()
        assert _users(spark, table) == seen and {r.files for r in table.hours().collect()} == {1}
    assert table.load(manifest.where("file_id <= 2"), root) is None
    hour = spark.createDataFrame([("2026", "02", "03", "05")], ", ".join(f"{k} string" for k in HOUR_KEYS))
    lines = spark.createDataFrame([(_line(5, "rebuilt"),), (_line(6, "elsewhere"),)], "line string")
    table.rebuild(lines, hour)
    assert _users(spark, table) == Counter(users[1]) + Counter(["rebuilt"])
    assert spark.table(table.quarantine).count() == 6 and table.runs().count() == 3


def test_a_run_stopped_before_its_commit_leaves_no_trace(spark, scratch, landing):
    root, manifest, users = landing
    table = CommittedTable(spark, f"stopped{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/lake")

    def stop():
        raise KeyError("stopped")

    with pytest.raises(KeyError):
        table.load(manifest, root, before_commit=stop)
    assert spark.table(table.clean).count() == spark.table(table.quarantine).count() == table.runs().count() == 0
    table.load(manifest, root)
    assert _users(spark, table) == sum((Counter(u) for u in users.values()), Counter())
    assert spark.table(table.quarantine).count() == 8
