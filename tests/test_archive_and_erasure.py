"""Archived raw files give the same lines as the landed ones; erased users leave no line behind."""

import gzip
import json
import os
from datetime import datetime, timezone

import pytest

from shoptrail.plans import archive
from shoptrail.plans.committed import CommittedTable
from shoptrail.plans.erasure import copy_landed_files_without

AS_OF = datetime(2026, 3, 10, tzinfo=timezone.utc)


def _line(user, **more):
    return json.dumps({"timestamp": "2026-02-03T05:10:00Z", "user_id": user, "session_id": "s", "event_type": "page_view"} | more)


# made-up events, some deliberately corrupted
FILES = {
    "d=1/a.gz": [_line("u1"), "", _line(" U7 "), _line("u1"), "{'user_id': 'u7', broken", "{\"note\": \"not u7\", broken", _line("u2")],
    "d=1/b.gz": [_line("u7"), json.dumps({"user_id": "u7", "extra": 1})],
    "d=2/c.gz": [_line("u3", category="u7"), "   ", "u7"],
    "d=2/none.gz": [],
}


@pytest.fixture()
def landing(spark, scratch):
    root = f"{scratch}/in"
    for key, lines in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{key}"), exist_ok=True)
        with gzip.open(f"{root}/{key}", "wt") as f:
            f.write("".join(f"{line}\n" for line in lines))
    days = {"d=1/a.gz": 8, "d=1/b.gz": 9, "d=2/c.gz": 20, "d=2/none.gz": 8}
    rows = [(k, key, datetime(2026, 2, day, tzinfo=timezone.utc)) for k, (key, day) in enumerate(days.items())]
    return root, spark.createDataFrame(rows, "file_id long, object_key string, landed_at timestamp")


def test_archive_keeps_every_line_once(spark, scratch, landing):
    root, manifest = landing
    store = f"{scratch}/archive"
    assert archive.archive_summary(spark, store).count() == 0
    for _ in range(2):
        archive.archive_expiring_files(spark, manifest, root, store, AS_OF)
        assert sorted(map(tuple, archive.archived_files(spark, store).select("object_key", "lines").collect())) == [
            ("d=1/a.gz", 7), ("d=1/b.gz", 2), ("d=2/none.gz", 0),
        ]
    stored = archive.archived_lines(spark, store).filter("object_key = 'd=1/a.gz'").orderBy("position").collect()
    assert [r.line for r in stored] == FILES["d=1/a.gz"]
    every = sorted((k, line) for k, lines in FILES.items() for line in lines)
    assert sorted(map(tuple, archive.all_raw_lines(spark, root, store).collect())) == every
    os.remove(f"{root}/d=1/a.gz")  # as if it had expired
    assert sorted(map(tuple, archive.all_raw_lines(spark, root, store).collect())) == every


def test_a_stopped_archive_run_leaves_no_trace(spark, scratch, landing, monkeypatch):
    root, manifest = landing
    store, contents = f"{scratch}/archive", archive._contents
    monkeypatch.setattr(archive, "_contents", lambda lines: contents(lines.filter("line <> ''") if "position" not in lines.columns else lines.limit(3)))
    with pytest.raises(archive.ArchiveMismatch):
        archive.archive_expiring_files(spark, manifest, root, store, AS_OF)
    monkeypatch.undo()
    assert archive.archived_files(spark, store).count() == 0 and archive.archived_lines(spark, store).count() == 0
    archive.archive_expiring_files(spark, manifest, root, store, AS_OF)
    assert archive.archived_lines(spark, store).count() == 9


def test_erased_users_leave_files_and_tables(spark, scratch, landing):
    root, manifest = landing
    table = CommittedTable(spark, f"erase{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/lake")
    table.load(manifest, root)
    users = spark.createDataFrame([("U7",), ("nobody",), (None,)], "user_id string")
    copies = {r.object_key: r.copy for r in copy_landed_files_without(spark, root, users, f"{scratch}/copies").collect()}
    assert set(copies) == {"d=1/a.gz", "d=1/b.gz"} and copies["d=1/b.gz"] is None
    with gzip.open(copies["d=1/a.gz"].removeprefix("file:"), "rt") as f:
        assert f.read().split("\n")[:-1] == [FILES["d=1/a.gz"][k] for k in (0, 1, 3, 5, 6)]
    assert table.superseded() == [] and table.erase(users) and not table.erase(users)
    assert sorted(r.user_id for r in spark.table(table.clean).collect()) == ["u1", "u1", "u2", "u3"]
    assert sorted(r.line for r in spark.table(table.quarantine).collect()) == sorted([FILES["d=1/a.gz"][5], "u7"])
    old = table.superseded()
    assert len(old) == 2 and all("batch_id=1" in p for p in old)
