"""Keyed-state merges: idempotence, incremental equivalence, late changes, streaming application (made-up rows)."""

import datetime as dt

from pyspark.sql import functions as F

from cloudtrace.operators.keyed_table import merge_into_table
from cloudtrace.operators.state import current_rows, daily_states, merge_changes
from cloudtrace.plans.current import INSTANCE_IMAGE, instances_current
from cloudtrace.plans.snapshots import capture_days
from cloudtrace.sources import changelog as cl
from cloudtrace.streaming.change_apply import apply_change_stream, read_current_state

T0 = dt.datetime(2024, 1, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _changes(change_log_dir):
    rows = [
        (1, "INSERT", T0, {"uuid": "a", "vm_state": "building"}),
        (2, "UPDATE", T0 + dt.timedelta(hours=1), {"uuid": "a", "vm_state": "active"}),
        (3, "INSERT", T0, {"uuid": "b", "vm_state": "building"}),
        (4, "DELETE", T0 + dt.timedelta(hours=2), {"uuid": "b", "vm_state": "active"}),
        # a late capture: high audit id, early time; it must not undo the newer state of "a"
        (5, "UPDATE", T0 + dt.timedelta(minutes=30), {"uuid": "a", "vm_state": "stale"}),
        (6, "INSERT", T0, {"uuid": None, "vm_state": "orphan"}),
        (7, "UPDATE", T0 + dt.timedelta(days=2), {"uuid": "c", "vm_state": "soft", "deleted_at": "2024-01-03T00:00:00"}),
        (7, "UPDATE", T0 + dt.timedelta(days=2), {"uuid": "c", "vm_state": "soft", "deleted_at": "2024-01-03T00:00:00"}),
    ]
    d = change_log_dir("audit_nova_instances", rows)
    return d, rows


def test_merge_is_idempotent_and_incremental(spark, change_log_dir):
    d, _ = _changes(change_log_dir)
    changes = cl.changes(spark, d, cl.INSTANCES)
    once = merge_changes(None, changes, "uuid", INSTANCE_IMAGE)
    twice = merge_changes(once, changes, "uuid", INSTANCE_IMAGE)
    assert _rows(once) == _rows(twice)
    first = merge_changes(None, changes.where(F.col("audit_id") <= 3), "uuid", INSTANCE_IMAGE)
    stepwise = merge_changes(first, changes.where(F.col("audit_id") > 3), "uuid", INSTANCE_IMAGE)
    assert _rows(stepwise) == _rows(once)
    live = {r["uuid"]: r["vm_state"] for r in current_rows(once).collect()}
    assert live == {"a": "active", "c": "soft"}


def test_streaming_application_matches_batch_merge(spark, change_log_dir, tmp_path):
    import pyarrow.parquet as pq

    d, _ = _changes(change_log_dir)
    table = pq.read_table(f"{d}/audit_nova_instances.parquet")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    pq.write_table(table.slice(0, 4), incoming / "part-1.parquet")
    pq.write_table(table.slice(4), incoming / "part-2.parquet")
    q = apply_change_stream(
        spark, str(incoming), cl.INSTANCES, "uuid", INSTANCE_IMAGE, str(tmp_path / "state"),
        str(tmp_path / "ckpt"), max_files_per_trigger=1,
    )
    q.awaitTermination(120)
    streamed = read_current_state(spark, str(tmp_path / "state"))
    batch = current_rows(merge_changes(None, cl.changes(spark, d, cl.INSTANCES), "uuid", INSTANCE_IMAGE))
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_stored_table_takes_batches_and_repeats(spark, change_log_dir, tmp_path):
    folder, _ = _changes(change_log_dir)
    changes, table = cl.changes(spark, folder, cl.INSTANCES), str(tmp_path / "table")
    want = merge_changes(None, changes, "uuid", INSTANCE_IMAGE)
    merge_into_table(table, changes.where("audit_id <= 3"), "uuid", INSTANCE_IMAGE, buckets=8)
    merged = merge_into_table(table, changes.where("audit_id > 3"), "uuid", INSTANCE_IMAGE)
    assert _rows(merged) == _rows(want)
    assert _rows(merge_into_table(table, changes, "uuid", INSTANCE_IMAGE)) == _rows(want)


def test_merge_rewrites_only_the_touched_buckets(spark, change_log_dir, tmp_path):
    rows = [(i, "INSERT", T0, {"uuid": f"u{i}", "vm_state": "active"}) for i in range(100)]
    changes = cl.changes(spark, change_log_dir("audit_nova_instances", rows), cl.INSTANCES)
    merge_into_table(str(tmp_path / "table"), changes, "uuid", INSTANCE_IMAGE, buckets=8)
    merge_into_table(str(tmp_path / "table"), changes.where("uuid = 'u7'"), "uuid", INSTANCE_IMAGE)
    written = [len(list(folder.glob("_bucket=*"))) for folder in (tmp_path / "table" / "rows").iterdir()]
    assert sorted(written) == [1, 8]


def test_empty_log_gives_an_empty_table(spark, change_log_dir):
    folder = change_log_dir("audit_nova_instances", [])
    assert instances_current(spark, folder).collect() == []


def test_new_stream_goes_on_with_the_stored_table(spark, change_log_dir, tmp_path):
    for day, state in enumerate(["active", "stopped", "deleted"]):
        rows = [(day, "UPDATE", T0 + dt.timedelta(days=day), {"uuid": "a", "vm_state": state})]
        if day == 0:
            rows.append((9, "INSERT", T0, {"uuid": "b", "vm_state": "active"}))
        change_log_dir("audit_nova_instances", rows)
        incoming = tmp_path / f"incoming-{day}"
        incoming.mkdir()
        (tmp_path / "audit_nova_instances.parquet").rename(incoming / "part.parquet")
        query = apply_change_stream(
            spark, str(incoming), cl.INSTANCES, "uuid", INSTANCE_IMAGE, str(tmp_path / "state"), str(tmp_path / f"ckpt-{day}")
        )
        query.awaitTermination(120)
    live = {r["uuid"]: r["vm_state"] for r in read_current_state(spark, str(tmp_path / "state")).collect()}
    assert live == {"a": "deleted", "b": "active"}


def test_daily_states_brute_force(spark, change_log_dir):
    rows = [
        (1, "INSERT", dt.datetime(2024, 1, 1, 5), {"id": 1, "host": "x"}),
        (2, "UPDATE", dt.datetime(2024, 1, 1, 23, 59), {"id": 1, "host": "y"}),
        (3, "UPDATE", dt.datetime(2024, 1, 3, 0, 0), {"id": 1, "host": "z"}),
        (4, "DELETE", dt.datetime(2024, 1, 5, 12), {"id": 1, "host": "z"}),
        (5, "INSERT", dt.datetime(2023, 12, 30), {"id": 2, "host": "early"}),
    ]
    d = change_log_dir("audit_nova_compute_nodes", rows)
    changes = cl.changes(spark, d, cl.COMPUTE_NODES)
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 6)
    got = sorted((r["snapshot_time"], r["id"], r["host"]) for r in daily_states(changes, "id", ["host"], first, last).collect())
    expected = []
    day = first
    while day <= last:
        cut = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        for key in (1, 2):
            mine = [r for r in rows if r[3]["id"] == key and r[2] < cut]
            if mine:
                newest = max(mine, key=lambda r: (r[2], r[0]))
                if newest[1] != "DELETE":
                    expected.append((cut + dt.timedelta(hours=1), key, newest[3]["host"]))
        day += dt.timedelta(days=1)
    assert got == sorted(expected)


def test_snapshots_cover_every_captured_day(spark, change_log_dir):
    folder = change_log_dir(
        "audit_nova_compute_nodes",
        [(1, "INSERT", dt.datetime(2024, 12, 30), {"id": 1}), (2, "INSERT", dt.datetime(2025, 3, 2, 5), {"id": 2})],
    )
    days = capture_days(spark, folder, (cl.COMPUTE_NODES,))
    assert days == {"first_day": dt.date(2024, 12, 30), "last_day": dt.date(2025, 3, 2)}
