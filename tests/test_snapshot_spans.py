"""Machine events from validity spans equal those from a copy of every row per day."""

import datetime as dt
import random

from cloudtrace.operators.state import constant_spans, merged_spans
from cloudtrace.plans import snapshots


def _history(rng, ids, image, days, first_id):
    """Made-up changes: every id is inserted, changed, perhaps deleted and inserted again."""
    rows = []
    for key in ids:
        day, alive = rng.randrange(days // 2), False
        while day < days:
            kind = ("UPDATE" if rng.random() < 0.8 else "DELETE") if alive else "INSERT"
            alive = kind != "DELETE"
            time = dt.datetime(2023, 1, 20) + dt.timedelta(days=day, hours=rng.randrange(24))
            rows.append((first_id + len(rows), kind, time, {"id": key, **image(time)}))
            day += rng.choice([0, 1, 1, 5, 20, 40])
    return rows


def test_baremetal_events_equal_those_of_daily_copies(spark, change_log_dir):
    rng = random.Random(11)
    names = {"1": "node_type", "2": "placement.rack", "3": "node_type", "4": "not kept"}
    some_day = lambda: f"2022-12-0{rng.randint(1, 6)} 00:00:00"
    tables = {
        "audit_ironic_nodes": (range(7), lambda t: {
            "uuid": rng.choice(["n0", "n1", "n2", "n3", None]), "maintenance": rng.choice([0, 1, None]), "updated_at": rng.choice([some_day(), None])}),
        "audit_blazar_computehosts": ("abcd", lambda t: {"hypervisor_hostname": rng.choice(["n0", "n1", "n2"]), "created_at": some_day()}),
        "audit_blazar_extra_capabilities": ([f"c{i}" for i in range(14)], lambda t: {
            "computehost_id": rng.choice("abcd"), "property_id": rng.choice("12345"), "capability_value": rng.choice("xyz"),
            "created_at": some_day(), "updated_at": rng.choice([some_day(), None])}),
        "audit_nova_compute_nodes": ([1], lambda t: {"host": "h"}),
        "audit_nova_services": ([1], lambda t: {"host": "h"}),
    }
    for table, (ids, image) in tables.items():
        change_log_dir(table, _history(rng, ids, image, 100, 1))
    start = dt.datetime(2023, 1, 20)
    change_log_dir("audit_blazar_resource_properties", [
        (i, "INSERT", start, {"id": key, "property_name": name}) for i, (key, name) in enumerate(names.items())
    ] + [(9, "UPDATE", start + dt.timedelta(days=40), {"id": "3", "property_name": "storage_devices.0.size"})])
    folder = change_log_dir.dir
    daily = snapshots.earliest_snapshot_wins_of(snapshots.baremetal_snapshot_events(spark, folder))
    spans = snapshots.baremetal_event_spans(spark, folder).withColumnRenamed("valid_from", "snapshot_time")
    found, wanted = (sorted(map(str, rows.collect())) for rows in (snapshots.earliest_snapshot_wins_of(spans), daily))
    assert found == wanted and len(found) > 20


def test_stretches_of_days(spark):
    day = lambda n: dt.date(2024, 1, n)
    spans = [("a", 1, 5), ("a", 2, 3), ("a", 6, 6), ("a", 9, 9), ("b", 4, 4)]
    rows = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in spans], "key string, valid_from date, valid_to date")
    merged = {(r.key, r.valid_from.day, r.valid_to.day) for r in merged_spans(rows, "key").collect()}
    assert merged == {("a", 1, 6), ("a", 9, 9), ("b", 4, 4)}
    cut = {(r.key, r.valid_from.day, r.valid_to.day) for r in constant_spans(rows, "key").collect()}
    assert cut == {("a", 1, 1), ("a", 2, 3), ("a", 4, 5), ("a", 6, 6), ("a", 7, 8), ("a", 9, 9), ("b", 4, 4)}
