"""Profiles, counts and snapshot jobs on a few made-up changes, against results worked out by hand."""

import datetime as dt

from cloudtrace.plans import current, snapshots, traces, validation
from cloudtrace.sources import changelog as cl

T0 = dt.datetime(2024, 1, 1, 6)


def test_profile_counts_each_fault_once(spark, change_log_dir):
    hour = dt.timedelta(hours=1)
    folder = change_log_dir("audit_nova_instances", [
        (1, "INSERT", T0, {"uuid": "a"}), (1, "INSERT", T0, {"uuid": "a"}), (2, "UPDATE", T0 + 2 * hour, {"uuid": "a"}),
        (3, "UPDATE", T0 + hour, "{cut"), (4, "UPDATE", None, {"uuid": "a"}),
    ])
    profile, quarantine = validation.profile_change_logs(spark, folder, (cl.INSTANCES,))
    assert [tuple(row) for row in profile.collect()] == [("audit_nova_instances", 5, 4, 1, 1, 1, 1)]
    assert sorted((row["audit_id"], row["data"]) for row in quarantine.collect()) == [(3, "{cut"), (4, '{"uuid": "a"}')]


def test_instances_are_counted_per_cell_and_in_total(spark, change_log_dir):
    folder = change_log_dir("audit_nova_instances", [
        (1, "INSERT", T0, {"uuid": "a"}), (2, "INSERT", T0, {"uuid": "b"}), (3, "DELETE", T0 + dt.timedelta(days=1), {"uuid": "b"}),
    ])
    assert {tuple(row) for row in current.instance_count(spark, folder).collect()} == {("nova", 1), (None, 1)}
    live = current.instances_current(spark, folder)
    two = current.count_per_cell({"one": live, "two": live.unionByName(live)})
    assert {tuple(row) for row in two.collect()} == {("one", 1), ("two", 2), (None, 3)}


def test_first_snapshot_supplies_the_size(spark, change_log_dir):
    node = {"id": 1, "host": "h", "hypervisor_hostname": "h.x", "vcpus": 4, "created_at": "2024-01-01T05:00:00"}
    change_log_dir("audit_nova_services", [(1, "INSERT", T0, {"id": 7, "host": "h", "binary": "nova-compute", "disabled": 0})])
    folder = change_log_dir("audit_nova_compute_nodes", [
        (1, "INSERT", T0, node), (2, "UPDATE", T0 + dt.timedelta(days=1), node | {"vcpus": 8}),
    ])
    days = {"first_day": dt.date(2024, 1, 1), "last_day": dt.date(2024, 1, 2)}
    hosts = snapshots.snapshot_hosts(spark, folder, **days).collect()
    assert sorted(tuple(row) for row in hosts) == [(dt.datetime(2024, 1, day, 1), "h.x") for day in (2, 3)]
    (event,) = snapshots.earliest_snapshot_wins(spark, folder, **days).collect()
    assert (event["event"], event["host"], event["properties"]["vcpu_capability"]) == ("CREATE", "h.x", "4")


def test_traces_of_two_cells_stand_side_by_side(spark, sf0001):
    rows = traces.union_cells(spark, "", {"one": sf0001, "two": sf0001}, salt="test").groupBy("cell").count().collect()
    counts = {row["cell"]: row["count"] for row in rows}
    assert counts.keys() == {"one", "two"} and counts["one"] == counts["two"] > 0
