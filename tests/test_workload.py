"""Load and use of machines, worked out by hand on a few made-up rows."""

import datetime as dt
import random
from collections import defaultdict

from cloudtrace.plans.snapshots import baremetal_backup_rows
from cloudtrace.plans.workload import allocation_of, failures_by_machine_state, workload_of

DAY = dt.datetime(2024, 5, 1)
HOST = "`HOST_NAME (PHYSICAL)` string"


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def test_workload_takes_the_last_successful_termination(spark):
    trace = spark.createDataFrame(
        [
            ("a", "u", "compute_run", None, 5.0, "Success", (1, 2, 3)),
            ("a", "u", "compute_run", 10.0, 20.0, "Error", (1, 2, 3)),
            ("a", "u", "compute_terminate_instance", 30.0, 31.5, "Success", (1, 2, 3)),
            ("a", "u", "compute_terminate_instance", 40.0, 41.5, "Error", (1, 2, 3)),
            ("b", "", "compute_run", None, 5.0, None, (None, None, None)),
        ],
        "INSTANCE_UUID string, USER_ID string, EVENT string, START_SEC double, FINISH_SEC double, RESULT string, "
        "PROPERTIES struct<memory_mb: long, root_gb: long, vcpus: long>",
    )
    assert sorted(map(tuple, workload_of(trace).collect())) == [
        ("a", "u", 3, 1, 2, 10.0, 31.5, 21.5, 4, 2), ("b", "", None, None, None, None, None, None, 1, 0),
    ]
    assert workload_of(trace.limit(0)).count() == 0


def test_steps_meet_the_latest_state_of_their_machine(spark):
    machines = spark.createDataFrame(
        [
            ("m", at(1), "CREATE", {"rack": "4"}), ("m", at(1), "ENABLE", {"rack": "4"}), ("m", at(2), "UPDATE", {"rack": "4"}),
            ("m", at(9), "DELETE", {}), ("", at(1), "CREATE", {"rack": "5"}),
        ],
        f"{HOST}, EVENT_TIME timestamp_ntz, EVENT string, PROPERTIES map<string, string>",
    )
    steps = spark.createDataFrame(
        [("m", at(0), "Error"), ("m", at(1), "Error"), ("m", at(3), "Success"), ("m", at(3), None), ("m", at(9), "Success"),
         ("other", at(3), "Error"), ("", at(3), "Success")],
        f"{HOST}, FINISH_TIME timestamp_ntz, RESULT string",
    )
    found = {(r.rack, r.machine_state): (r.steps, r.failed) for r in failures_by_machine_state(steps, machines).collect()}
    assert found == {(4, None): (1, 1), (4, "ENABLE"): (3, 1), (4, "DELETE"): (1, 0), (None, None): (2, 1)}


def test_allocation_splits_days_and_stops_at_deletion(spark):
    instances = spark.createDataFrame(
        [
            (1, "INSERT", at(12), "a", "m", 4, None), (2, "UPDATE", at(30), "a", "m", 8, None), (3, "UPDATE", at(32), "a", "m", 8, at(32)),
            (4, "INSERT", at(20), "b", "m", None, None), (5, "DELETE", at(22), "b", "m", None, None),
            (6, "INSERT", at(1), "c", "unknown", 2, None), (7, "INSERT", at(33), None, "m", 2, None),
        ],
        "audit_id long, audit_event_type string, audit_changed_at timestamp_ntz, uuid string, node string, vcpus long, deleted_at timestamp_ntz",
    )
    versions = spark.createDataFrame(
        [(1, "m", at(24), 16), (2, "m", at(25), 32)], "audit_id long, host string, audit_time timestamp_ntz, vcpus long"
    )
    assert sorted(map(tuple, allocation_of(instances, versions).collect())) == [
        ("m", DAY.date(), 2, 48.0, None, None), ("m", at(24).date(), 1, 40.0, 32, 40 / (24 * 32)),
    ]


def test_allocation_equals_a_plain_count(spark):
    """Random histories of made-up instances, counted hour by hour."""
    rng, changes, end = random.Random(3), [], 24 * 30 + 7
    for uuid in "abcdefghij":
        hours = sorted({rng.choice([24 * rng.randrange(30), rng.randrange(end)]) for _ in range(rng.randrange(1, 9))})
        for hour in hours:
            kind, gone = rng.choice(["UPDATE", "UPDATE", "UPDATE", "DELETE"]), rng.random() < 0.1
            node = rng.choice(["m", "n", "unknown", None])
            changes.append((len(changes), kind, at(hour), uuid, node, rng.choice([1, 4, None]), at(0) if gone else None, hour))
    changes.append((999, "DELETE", at(end), "z", "m", 1, None, end))
    wanted = defaultdict(lambda: [set(), 0])
    for uuid in "abcdefghij":
        own = [c for c in changes if c[3] == uuid]
        for change, until in zip(own, [c[7] for c in own[1:]] + [end]):
            if change[1] != "DELETE" and not change[6] and change[4] in ("m", "n"):
                for hour in range(change[7], until):
                    day = wanted[change[4], at(hour).date()]
                    day[0].add(uuid)
                    day[1] += change[5] or 0
    instances = spark.createDataFrame(
        [c[:7] for c in changes],
        "audit_id long, audit_event_type string, audit_changed_at timestamp_ntz, uuid string, node string, vcpus long, deleted_at timestamp_ntz",
    )
    versions = spark.createDataFrame(
        [(1, "m", at(0), 16), (2, "n", at(0), 0)], "audit_id long, host string, audit_time timestamp_ntz, vcpus long"
    )
    found = {(r.host, r.day): (r.instances, r.vcpu_hours) for r in allocation_of(instances, versions).collect()}
    assert found == {key: (len(uuids), hours) for key, (uuids, hours) in wanted.items()} and len(found) > 30


def backup(name_column, names=()):
    """Lines of a small SQL backup."""
    tables = {
        "blazar": {
            "computehost_extra_capabilities": (["id", "computehost_id", name_column, "capability_value", "created_at", "updated_at"],
                "('c1','h1','node_type','it\\'s (a), \\\\ b','2020-01-01 00:00:00',NULL),('c2','h1','colour','red',NULL,NULL)"),
            "computehosts": (["id", "hypervisor_hostname", "created_at"], "('h1','n1','2020-01-01 00:00:00')"),
            **({"extra_capabilities": (["id", "capability_name"], "('node_type','node_type')")} if names else {}),
        },
        "ironic": {"nodes": (["uuid", "maintenance", "updated_at"], "('n1',1,NULL)")},
        "ironic_inspector": {"nodes": (["uuid", "maintenance", "updated_at"], "('n1',0,NULL)")},
    }
    for database, own in tables.items():
        yield f"USE `{database}`;"
        for table, (columns, rows) in own.items():
            yield from [f"CREATE TABLE `{table}` (", *(f"  `{c}` text," for c in columns), ");", f"INSERT INTO `{table}` VALUES {rows};"]


def test_rows_of_stored_backups(spark, tmp_path):
    files = {
        "old.sql": [*backup("capability_name"), "-- Dump completed"], "cut.sql": [*backup("capability_name")],
        "new.sql": [*backup("capability_id", names=True), "-- Dump completed"],
    }
    lines = [(name, at(0), line) for name, text in files.items() for line in text]
    lines = [(i, *line) for i, line in enumerate(lines)]
    spark.createDataFrame(lines, "line_id long, file_name string, modified_at timestamp_ntz, line string").write.parquet(
        str(tmp_path / "backup_lines.parquet")
    )
    rows = sorted(baremetal_backup_rows(spark, str(tmp_path)).collect())
    assert [(r.file_name, r.cap_id, r.node_uuid, r.maintenance, r.property_name, r.capability_value) for r in rows] == [
        (name, "c1", "n1", True, "node_type", "it's (a), \\ b") for name in ("new.sql", "old.sql")
    ]
