"""SQL dump extraction and the snapshot catalog, on small dump files written by the test (all made up)."""

import bz2
import datetime as dt
import gzip
import json
import os

from cloudtrace.cli import run
from cloudtrace.plans.snapshots import refine_backup_events, refine_stored_vm_backup_events
from cloudtrace.sources.dumps import dump_table_scan, readable_catalog, rows_of_lines, snapshot_catalog, structural_lines

DUMP_A = """-- dump written by the test
USE `nova`;
DROP TABLE IF EXISTS `compute_nodes`;
CREATE TABLE `compute_nodes` (
  `id` int(11) NOT NULL,
  `hypervisor_hostname` varchar(255) DEFAULT NULL,
  `vcpus` int(11) DEFAULT NULL,
  PRIMARY KEY (`id`)
) ENGINE=InnoDB;
LOCK TABLES `compute_nodes` WRITE;
INSERT INTO `compute_nodes` VALUES (1,'c01-01.x',48),(2,'it\\'s, (odd)',NULL),(3,'back\\\\slash\\nline',8);
UNLOCK TABLES;
USE `nova_cell0`;
DROP TABLE IF EXISTS `compute_nodes`;
CREATE TABLE `compute_nodes` (
  `id` int(11) NOT NULL,
  `hypervisor_hostname` varchar(255) DEFAULT NULL,
  `vcpus` int(11) DEFAULT NULL
) ENGINE=InnoDB;
INSERT INTO `compute_nodes` VALUES (9,'cell0-host',4);
USE `other`;
CREATE TABLE `instances` (
  `uuid` varchar(36) NOT NULL
) ENGINE=InnoDB;
INSERT INTO `instances` VALUES ('u1');
"""

DUMP_B = """USE `nova`;
CREATE TABLE `compute_nodes` (
  `hypervisor_hostname` varchar(255) DEFAULT NULL,
  `id` int(11) NOT NULL,
  `local_gb` int(11) DEFAULT NULL
) ENGINE=InnoDB;
INSERT INTO `compute_nodes` VALUES ('c02-01.x',5,100);
"""


def _write(folder, name, text, codec):
    path = os.path.join(folder, name)
    data = text.encode("utf-8")
    if codec == "bz2":
        data = bz2.compress(data)
    elif codec == "gz":
        data = gzip.compress(data)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_dump_rows_and_catalog(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "mysql_backup_20240102-010000.sql.bz2", DUMP_A, "bz2")
    _write(folder, "mysql_backup_20240103-010000.sql.gz", DUMP_B, "gz")
    _write(folder, "mysql_backup_20240101-010000.sql", DUMP_A, "plain")
    _write(folder, "notes_mysql_backup_20240104-010000.sql", DUMP_B, "plain")
    catalog = snapshot_catalog(spark, folder, r"mysql_backup_(\d{8})-(\d{6}).sql", time_format="yyyyMMdd-HHmmss")
    names = [r["name"] for r in catalog.orderBy("snapshot_id").collect()]
    assert names == [
        "mysql_backup_20240101-010000.sql",
        "mysql_backup_20240102-010000.sql.bz2",
        "mysql_backup_20240103-010000.sql.gz",
    ]
    rows = dump_table_scan(spark, catalog, {"nova": ["compute_nodes"]}).collect()
    got = sorted((r["snapshot_id"], r["database"], tuple(sorted(r["values"].items(), key=lambda kv: kv[0]))) for r in rows)
    a = [
        ("nova", (("hypervisor_hostname", "c01-01.x"), ("id", "1"), ("vcpus", "48"))),
        ("nova", (("hypervisor_hostname", "it's, (odd)"), ("id", "2"), ("vcpus", None))),
        ("nova", (("hypervisor_hostname", "back\\slash\nline"), ("id", "3"), ("vcpus", "8"))),
    ]
    b = [("nova", (("hypervisor_hostname", "c02-01.x"), ("id", "5"), ("local_gb", "100")))]
    expected = sorted([(1, *x) for x in a] + [(2, *x) for x in a] + [(3, *x) for x in b])
    assert got == expected


def _vm_dump(hosts, complete=True, with_services=True):
    lines = ["USE `nova`;", "CREATE TABLE `compute_nodes` (", "  `id` int(11) NOT NULL,", "  `host` varchar(255),",
             "  `hypervisor_hostname` varchar(255),", "  `created_at` datetime", ") ENGINE=InnoDB;"]
    if hosts:
        lines.append("INSERT INTO `compute_nodes` VALUES " + ",".join(
            f"({i},'{h}','{h}','2016-01-01 00:00:00')" for i, h in enumerate(hosts, 1)) + ";")
    if with_services:
        lines += ["CREATE TABLE `services` (", "  `id` int(11) NOT NULL,", "  `host` varchar(255),",
                  "  `binary` varchar(255),", "  `disabled` tinyint(1),", "  `updated_at` datetime", ") ENGINE=InnoDB;"]
        if hosts:
            lines.append("INSERT INTO `services` VALUES " + ",".join(
                f"({i},'{h}','nova-compute',0,'2016-01-01 00:00:00')" for i, h in enumerate(hosts, 1)) + ";")
    if complete:
        lines.append("-- Dump completed on the test day")
    return "\n".join(lines) + "\n"


def test_unreadable_backups_are_skipped(spark, tmp_path):
    from cloudtrace.plans.snapshots import hosts_from_pairs, node_service_pairs, snapshot_deletes_of, vm_snapshots_from_dump_rows
    from cloudtrace.sources.dumps import readable_catalog

    folder = str(tmp_path)
    _write(folder, "mysql_backup_20240101-010000.sql", _vm_dump(["a", "b"]), "plain")
    _write(folder, "mysql_backup_20240102-010000.sql", _vm_dump(["a"], complete=False), "plain")  # cut short
    _write(folder, "mysql_backup_20240103-010000.sql", _vm_dump(["a"], with_services=False), "plain")  # table missing
    _write(folder, "mysql_backup_20240104-010000.sql", _vm_dump(["a"]), "plain")
    _write(folder, "mysql_backup_20240105-010000.sql", _vm_dump([]), "plain")  # present but empty: still deletes
    tables = {"nova": ["compute_nodes", "services"]}
    catalog = snapshot_catalog(spark, folder, r"mysql_backup_(\d{8})-(\d{6}).sql", time_format="yyyyMMdd-HHmmss")
    readable = readable_catalog(spark, catalog, tables)
    assert [r["name"][13:21] for r in readable.orderBy("snapshot_time").collect()] == ["20240101", "20240104", "20240105"]
    snaps = vm_snapshots_from_dump_rows(dump_table_scan(spark, readable, tables))
    deletes = snapshot_deletes_of(hosts_from_pairs(node_service_pairs(snaps)), readable.select("snapshot_time", "next_time"))
    got = sorted((r["event_time"].day, r["host"]) for r in deletes.collect())
    assert got == [(4, "b"), (5, "a")]


def test_long_strings_and_cut_archives(spark, tmp_path):
    long_text = "x, (y) " * 15000 + "\\\\ it\\'s"
    good = DUMP_B.replace("'c02-01.x',5,100", f"'{long_text}',5,100") + "-- Dump completed on 2024-01-02\n"
    paths = [_write(str(tmp_path), f"mysql_backup_2024010{i}-010000.sql.gz", good, "gz") for i in (2, 3, 4)]
    with open(paths[1], "r+b") as cut:
        cut.truncate(os.path.getsize(paths[1]) // 2)
    wanted = {"nova": ["compute_nodes"]}
    catalog = snapshot_catalog(spark, str(tmp_path), r"mysql_backup_(\d{8})-(\d{6}).sql.gz", "yyyyMMdd-HHmmss")
    readable = readable_catalog(spark, catalog, wanted)
    rows = dump_table_scan(spark, readable, wanted).collect()
    assert [len(r["values"]["hypervisor_hostname"]) for r in rows] == [7 * 15000 + 6] * 2


def _cell_dump(cells):
    """Hypervisors by cell, as (node id, host, service's host); the made-up hosts have eight CPUs times their id."""
    lines = []
    for cell, rows in cells.items():
        lines += [f"USE `{cell}`;", "CREATE TABLE `compute_nodes` (", "  `id` int(11) NOT NULL,", "  `host` varchar(255),",
                  "  `hypervisor_hostname` varchar(255),", "  `vcpus` int(11),", "  `created_at` datetime", ") ENGINE=InnoDB;"]
        lines += [f"INSERT INTO `compute_nodes` VALUES ({i},'{h}','{h}',{8 * i},'2016-01-01 00:00:00');" for i, h, _ in rows]
        lines += ["CREATE TABLE `services` (", "  `id` int(11) NOT NULL,", "  `host` varchar(255),",
                  "  `binary` varchar(255),", "  `disabled` tinyint(1),", "  `updated_at` datetime", ") ENGINE=InnoDB;"]
        lines += [f"INSERT INTO `services` VALUES ({i},'{s}','nova-compute',0,'2016-01-01 00:00:00');" for i, _, s in rows]
    return "\n".join([*lines, "-- Dump completed on the test day"]) + "\n"


def test_hypervisors_of_all_cells(spark, tmp_path):
    """A service that was left in another cell doesn't count, and neither does a cell that a backup lacks."""
    both = {"nova": [(1, "a", "a"), (2, "b", "gone")], "nova_cell0": [(1, "c", "c"), (2, "d", "b")]}
    dumps = [_cell_dump(both), _cell_dump({"nova": both["nova"]})]
    for day, text in enumerate(dumps, 1):
        _write(str(tmp_path), f"backup_2024010{day}.sql", text, "plain")
    catalog = snapshot_catalog(spark, str(tmp_path), r"backup_(\d{8}).sql", time_format="yyyyMMdd")
    wanted = {("a", "CREATE", "8"), ("a", "ENABLE", "8"), ("c", "CREATE", "8"), ("c", "ENABLE", "8"), ("c", "DELETE", None)}
    events = refine_backup_events(spark, catalog, "vm").collect()
    assert {(e.host, e.event, e.properties.get("vcpu_capability")) for e in events} == wanted

    # The same backups stored line by line, by two servers that each have a series of their own.
    rows, times = [], [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]
    for server in ("one", "two"):
        for day, (time, text) in enumerate(zip(times, dumps if server == "one" else dumps[:1] * 2)):
            text = text if server == "one" else text.replace("'a'", "'x'").replace("'c'", "'y'")
            rows += [(len(rows) + i, server, f"b{day}.sql", time, line) for i, line in enumerate(text.splitlines())]
    schema = "line_id long, server string, file_name string, modified_at timestamp_ntz, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/vm_backup_lines.parquet")
    events = refine_stored_vm_backup_events(spark, str(tmp_path)).collect()
    others = {(h, e, "8") for h in "xy" for e in ("CREATE", "ENABLE")}
    assert {(e.host, e.event, e.properties.get("vcpu_capability")) for e in events} == wanted | others


def test_text_of_dumps_is_kept_to_the_character(spark):
    """Escapes are undone in one pass, and rare characters stay as they are."""
    texts = ["\ue000 private", "a\\\\'b", "tail\\", "\\n is no break", "tab\there\r\n", 'say "hi"', "", "\\\\'"]
    escape = lambda t: t.replace("\\", "\\\\").replace("'", "\\'").replace('"', '\\"').replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t")
    values = ",".join(f"({i},'{escape(t)}')" for i, t in enumerate(texts))
    lines = ["USE `nova`;", "CREATE TABLE `t` (", "  `id` int(11),", "  `v` text", f"INSERT INTO `t` VALUES {values};"]
    frame = spark.createDataFrame([("f", 0, i, line) for i, line in enumerate(lines)], "path string, split long, pos long, line string")
    rows = rows_of_lines(structural_lines(frame), {"nova": ["t"]}).collect()
    assert [r["values"]["v"] for r in sorted(rows, key=lambda r: r["row"]["i"])] == texts


def _baremetal_dump(value, updated, maintenance, node_updated, lookup):
    name = "`capability_id` int(11)" if lookup else "`capability_name` varchar(255)"
    lines = [
        "USE `ironic`;", "CREATE TABLE `nodes` (", "  `id` int(11),", "  `uuid` varchar(36),", "  `maintenance` tinyint(1),",
        "  `updated_at` datetime", ") ENGINE=InnoDB;", f"INSERT INTO `nodes` VALUES (3,'n1',{maintenance},'{node_updated}');",
        "USE `blazar`;", "CREATE TABLE `computehosts` (", "  `id` int(11),", "  `hypervisor_hostname` varchar(255),",
        "  `created_at` datetime", ") ENGINE=InnoDB;", "INSERT INTO `computehosts` VALUES (1,'n1','2016-01-01 00:00:00');",
        "CREATE TABLE `computehost_extra_capabilities` (", "  `id` int(11),", "  `computehost_id` int(11),", f"  {name},",
        "  `capability_value` varchar(255),", "  `created_at` datetime,", "  `updated_at` datetime", ") ENGINE=InnoDB;",
        f"INSERT INTO `computehost_extra_capabilities` VALUES (1,1,{5 if lookup else repr('placement.rack')},'{value}',"
        f"'2016-01-02 00:00:00',{updated});",
    ]
    if lookup:
        lines += ["CREATE TABLE `extra_capabilities` (", "  `id` int(11),", "  `capability_name` varchar(255)",
                  ") ENGINE=InnoDB;", "INSERT INTO `extra_capabilities` VALUES (5,'placement.rack');"]
    return "\n".join([*lines, "-- Dump completed on the test day"]) + "\n"


def test_baremetal_events_from_backups_of_both_schemas(spark, tmp_path):
    older = _baremetal_dump("7", "NULL", 0, "2016-02-01 00:00:00", lookup=False)
    newer = _baremetal_dump("8", "'2016-03-01 00:00:00'", 1, "2016-03-02 00:00:00", lookup=True)
    _write(str(tmp_path), "backup_20160202.sql.gz", older, "gz")
    _write(str(tmp_path), "backup_20160303.sql.bz2", newer, "bz2")
    _write(str(tmp_path), "backup_20160304.sql", newer[:300], "plain")  # cut short
    catalog = snapshot_catalog(spark, str(tmp_path), r"backup_(\d{8}).sql", time_format="yyyyMMdd")
    events = refine_backup_events(spark, catalog, "baremetal").orderBy("event_time").collect()
    got = [(e["event_time"].strftime("%m-%d"), e["host"], e["event"], e["properties"].get("placement.rack")) for e in events]
    assert got == [
        ("01-01", "n1", "CREATE", "7"), ("02-01", "n1", "ENABLE", "7"), ("03-01", "n1", "UPDATE", "8"), ("03-02", "n1", "DISABLE", "8"),
    ]


def test_launcher_builds_a_trace_from_backups(spark, tmp_path):
    (tmp_path / "backups").mkdir()
    for day, hosts in [("20240101", ["a", "b"]), ("20240102", ["a"])]:
        _write(str(tmp_path / "backups"), f"backup_{day}.sql", _vm_dump(hosts), "plain")
    arguments = ["--backup-dir", str(tmp_path / "backups"), "--name-regex", r"backup_(\d{8}).sql", "--time-format", "yyyyMMdd"]
    out = run(["backups", *arguments, "--out", str(tmp_path / "trace"), "--instance-type", "vm", "--mask", "none"], spark)
    lines = [json.loads(row["value"]) for row in spark.read.text(out).collect()]
    found = {(line["HOST_NAME (PHYSICAL)"], line["EVENT"]) for line in lines}
    assert {("a", "CREATE"), ("b", "CREATE"), ("b", "DELETE")} <= found and ("a", "DELETE") not in found
