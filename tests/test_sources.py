"""Relational and API traces, old-generation bare-metal snapshots, multi-site publishing (made-up rows)."""

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cloudtrace.functions.masking import masker_preset
from cloudtrace.plans import analysis, instances
from cloudtrace.plans.api_trace import trace_from_api_rows
from cloudtrace.plans.relational import relational_instance_trace
from cloudtrace.plans.snapshots import baremetal_snapshot_events_of, baremetal_snapshot_join_of
from cloudtrace.plans.traces import multi_site_traces
from cloudtrace.sources import changelog
from cloudtrace.sources.api import api_flatten

NONE = masker_preset("none")
T = dt.datetime(2016, 1, 1)


def test_relational_trace_joins_within_cells_and_drops_null_owners(spark):
    inst = spark.createDataFrame(
        [("nova", "i1", "h1", None, "vm1", "u1", "p1", 1, 512, 1),
         ("nova_cell0", "i1", "h9", None, "vm9", "u9", "p9", 2, 4096, 40),
         ("nova", "i2", "h2", None, "vm2", None, "p2", 1, 512, 1),
         ("nova", "i3", "h3", None, "vm3", "admin", "p3", 1, 512, 1)],
        "cell string, uuid string, host string, node string, hostname string, user_id string, project_id string, vcpus bigint, memory_mb bigint, root_gb bigint",
    )
    acts = spark.createDataFrame(
        [("nova", 1, "i1", T), ("nova_cell0", 1, "i1", T), ("nova", 2, "i2", T), ("nova", 3, "i3", T)],
        "cell string, id bigint, instance_uuid string, created_at timestamp_ntz",
    )
    evs = spark.createDataFrame(
        [("nova", 10, 1, "spawn", T, T + dt.timedelta(seconds=5), "Success"),
         ("nova_cell0", 10, 1, "spawn", T, T + dt.timedelta(seconds=7), "Success"),
         ("nova", 11, 2, "spawn", T, T + dt.timedelta(seconds=5), "Success"),
         ("nova", 12, 3, "spawn", T, None, "Success")],
        "cell string, id bigint, action_id bigint, event string, start_time timestamp_ntz, finish_time timestamp_ntz, result string",
    )
    got = sorted((r["cell"], r["INSTANCE_UUID"], r["HOST_NAME (PHYSICAL)"], r["EVENT_DURATION"]) for r in relational_instance_trace(inst, acts, evs, NONE).collect())
    assert got == [("nova", "i1", "h1", 5.0), ("nova_cell0", "i1", "h9", 7.0)]


def test_api_trace(spark, sf001):
    rows = api_flatten(spark, sf001)
    trace = trace_from_api_rows(rows, NONE)
    finished = rows.where(F.col("finish_time").isNotNull())
    assert trace.count() == finished.count()
    r = trace.where(F.col("PROPERTIES.vcpus").isNotNull()).first()
    assert set(r["PROPERTIES"].asDict()) == {"memory_mb", "root_gb", "vcpus"}


def test_baremetal_snapshot_join_old_generation_inline_names(spark):
    snap = dt.datetime(2020, 1, 2, 1)
    nodes = spark.createDataFrame([(snap, 1, "n1", True, T + dt.timedelta(days=3))], "snapshot_time timestamp_ntz, id bigint, uuid string, maintenance boolean, updated_at timestamp_ntz")
    hosts = spark.createDataFrame([(snap, "h1", "n1", T)], "snapshot_time timestamp_ntz, id string, hypervisor_hostname string, created_at timestamp_ntz")
    caps = spark.createDataFrame(
        [(snap, "c1", "h1", "node_type", "gpu", T + dt.timedelta(days=1), None),
         (snap, "c2", "h1", "placement.rack", "r7", T + dt.timedelta(days=1), T + dt.timedelta(days=2)),
         (snap, "c3", "h1", "not_configured", "x", T, None)],
        "snapshot_time timestamp_ntz, id string, computehost_id string, capability_name string, capability_value string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    joined = baremetal_snapshot_join_of(nodes, hosts, caps)
    assert joined.count() == 2
    events = {r["event"]: (r["event_time"], r["properties"]) for r in baremetal_snapshot_events_of(joined).collect()}
    full = {"node_type": "gpu", "placement.rack": "r7"}
    assert events == {
        "CREATE": (T, full),
        "UPDATE": (T + dt.timedelta(days=2), full),
        "DISABLE": (T + dt.timedelta(days=3), full),
    }


def test_multi_site_traces_share_one_salt(spark, sf0001, tmp_path):
    out = multi_site_traces(spark, sf0001, salt="site-salt", out_dir=str(tmp_path), run_date=dt.date(2024, 5, 6))
    rows = {(r["site"], r["trace"]): r for r in out.collect()}
    assert set(rows) == {("vm", "instance"), ("vm", "machine"), ("baremetal", "instance"), ("baremetal", "machine")}
    assert all("_cloud_trace_2024_05_06/" in r["path"] for r in rows.values())
    vm_hosts = {json.loads(r["value"])["HOST_NAME (PHYSICAL)"] for r in spark.read.text(rows[("vm", "machine")]["path"]).collect()}
    inst_hosts = {json.loads(r["value"])["HOST_NAME (PHYSICAL)"] for r in spark.read.text(rows[("vm", "instance")]["path"]).collect()}
    assert vm_hosts & inst_hosts  # the same hypervisors get the same masks in both traces


def test_trace_preview(spark, sf0001):
    trace = instances.instance_trace_audit(spark, sf0001, "vm", NONE)
    preview = analysis.trace_preview(trace, instances.instance_trace_order()).collect()
    assert len(preview) == 10
    assert preview[0]["START_TIME"] is None or preview[0]["START_TIME"] <= preview[-1]["START_TIME"]


def test_cli_writes_both_traces(spark, sf0001, tmp_path):
    from cloudtrace.cli import run

    salt = tmp_path / "salt"
    salt.write_text("cli-salt\n")
    out_i = run(["instance", "--data-dir", sf0001, "--out", str(tmp_path / "i"), "--instance-type", "vm",
                 "--salt-file", str(salt), "--format", "csv", "--single-file"], spark)
    out_m = run(["machine", "--data-dir", sf0001, "--out", str(tmp_path / "m"), "--instance-type", "baremetal",
                 "--salt-file", str(salt)], spark)
    header = next(iter((tmp_path / "i").glob("part-*.csv"))).read_text().splitlines()[0]
    assert header.startswith("INSTANCE_UUID,EVENT,START_TIME,START_SEC")
    assert spark.read.text(out_m).count() > 0
    assert out_i.endswith("/i")


def test_live_listing_only(spark, sf001):
    from cloudtrace.sources.api import read_servers, union_listings

    servers = read_servers(spark, sf001)
    live = union_listings(servers, include_deleted=False)
    assert live.where(F.col("listing") != "live").count() == 0
    assert union_listings(servers).count() == servers.count()


def test_cli_sites_and_validate(spark, sf0001, tmp_path):
    from cloudtrace.cli import run

    out = run(["sites", "--site", f"kvm={sf0001}:vm", "--site", f"metal={sf0001}:baremetal", "--out", str(tmp_path / "sites")], spark)
    folders = sorted(p.name for p in (tmp_path / "sites").iterdir())
    assert len(folders) == 2 and folders[0].startswith("kvm_cloud_trace_") and folders[1].startswith("metal_cloud_trace_")
    q = run(["validate", "--data-dir", sf0001, "--quarantine", str(tmp_path / "q")], spark)
    assert q.endswith("/q")
    assert out.endswith("/sites")


def test_exported_file_names(spark, change_log_dir):
    """Datasets may be named after their database, and the capabilities after their whole table."""
    rows = [(1, "INSERT", T, {"id": "c1", "capability_value": "v", "uuid": "u", "vcpus": 48})]
    for name in ("openstack_audit.audit_nova_instances", "openstack_audit.audit_blazar_computehost_extra_capabilities"):
        folder = change_log_dir(name, rows)
    assert [r.capability_value for r in changelog.scan_changes(spark, folder, changelog.CAPABILITIES).collect()] == ["v"]
    assert [r.uuid for r in changelog.scan_changes(spark, folder, changelog.INSTANCES).collect()] == ["u"]
    with pytest.raises(AnalysisException, match="audit_nova_services.parquet"):
        changelog.read_change_log(spark, folder, "audit_nova_services")
