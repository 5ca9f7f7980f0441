"""Trace analyses against exact computations, and the JSON Lines output against the trace rows."""

import json
import math
from collections import defaultdict

from pyspark.sql import functions as F

from cloudtrace.functions.masking import masker_preset
from cloudtrace.plans import analysis, instances, publish, traces
from cloudtrace.operators.flavors import PUBLISHED_FLAVORS

MASK = masker_preset("sha2-salted", "test-salt")


def _trace(spark, d):
    return instances.instance_trace_audit(spark, d, "vm", MASK)


def test_quantiles_within_rank_bound(spark, sf001):
    trace = _trace(spark, sf001)
    got = {r["EVENT"]: r for r in analysis.event_duration_quantiles_of(trace).collect()}
    groups = defaultdict(list)
    for r in trace.where(F.col("EVENT_DURATION").isNotNull()).select("EVENT", "EVENT_DURATION").collect():
        groups[r[0]].append(r[1])
    assert set(got) == set(groups)
    for event, values in groups.items():
        values.sort()
        n = len(values)
        assert got[event]["events"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[event][col]]
            assert ranks, (event, col)
            slack = 0 if n <= 100 else 0.01 * n
            assert min(abs(r - target) for r in ranks) <= slack, (event, col)


def test_distinct_users_within_two_percent(spark, sf001):
    trace = _trace(spark, sf001)
    got = {r["month"]: (r["rows"], r["users"]) for r in analysis.distinct_users_monthly_of(trace).collect()}
    exact = (
        trace.where(F.col("START_TIME").isNotNull())
        .groupBy(F.date_trunc("month", "START_TIME").cast("timestamp_ntz").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("USER_ID").alias("u"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        rows, users = got[r["m"]]
        assert rows == r["n"]
        assert abs(users - r["u"]) <= max(1, 0.02 * r["u"])


def test_flavor_popularity_brute_force(spark, sf001):
    rows = _trace(spark, sf001).orderBy(*instances.instance_trace_order()).collect()
    names = {(v, m, d): name for name, v, m, d in PUBLISHED_FLAVORS}
    first = {}
    for r in rows:
        p = r["PROPERTIES"]
        name = names.get((p["vcpus"], p["memory_mb"], p["root_gb"]))
        if name is not None and r["INSTANCE_UUID"] not in first:
            first[r["INSTANCE_UUID"]] = name
    counts = defaultdict(int)
    for name in first.values():
        counts[name] += 1
    total = sum(counts.values())
    got = [tuple(r) for r in analysis.flavor_popularity_of(_trace(spark, sf001)).collect()]
    assert [(f, c) for f, c, _ in got] == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    for f, c, pct in got:
        assert abs(pct - 100 * c / total) <= 0.005 + 1e-9


def test_instance_jsonl_lines_parse_to_trace_rows(spark, sf0001, tmp_path):
    trace = _trace(spark, sf0001)
    lines = traces.instance_trace_jsonl(spark, sf0001, salt="test-salt", out_dir=str(tmp_path / "out")).collect()
    parsed = [json.loads(r["line"]) for r in lines]
    assert len(parsed) == trace.count()
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    by_key = {(p["INSTANCE_UUID"], p["EVENT"], p["FINISH_TIME"]): p for p in parsed}
    for r in trace.limit(200).collect():
        p = by_key[(r["INSTANCE_UUID"], r["EVENT"], r["FINISH_TIME"].isoformat())]
        assert p["START_TIME"] == (r["START_TIME"].isoformat() if r["START_TIME"] else None)
        assert p["START_SEC"] == r["START_SEC"] or abs(p["START_SEC"] - r["START_SEC"]) < 1e-6
        assert set(p) == set(instances.INSTANCE_TRACE_COLUMNS)
        assert p["PROPERTIES"] == {"memory_mb": r["PROPERTIES"]["memory_mb"], "root_gb": r["PROPERTIES"]["root_gb"], "vcpus": r["PROPERTIES"]["vcpus"]}
    starts = [p["START_TIME"] for p in parsed]
    nulls = [s is None for s in starts]
    assert nulls == sorted(nulls, reverse=True)
    non_null = [s for s in starts if s is not None]
    assert non_null == sorted(non_null)


def test_machine_jsonl_lines(spark, sf0001, tmp_path):
    lines = traces.machine_trace_jsonl(spark, sf0001, salt="test-salt", out_dir=str(tmp_path / "m")).collect()
    parsed = [json.loads(r["line"]) for r in lines]
    assert parsed
    for p in parsed:
        assert set(p) == {"EVENT_TIME", "EVENT_TIME_SEC", "HOST_NAME (PHYSICAL)", "EVENT", "PROPERTIES"}
        assert "rack" in p["PROPERTIES"]
        if p["EVENT"] == "DELETE":
            assert p["PROPERTIES"] == {"rack": None}
        else:
            assert isinstance(p["PROPERTIES"]["rack"], int)
            assert set(p["PROPERTIES"]) == {"rack", "vcpu_capability", "memory_capability_mb", "disk_capability_gb"}


def test_trace_csv_round_trip(spark, sf0001, tmp_path):
    from cloudtrace.sources.trace_files import read_instance_trace_csv

    trace = _trace(spark, sf0001)
    path = publish.write_instance_trace(trace, str(tmp_path / "csv"), "vm", fmt="csv", single_file=True)
    back = read_instance_trace_csv(spark, path)
    cols = ["INSTANCE_UUID", "EVENT", "START_TIME", "FINISH_TIME", "EVENT_DURATION", "HOST_NAME (PHYSICAL)", "PROPERTIES"]
    a = sorted(tuple(r) for r in trace.select(*cols).collect())
    b = sorted(tuple(r) for r in back.select(*cols).collect())
    assert a == b


def test_machine_trace_csv_round_trip(spark, sf0001, tmp_path):
    from cloudtrace.plans import machines_vm
    from cloudtrace.sources.trace_files import read_machine_trace_csv

    trace = publish.finish_machine_events(machines_vm.refine_vm_events(spark, sf0001), MASK, "rack")
    path = publish.write_machine_trace(trace, str(tmp_path / "m"), "vm", "rack", fmt="csv", single_file=True)
    lines = next(iter((tmp_path / "m").glob("part-*.csv"))).read_text().splitlines()
    assert lines[0] == "EVENT_TIME,EVENT_TIME_SEC,HOST_NAME (PHYSICAL),EVENT,PROPERTIES"
    assert "E" not in lines[1].split(",")[1]  # seconds as plain decimals
    back = read_machine_trace_csv(spark, path)

    def rows(df):
        return sorted((r[0], round(r[1], 6), r[2], r[3], tuple(sorted((r[4] or {}).items()))) for r in df.collect())

    assert rows(back) == rows(trace)


def test_flavor_popularity_from_published_csv(spark, sf0001, tmp_path):
    got = [tuple(r) for r in traces.flavor_popularity_published(spark, sf0001, salt="s", out_dir=str(tmp_path / "p")).collect()]
    expected = [tuple(r) for r in traces.flavor_popularity(spark, sf0001, salt="s").collect()]
    assert got == expected


def test_csv_trace_jobs(spark, sf0001, tmp_path):
    lines = traces.instance_trace_csv(spark, sf0001, salt="s", out_dir=str(tmp_path / "i")).collect()
    assert len(lines) == _trace(spark, sf0001).count()
    assert not any(r["line"].startswith("INSTANCE_UUID,") for r in lines)
    mlines = traces.machine_trace_csv(spark, sf0001, salt="s", out_dir=str(tmp_path / "m")).collect()
    assert mlines and all(r["line"].count(",") >= 4 for r in mlines)


def test_flavor_expression_equals_left_join_with_dimension(spark, sf001):
    from cloudtrace.operators.flavors import flavor_table

    inst = analysis.instance_flavors(spark, sf001)
    dim = flavor_table(spark)
    joined = inst.join(
        dim,
        (inst["vcpus"] == dim["VCPUS"]) & (inst["memory_mb"] == dim["MEMORY_MB"]) & (inst["root_gb"] == dim["DISK_GB"]),
        "left",
    ).select("uuid", dim["FLAVOR"].alias("joined"), inst["FLAVOR"])
    assert joined.where(~F.col("joined").eqNullSafe(F.col("FLAVOR"))).count() == 0
    assert joined.count() == inst.count()
