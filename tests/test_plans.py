"""Physical-plan checks: the trace jobs stay JVM-side and parallel."""

import contextlib
import io

import pytest

from cloudtrace.functions.masking import masker_preset
from cloudtrace.operators.history import asof_join
from cloudtrace.operators.refine import refine_events, trim_before_create
from cloudtrace.plans import analysis, current, instances, machines_baremetal, machines_vm, publish, scans, traces, workload

MASK = masker_preset("sha2-salted", "plan-salt")

JOBS = {
    "audit_scan_action_events": scans.audit_scan_action_events,
    "instance_trace": lambda s, d: instances.instance_trace_audit(s, d, "vm", MASK),
    "instances_current": current.instances_current,
    "service_asof": machines_vm.service_asof,
    "vm_audit_events": machines_vm.vm_audit_events,
    "baremetal_audit_events": machines_baremetal.baremetal_audit_events,
    "event_duration_quantiles": lambda s, d: analysis.event_duration_quantiles(s, d, MASK),
}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_cartesian_or_single_partition(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, (name, bad)


def test_change_log_filters_reach_the_scan(spark, sf0001):
    plan = _plan(instances.action_registry(spark, sf0001))
    assert "PushedFilters: [IsNotNull(audit_event_type), EqualTo(audit_event_type,INSERT)]" in plan
    assert "ReadSchema: struct<audit_id:bigint,audit_event_type:string,data:string>" in plan


def test_payload_is_parsed_once_per_row(spark, sf0001):
    plan = _plan(instances.instance_action_events(spark, sf0001))
    # three change logs, one JSON parse each
    assert plan.count("from_json(") == 3


MACHINE_JOBS = {
    "refine_vm_events": machines_vm.refine_vm_events,
    "refine_baremetal_events": machines_baremetal.refine_baremetal_events,
}


@pytest.mark.parametrize("name", sorted(MACHINE_JOBS))
def test_machine_plans_stay_jvm_side_without_products(spark, sf0001, name):
    plan = _plan(MACHINE_JOBS[name](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_change_logs_are_not_broadcast_to_join_them(spark, sf0001):
    """Their estimated size says nothing about their real one, so even small ones meet by shuffles."""
    assert "Broadcast" not in _plan(instances.instance_action_events(spark, sf0001))


def test_histories_of_hosts_are_not_broadcast(spark):
    """What is known of each host, or of each of its days, grows with the cloud, so it meets the events by shuffles."""
    events = spark.range(100).selectExpr(
        "timestamp_ntz'2024-01-01' + make_dt_interval(id) AS event_time", "concat('h', id % 7) AS host",
        "if(id < 7, 'CREATE', 'UPDATE') AS event", "map('rack', string(id)) AS properties",
    )
    assert "Broadcast" not in _plan(trim_before_create(events))
    assert "Broadcast" not in _plan(refine_events(events))


def test_asof_join_is_not_broadcast(spark):
    """Steps of all hosts meet the states of these by shuffles."""
    steps = spark.range(50).selectExpr("id", "concat('h', id % 7) AS host", "timestamp_ntz'2024-01-01' + make_dt_interval(id) AS t")
    states = steps.selectExpr("host", "t AS since", "id AS state")
    assert "Broadcast" not in _plan(asof_join(steps, states, "host", "t", "since", "state", ["state"]))


TRACE_JOBS = {
    "demand_peaks_daily": lambda s, d: workload._lifetimes_of(traces.instance_trace_audit_vm(s, d, "s")),
    "event_duration_quantiles": lambda s, d: traces.event_duration_quantiles(s, d, "s"),
    "finished_events": instances.finished_events,
    "flavor_popularity": lambda s, d: traces.flavor_popularity(s, d, "s"),
    "instance_trace_audit_baremetal": lambda s, d: traces.instance_trace_audit_baremetal(s, d, "s"),
    "instance_trace_audit_vm": lambda s, d: traces.instance_trace_audit_vm(s, d, "s"),
    "csv": lambda s, d: publish.instance_trace_csv_table(instances.instance_trace_audit(s, d, "vm", MASK), "vm"),
    "jsonl": lambda s, d: publish.instance_trace_lines(instances.instance_trace_audit(s, d, "vm", MASK), "vm"),
    "instance_trace_preview": lambda s, d: traces.instance_trace_preview(s, d, "s"),
    "instance_workload": lambda s, d: workload.instance_workload(s, d, "s"),
    "union_cells": lambda s, d: traces.union_cells(s, d, {"a": d, "b": d}, "s"),
    "recognisable_users": lambda s, d: workload.recognisable_users(s, d, "s"),
    "distinct_users_monthly": lambda s, d: traces.distinct_users_monthly(s, d, "s"),
}


@pytest.mark.parametrize("name", sorted(TRACE_JOBS))
def test_trace_jobs_do_not_broadcast_change_logs(spark, sf0001, name):
    assert "Broadcast" not in _plan(TRACE_JOBS[name](spark, sf0001))
