"""What the traces say about the cloud: instance lifetimes, demand, users, failing steps, and use of hypervisors."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudtrace.functions.timeparse import seconds_between
from cloudtrace.operators.dedup import last_by
from cloudtrace.operators.history import asof_join, last_before, materialize, time_slice
from cloudtrace.operators.refine import LIFECYCLE, STATUS
from cloudtrace.operators.state import merged_spans
from cloudtrace.plans import machines_vm, traces
from cloudtrace.plans.publish import HOST_COLUMN
from cloudtrace.settings import DEFAULT_SETTINGS, TraceSettings
from cloudtrace.sources import changelog as cl

TERMINATE, SUCCESS, ERROR = "compute_terminate_instance", "Success", "Error"


def workload_of(trace: DataFrame) -> DataFrame:
    """Arrival, end, lifetime and size of every instance of a virtual-machine instance trace.

    An instance ends with its last successful termination; without one it still runs, and end and lifetime are NULL.
    """
    return _lifetimes_of(trace).drop("last_sec")


def _lifetimes_of(trace: DataFrame) -> DataFrame:
    """The workload, with the latest finish of any of an instance's steps as last_sec."""
    ended = (F.col("EVENT") == TERMINATE) & (F.col("RESULT") == SUCCESS)
    per_instance = trace.groupBy("INSTANCE_UUID").agg(
        F.max("USER_ID").alias("USER_ID"),
        *(F.max(F.col("PROPERTIES")[size]).cast("long").alias(size) for size in ("vcpus", "memory_mb", "root_gb")),
        F.min("START_SEC").alias("arrival_sec"),
        F.max(F.when(ended, F.col("FINISH_SEC"))).alias("end_sec"),
        F.count("*").alias("steps"),
        F.count_if(F.col("RESULT") == ERROR).alias("failed_steps"),
        F.max("FINISH_SEC").alias("last_sec"),
    )
    return per_instance.select(
        "INSTANCE_UUID", "USER_ID", "vcpus", "memory_mb", "root_gb", "arrival_sec", "end_sec",
        (F.col("end_sec") - F.col("arrival_sec")).alias("lifetime_sec"), "steps", "failed_steps", "last_sec",
    )


def instance_workload(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    """The virtual-machine instance trace as a workload for scheduling simulations."""
    return workload_of(traces.instance_trace_audit_vm(spark, data_dir, salt))


# Seconds of a day, and of the slices in which running totals are summed up side by side.
DAY_SECONDS, SLICE_SECONDS = 86_400, 3_600


def demand_of(trace: DataFrame, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The most instances, vCPUs and memory in use at one moment of each day on which any instance runs.

    An instance runs from its first start to its end, or to the last finish of the trace. Its arrival and end are marks that
    raise and lower the totals; marks of one moment count together. Totals run slice by slice, each from the sum of all
    earlier slices, so no task sees the whole history.
    """
    lifetimes = materialize(_lifetimes_of(trace).select("arrival_sec", "end_sec", "last_sec", "vcpus", "memory_mb"))
    last = lifetimes.agg(F.max("last_sec").alias("trace_end"))
    runs = lifetimes.where("arrival_sec IS NOT NULL").join(F.broadcast(last)).select(
        F.col("arrival_sec").alias("start"), F.coalesce("end_sec", "trace_end").alias("end"),
        F.lit(1).cast("long").alias("instances"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("vcpus", "memory_mb")),
    ).where("start < end")
    totals = ["instances", "vcpus", "memory_mb"]
    marks = runs.select(F.inline(F.array(
        F.struct(F.col("start").alias("at"), *totals), F.struct(F.col("end").alias("at"), *((-F.col(c)).alias(c) for c in totals))
    )))

    epoch = _dt.datetime.fromisoformat(settings.epoch)
    of_day = (epoch - epoch.replace(hour=0, minute=0, second=0, microsecond=0)).total_seconds()
    day = F.floor((F.col("at") + of_day) / DAY_SECONDS)
    days = runs.agg(F.min("start").alias("at"), F.max("end").alias("end")).where("at IS NOT NULL").select(
        F.explode(F.sequence(day, F.floor((F.col("end") + of_day) / DAY_SECONDS))).alias("day")
    )
    # Every day has a mark at its beginning, when what arrived earlier still runs.
    midnights = days.select((F.col("day") * DAY_SECONDS - of_day).alias("at"), *(F.lit(0).cast("long").alias(c) for c in totals))
    moments = marks.unionByName(midnights).groupBy("at").agg(*(F.sum(c).alias(c) for c in totals))
    moments = materialize(moments.withColumn("slice", F.floor(F.col("at") / SLICE_SECONDS)))

    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row for each hour of the trace
    carried = moments.groupBy("slice").agg(*(F.sum(c).alias(c) for c in totals)).select(
        "slice", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in totals)
    )
    within = Window.partitionBy("slice").orderBy("at")
    running = moments.join(carried, "slice").select(
        day.alias("day"), *((F.sum(c).over(within) + F.col(f"earlier_{c}")).alias(c) for c in totals)
    )
    peaks = running.groupBy("day").agg(*(F.max(c).alias(f"peak_{c}") for c in totals)).where("peak_instances > 0")
    return peaks.withColumn("day", F.date_add(F.lit(epoch.date()), F.col("day").cast("int")))


def demand_peaks_daily(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    """How large the cloud had to be on each day, from the virtual-machine instance trace."""
    return demand_of(traces.instance_trace_audit_vm(spark, data_dir, salt))


def groups_of_users(workload: DataFrame) -> DataFrame:
    """How many users share the set of instance sizes they used with how many others; groups of one can be recognised.

    A set of sizes is compared by its number of sizes and two hashes over them, so that no user's sizes are collected.
    """
    sizes = ("vcpus", "memory_mb", "root_gb")
    used = workload.where("USER_ID <> ''").select("USER_ID", *sizes).distinct()
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), F.struct(*sizes))).alias(f"sizes_{seed}") for seed in (1, 2)]
    profiles = used.groupBy("USER_ID").agg(F.count("*").alias("n_sizes"), *hashes)
    groups = profiles.groupBy("n_sizes", "sizes_1", "sizes_2").agg(F.count("*").alias("group_size"))
    return groups.groupBy("group_size").agg(F.count("*").alias("groups"), F.sum("group_size").alias("users"))


def recognisable_users(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    """Groups of masked users of the instance trace that can't be told apart by the sizes of their instances."""
    return groups_of_users(instance_workload(spark, data_dir, salt))


def availability_of(machines: DataFrame) -> DataFrame:
    """How long the machines of each rack existed in each month, and how much of that they were available.

    A host's history is cut at its events. Each piece has the state that the events before it left, and the last one ends
    with the whole trace. A machine is disabled from a DISABLE to the next ENABLE, and available before the first DISABLE.
    """
    rack = F.col("PROPERTIES")["rack"].cast("long")
    events = machines.select(F.col(HOST_COLUMN).alias("host"), F.col("EVENT_TIME").alias("until"), F.col("EVENT").alias("event"), rack.alias("rack"))
    end = events.agg(F.max("until").alias("until"))
    events = events.where("event <> 'UPDATE'")
    # The closing row comes after all events of its moment.
    closing = events.select("host").distinct().join(F.broadcast(end)).selectExpr("host", "until", "'~' AS event", "NULL AS rack")
    pieces = last_before(
        materialize(events.unionByName(closing)), ["host"], ["until", "event"],
        {
            "since": F.col("until"),
            "life": F.when(F.col("event").isin(*LIFECYCLE), F.struct("event", "rack")),
            "status": F.when(F.col("event").isin(*STATUS), F.col("event")),
        },
        time_slice("until"),
    ).where("life.event = 'CREATE' AND since < until")
    months = F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    begin, after = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    monthly = pieces.select("host", "life.rack", "since", "until", "status", F.explode(months).alias("month")).withColumn(
        "hours", seconds_between(F.greatest("since", begin), F.least("until", after)) / 3600
    )
    off = F.when(F.col("status") == "DISABLE", F.col("hours")).otherwise(F.lit(0.0))
    per_host = monthly.where("hours > 0").groupBy("rack", "month", "host").agg(F.sum("hours").alias("hours"), F.sum(off).alias("off"))
    per_rack = per_host.groupBy("rack", "month").agg(
        F.count("*").alias("hosts"), F.sum("hours").alias("machine_hours"), F.sum("off").alias("disabled_hours")
    )
    available = 100 * (F.col("machine_hours") - F.col("disabled_hours")) / F.col("machine_hours")
    return per_rack.withColumn("available_percent", available)


def machine_availability_monthly(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    """Existence and availability of hypervisors per rack and month, from the published machine trace."""
    return availability_of(traces.machine_trace_vm_audit(spark, data_dir, salt))


def causes_of(changes: DataFrame) -> DataFrame:
    """Failed steps by event and by the exception at the end of their traceback.

    ``changes`` are those of action events; a step counts as its last change says. The cause is the last line that isn't
    blank, up to its first colon.
    """
    blanks = F.lit(" \t\r")
    text = F.rtrim(F.col("traceback"), F.lit(" \t\r\n"))
    cause = F.when(text != "", F.trim(F.substring_index(F.substring_index(text, "\n", -1), ":", 1), blanks))
    seen = changes.where("audit_event_type <> 'DELETE' AND id IS NOT NULL").withColumn("cause", cause)
    steps = last_by(seen, ["id"], ["audit_changed_at", "audit_id"], ["event", "result", "host", "finish_time", "cause"])
    return steps.where(F.col("result") == ERROR).groupBy("event", "cause").agg(
        F.count("*").alias("steps"), F.count_distinct(F.nullif("host", F.lit(""))).alias("hosts"),
        F.max("finish_time").alias("last_finish"),
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed steps of the action-event change log by cause, which the published trace leaves out."""
    fields = ("id", "event", "result", "host", "traceback", "finish_time")
    return causes_of(cl.changes(spark, data_dir, cl.ACTION_EVENTS, fields))


def failures_by_machine_state(steps: DataFrame, machines: DataFrame) -> DataFrame:
    """How often steps fail per rack and state of the machine, from the two published traces.

    A machine's state is its last event other than an UPDATE at or before the step's finish; of simultaneous events
    the last by name counts. Steps on unknown machines, or without one, have no rack and no state.
    """
    machines = materialize(machines.where(F.col(HOST_COLUMN) != "").select(
        F.col(HOST_COLUMN).alias("host"), "EVENT_TIME", "EVENT", F.col("PROPERTIES")["rack"].cast("long").alias("rack")
    ))
    states = machines.where("EVENT <> 'UPDATE'").groupBy("host", "EVENT_TIME").agg(F.max("EVENT").alias("machine_state"))
    steps = steps.groupBy(F.nullif(HOST_COLUMN, F.lit("")).alias("host"), "FINISH_TIME").agg(
        F.count("*").alias("steps"), F.count_if(F.col("RESULT") == ERROR).alias("failed")
    )
    dated = asof_join(
        materialize(steps), states.withColumn("tie", F.lit(0)), by="host", left_time="FINISH_TIME",
        right_time="EVENT_TIME", right_tiebreak="tie", right_columns=["machine_state"],
    )
    totals = [F.sum("steps").alias("steps"), F.sum("failed").alias("failed")]
    per_host = dated.groupBy("host", "machine_state").agg(*totals)
    racks = machines.groupBy("host").agg(F.max("rack").alias("rack"))
    return per_host.join(racks, "host", "left").groupBy("rack", "machine_state").agg(*totals).withColumn(
        "failed_percent", 100 * F.col("failed") / F.col("steps")
    )


def step_failures_by_machine_state(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    """Failing steps of virtual machines per rack and hypervisor state."""
    steps, machines = (job(spark, data_dir, salt) for job in (traces.instance_trace_audit_vm, traces.machine_trace_vm_audit))
    return failures_by_machine_state(steps, machines)


def _daily_use(pieces: DataFrame) -> DataFrame:
    """Instances and vCPU hours of each host and day, of pieces of time in which an instance (uuid) is on a host.

    Whole days in the middle of a piece are not listed one by one: a piece raises its host's totals on the day after it
    begins and lowers them on the day it ends. Only the days at its ends have hours of their own.
    """
    first, last = F.to_date("since"), F.to_date("until")
    midnight, next_midnight = last.cast("timestamp_ntz"), F.date_add(first, 1).cast("timestamp_ntz")
    none, whole = F.lit(0.0), 24.0 * F.col("vcpus")
    used = lambda start, end: F.col("vcpus") * seconds_between(start, end) / 3600
    mark = lambda day, hours, change: F.struct(day.alias("day"), hours.alias("hours"), change.alias("change"))
    hours = pieces.select("host", F.lit(0).alias("instances"), F.inline(
        F.when(first == last, F.array(mark(first, used(F.col("since"), F.col("until")), none))).otherwise(F.array(
            mark(first, used(F.col("since"), next_midnight), none), mark(F.date_add(first, 1), none, whole),
            mark(last, used(midnight, F.col("until")), -whole),
        ))
    ))
    days = pieces.select(
        F.struct("uuid", "host").alias("tenant"), first.alias("valid_from"), F.date_sub(last, (F.col("until") == midnight).cast("int")).alias("valid_to")
    )
    present = merged_spans(days, "tenant").select("tenant.host", F.inline(F.array(
        F.struct(F.lit(1).alias("instances"), F.col("valid_from").alias("day")),
        F.struct(F.lit(-1).alias("instances"), F.date_add("valid_to", 1).alias("day")),
    ))).select("host", "instances", "day", none.alias("hours"), none.alias("change"))
    marks = hours.unionByName(present).groupBy("host", "day").agg(*(F.sum(c).alias(c) for c in ("instances", "hours", "change")))
    order = Window.partitionBy("host").orderBy("day")  # one row for each day at most
    running = marks.select(
        "host", F.col("day").alias("start"), "hours", F.sum("instances").over(order).alias("instances"),
        F.sum("change").over(order).alias("change"), F.date_sub(F.lead("day").over(order), 1).alias("end"),
    ).where("instances > 0")
    own = F.when(F.col("day") == F.col("start"), F.col("hours")).otherwise(none)
    return running.withColumn("day", F.explode(F.sequence("start", "end"))).select(
        "host", "day", "instances", (F.col("change") + own).alias("vcpu_hours")
    )


def allocation_of(instances: DataFrame, versions: DataFrame) -> DataFrame:
    """Instances, vCPU hours and utilisation of every hypervisor and day.

    ``instances`` are changes of instances, ``versions`` those of hypervisors. An instance occupies its node from one
    change to its next, the last one until the end of the capture, unless it is deleted. Utilisation may exceed 1.
    """
    last = instances.agg(F.max("audit_changed_at").alias("until"))
    occupied = (F.col("audit_event_type") != "DELETE") & F.col("deleted_at").isNull()
    image = F.struct(F.col("node").alias("host"), F.coalesce("vcpus", F.lit(0)).alias("vcpus"), occupied.alias("occupied"))
    changes = instances.where("uuid IS NOT NULL").select("uuid", F.col("audit_changed_at").alias("until"), "audit_id", image.alias("held"))
    closing = changes.select("uuid").distinct().join(F.broadcast(last)).selectExpr("uuid", "until", f"{2**63 - 1} AS audit_id", "NULL AS held")
    pieces = last_before(
        materialize(changes.unionByName(closing)), ["uuid"], ["until", "audit_id"],
        {"since": F.col("until"), "before": F.col("held")}, time_slice("until"),
    ).where("before.occupied AND since < until").select("uuid", "before.host", "before.vcpus", "since", "until")
    pieces = materialize(pieces.join(versions.select("host").distinct(), "host", "left_semi"))
    used = _daily_use(pieces)
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    used = materialize(used.withColumn("day_end", next_midnight - F.expr("INTERVAL '0.000001' SECOND")))
    sized = asof_join(
        used, versions.withColumnRenamed("vcpus", "capacity_vcpus"), by="host", left_time="day_end", right_time="audit_time",
        right_tiebreak="audit_id", right_columns=["capacity_vcpus"],
    )
    capacity = F.nullif(24 * F.col("capacity_vcpus"), F.lit(0))
    return sized.drop("day_end").withColumn("utilisation", F.col("vcpu_hours") / capacity)


def host_allocation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each hypervisor its instances held on each day, from the change logs."""
    instances = cl.scan_changes(spark, data_dir, cl.INSTANCES, ("uuid", "node", "vcpus", "deleted_at"))
    return allocation_of(instances, machines_vm.compute_node_versions(spark, data_dir))
