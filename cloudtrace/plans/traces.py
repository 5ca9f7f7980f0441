"""Published-trace jobs: build, mask, finish and write both traces of a site.

Each job takes ``(spark, data_dir)`` plus run options: the masking ``salt`` (see
:func:`cloudtrace.plans.masking.session_masker`) and, for jobs that write, an output folder (by default a
fresh folder under the session's shared checkpoint folder).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudtrace.plans import analysis, instances, machines_baremetal, machines_vm, publish, snapshots
from cloudtrace.plans.masking import session_masker
from cloudtrace.session import work_dir
from cloudtrace.settings import DEFAULT_SETTINGS, TraceSettings


def instance_trace_audit_vm(spark: SparkSession, data_dir: str, salt: str | None = None,
                            settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The virtual-machine instance trace (13 published columns)."""
    trace = instances.instance_trace_audit(spark, data_dir, "vm", session_masker(spark, salt), settings)
    return trace.select(*instances.INSTANCE_TRACE_COLUMNS)


def instance_trace_audit_baremetal(spark: SparkSession, data_dir: str, salt: str | None = None,
                                   settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The bare-metal instance trace: the host is the instance's node first."""
    trace = instances.instance_trace_audit(spark, data_dir, "baremetal", session_masker(spark, salt), settings)
    return trace.drop("event_audit_id")


def machine_trace(refined: DataFrame, spark: SparkSession, instance_type: str, salt: str | None,
                  settings: TraceSettings) -> DataFrame:
    """Refined machine events finished with the run's masker and the instance type's rack key."""
    return publish.finish_machine_events(
        refined, session_masker(spark, salt), settings.rack_property(instance_type), settings
    )


def machine_trace_vm_audit(spark: SparkSession, data_dir: str, salt: str | None = None,
                           settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The hypervisor machine trace from change logs."""
    return machine_trace(machines_vm.refine_vm_events(spark, data_dir, settings), spark, "vm", salt, settings)


def machine_trace_baremetal_audit(spark: SparkSession, data_dir: str, salt: str | None = None,
                                  settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The bare-metal machine trace from change logs."""
    refined = machines_baremetal.refine_baremetal_events(spark, data_dir, settings)
    return machine_trace(refined, spark, "baremetal", salt, settings)


def machine_trace_baremetal_snapshots(spark: SparkSession, data_dir: str,
                                      salt: str | None = None, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The bare-metal machine trace from daily snapshots of the node, host and capability tables."""
    refined = snapshots.refine_baremetal_snapshot_events(spark, data_dir, settings=settings)
    return machine_trace(refined, spark, "baremetal", salt, settings)


def machine_trace_vm_snapshots(spark: SparkSession, data_dir: str,
                               salt: str | None = None, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The hypervisor machine trace from daily snapshots of the compute-node and service tables."""
    refined = snapshots.refine_vm_snapshot_events(spark, data_dir, settings=settings)
    return machine_trace(refined, spark, "vm", salt, settings)


def machine_trace_vm_backups(spark: SparkSession, data_dir: str,
                             salt: str | None = None, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The hypervisor machine trace from stored SQL backups, over all cells of their databases."""
    refined = snapshots.refine_stored_vm_backup_events(spark, data_dir, settings)
    return machine_trace(refined, spark, "vm", salt, settings)


def rack_ranks(spark: SparkSession, data_dir: str, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The rack dictionary of the refined hypervisor events: (rack, 0-based rank in byte order)."""
    return publish.rack_ranks_of(machines_vm.refine_vm_events(spark, data_dir, settings), settings.vm_rack_property)


def instance_trace_jsonl(spark: SparkSession, data_dir: str, salt: str | None = None, out_dir: str | None = None,
                         settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the virtual-machine instance trace as one JSON Lines file; return its lines."""
    trace = instances.instance_trace_audit(spark, data_dir, "vm", session_masker(spark, salt), settings)
    path = publish.write_instance_trace(trace, out_dir or work_dir(spark, "instance-trace"), "vm", "jsonl", single_file=True)
    return publish.read_lines(spark, path)


def machine_trace_jsonl(spark: SparkSession, data_dir: str, salt: str | None = None, out_dir: str | None = None,
                        settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the hypervisor machine trace as one JSON Lines file; return its lines."""
    trace = machine_trace_vm_audit(spark, data_dir, salt, settings)
    path = publish.write_machine_trace(
        trace, out_dir or work_dir(spark, "machine-trace"), "vm", settings.vm_rack_property, "jsonl", single_file=True
    )
    return publish.read_lines(spark, path)


def flavor_popularity(spark: SparkSession, data_dir: str, salt: str | None = None,
                      settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Instances and share per named flavor in the virtual-machine instance trace."""
    return analysis.flavor_popularity(spark, data_dir, session_masker(spark, salt), settings)


def event_duration_quantiles(spark: SparkSession, data_dir: str, salt: str | None = None,
                             settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of step duration per event name."""
    return analysis.event_duration_quantiles(spark, data_dir, session_masker(spark, salt), settings)


def distinct_users_monthly(spark: SparkSession, data_dir: str, salt: str | None = None,
                           settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate distinct users with finished steps per calendar month."""
    return analysis.distinct_users_monthly(spark, data_dir, session_masker(spark, salt), settings)


def union_cells(spark: SparkSession, data_dir: str, cells: dict[str, str] | None = None, salt: str | None = None,
                settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Instance traces of several cell databases, each row tagged with its cell.

    ``cells`` maps a cell name to the folder of that cell's change logs; by default ``data_dir`` is the
    only cell, ``nova``.
    """
    cell_dirs = cells or {"nova": data_dir}
    traced = analysis.instance_trace_cells(spark, cell_dirs, "vm", session_masker(spark, salt), settings)
    return traced.select(*instances.INSTANCE_TRACE_COLUMNS, "cell")


def multi_site_traces(
    spark: SparkSession,
    data_dir: str,
    sites: dict[str, tuple[str, str]] | None = None,
    salt: str | None = None,
    out_dir: str | None = None,
    run_date: _dt.date | None = None,
    settings: TraceSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Both traces for every site with one shared salt, written under ``<out>/<site>_cloud_trace_<date>/``.

    ``sites`` maps a site name to (data folder, instance type). By default the folder holds two sites: the
    virtual-machine cloud (``vm``) and the bare-metal cloud (``baremetal``). Rack ranks are computed per site.
    Returns one row per written trace: site, run date, trace kind, path and row count (read back).
    """
    site_map = sites or {kind: (data_dir, kind) for kind in ("vm", "baremetal")}
    base = (out_dir or work_dir(spark, "sites")).rstrip("/")
    day = run_date or _dt.date.today()
    stamp = day.strftime("%Y_%m_%d")
    masker = session_masker(spark, salt)
    written = []
    for site, (site_dir, instance_type) in site_map.items():
        folder = f"{base}/{site}_cloud_trace_{stamp}"
        itrace = instances.instance_trace_audit(spark, site_dir, instance_type, masker, settings)
        ipath = publish.write_instance_trace(itrace, f"{folder}/{site}_instance_events.jsonl", instance_type)
        if instance_type == "vm":
            refined = machines_vm.refine_vm_events(spark, site_dir, settings)
        else:
            refined = machines_baremetal.refine_baremetal_events(spark, site_dir, settings)
        rack_key = settings.rack_property(instance_type)
        mtrace = publish.finish_machine_events(refined, masker, rack_key, settings)
        mpath = publish.write_machine_trace(mtrace, f"{folder}/{site}_machine_events.jsonl", instance_type, rack_key)
        written += [(site, "instance", ipath), (site, "machine", mpath)]
    out = None
    for site, kind, path in written:
        counted = publish.read_lines(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(site).alias("site"), F.lit(day).alias("run_date"), F.lit(kind).alias("trace"),
            F.lit(path).alias("path"), "rows",
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def _csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of a written CSV trace (the header row removed), in column ``line``."""
    lines = publish.read_lines(spark, path)
    first = lines.take(1)
    return lines.where(F.col("line") != F.lit(first[0]["line"])) if first else lines


def instance_trace_csv(spark: SparkSession, data_dir: str, salt: str | None = None, out_dir: str | None = None,
                       settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the virtual-machine instance trace as one CSV file; return its data lines."""
    trace = instances.instance_trace_audit(spark, data_dir, "vm", session_masker(spark, salt), settings)
    path = publish.write_instance_trace(trace, out_dir or work_dir(spark, "instance-trace-csv"), "vm", "csv", single_file=True)
    return _csv_lines(spark, path)


def machine_trace_csv(spark: SparkSession, data_dir: str, salt: str | None = None, out_dir: str | None = None,
                      settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the hypervisor machine trace as one CSV file; return its data lines."""
    trace = machine_trace_vm_audit(spark, data_dir, salt, settings)
    path = publish.write_machine_trace(
        trace, out_dir or work_dir(spark, "machine-trace-csv"), "vm", settings.vm_rack_property, "csv", single_file=True
    )
    return _csv_lines(spark, path)


def flavor_popularity_published(spark: SparkSession, data_dir: str, salt: str | None = None,
                                out_dir: str | None = None, settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Flavor popularity computed the way a trace consumer does: from the published instance-trace CSV.

    The trace is written as CSV, read back with :func:`cloudtrace.sources.trace_files.read_instance_trace_csv`
    and analysed in trace order (start time, then position in the files); the result equals
    :func:`flavor_popularity` on the DataFrame.
    """
    from cloudtrace.sources.trace_files import read_instance_trace_csv

    trace = instances.instance_trace_audit(spark, data_dir, "vm", session_masker(spark, salt), settings)
    path = publish.write_instance_trace(trace, out_dir or work_dir(spark, "published-trace"), "vm", "csv")
    return analysis.flavor_popularity_of(read_instance_trace_csv(spark, path))


def instance_trace_preview(spark: SparkSession, data_dir: str, salt: str | None = None, rows: int = 10,
                           settings: TraceSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The first rows of the virtual-machine instance trace in trace order (a preview; the limit is the point)."""
    trace = instances.instance_trace_audit(spark, data_dir, "vm", session_masker(spark, salt), settings)
    return analysis.trace_preview(trace, instances.instance_trace_order(), rows).select(*instances.INSTANCE_TRACE_COLUMNS)
