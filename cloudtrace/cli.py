"""Job launcher for ``spark-submit``.

    spark-submit --py-files cloudtrace.zip cloudtrace/cli.py instance --data-dir DIR --out OUT --instance-type vm --salt-file FILE
    spark-submit --py-files cloudtrace.zip cloudtrace/cli.py machine --data-dir DIR --out OUT --instance-type baremetal --salt-file FILE
    spark-submit --py-files cloudtrace.zip cloudtrace/cli.py backups --backup-dir DIR --name-regex 'backup_(\\d{8}).sql' --time-format yyyyMMdd --out OUT --instance-type vm --salt-file FILE
    spark-submit --py-files cloudtrace.zip cloudtrace/cli.py sites --site kvm=DIR:vm --site metal=DIR:baremetal --out OUT --salt-file FILE
    spark-submit --py-files cloudtrace.zip cloudtrace/cli.py validate --data-dir DIR --quarantine OUT

The session comes from ``spark-submit`` (cluster, executors, ``spark.checkpoint.dir``). The masking salt is
read from a file so that it never appears on a command line; without one a random salt is drawn for the run.
``--mask`` chooses another masking method. ``backups`` builds the machine trace from a series of SQL dumps; without
``--time-format`` a backup's time is its file's modification time.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from cloudtrace.functions.masking import PRESETS
from cloudtrace.plans import instances, machines_baremetal, machines_vm, publish, snapshots, traces, validation
from cloudtrace.plans.masking import session_masker
from cloudtrace.settings import TraceSettings
from cloudtrace.sources.dumps import snapshot_catalog


def _salt(path: str | None) -> str | None:
    if not path:
        return None
    with open(path, encoding="utf-8") as f:
        return f.read().strip()


def _settings(args) -> TraceSettings:
    return TraceSettings(epoch=args.epoch) if getattr(args, "epoch", None) else TraceSettings()


def run(argv: list[str], spark: SparkSession | None = None) -> str:
    """Run one job from command-line arguments; returns the output folder."""
    parser = argparse.ArgumentParser(prog="cloudtrace")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("instance", "machine", "backups"):
        p = sub.add_parser(name)
        if name == "backups":
            p.add_argument("--backup-dir", required=True)
            p.add_argument("--name-regex", required=True, help="pattern of the backups' file names")
            p.add_argument("--time-format", help="format of the time that the pattern's groups hold")
        else:
            p.add_argument("--data-dir", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--instance-type", choices=["vm", "baremetal"], required=True)
        p.add_argument("--salt-file")
        p.add_argument("--mask", choices=sorted(PRESETS), default="sha2-salted")
        p.add_argument("--format", choices=["jsonl", "csv"], default="jsonl")
        p.add_argument("--single-file", action="store_true")
        p.add_argument("--epoch")
        if name == "instance":
            p.add_argument("--start", help="inclusive lower bound on the action's creation time (ISO)")
            p.add_argument("--end", help="inclusive upper bound on the action's creation time (ISO)")
    p = sub.add_parser("sites")
    p.add_argument("--site", action="append", required=True, help="NAME=DATA_DIR:vm|baremetal")
    p.add_argument("--out", required=True)
    p.add_argument("--salt-file")
    p = sub.add_parser("validate")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--quarantine", required=True)
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName(f"cloudtrace-{args.job}").getOrCreate()
    if args.job == "instance":
        settings = _settings(args)
        trace = instances.instance_trace_audit(
            spark, args.data_dir, args.instance_type, session_masker(spark, _salt(args.salt_file), args.mask), settings,
            start=args.start, end=args.end,
        )
        return publish.write_instance_trace(trace, args.out, args.instance_type, args.format, args.single_file)
    if args.job in ("machine", "backups"):
        settings = _settings(args)
        if args.job == "backups":
            catalog = snapshot_catalog(spark, args.backup_dir, args.name_regex, args.time_format)
            refined = snapshots.refine_backup_events(spark, catalog, args.instance_type, settings)
        elif args.instance_type == "vm":
            refined = machines_vm.refine_vm_events(spark, args.data_dir, settings)
        else:
            refined = machines_baremetal.refine_baremetal_events(spark, args.data_dir, settings)
        rack_key = settings.rack_property(args.instance_type)
        masker = session_masker(spark, _salt(args.salt_file), args.mask)
        trace = publish.finish_machine_events(refined, masker, rack_key, settings)
        return publish.write_machine_trace(trace, args.out, args.instance_type, rack_key, args.format, args.single_file)
    if args.job == "sites":
        sites = {}
        for spec in args.site:
            name, rest = spec.split("=", 1)
            folder, kind = rest.rsplit(":", 1)
            sites[name] = (folder, kind)
        summary = traces.multi_site_traces(
            spark, "", sites=sites, salt=_salt(args.salt_file), out_dir=args.out, run_date=dt.date.today()
        )
        summary.show(truncate=False)
        return args.out
    profiles = validation.audit_validation(spark, args.data_dir, args.quarantine)
    profiles.show(truncate=False)
    return args.quarantine


if __name__ == "__main__":
    print(run(sys.argv[1:]))
