"""Change-log profile run before the trace jobs, with a quarantine of undecodable rows.

Per table: stored rows, distinct audit ids, replayed rows, late captures (a capture time earlier than that
of some smaller audit id), payloads that are not a JSON object, and capture times that are missing or not
a valid ISO time. Rows failing either check are written, with their audit id and table, to a quarantine
table.

Each log is read and decoded once, into a stored narrow table (table name, audit id, capture time, two flags) that
both the profile and the quarantine are made from; it carries the payload text only of the (few) failing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudtrace.functions.timeparse import as_naive_time
from cloudtrace.operators.history import materialize
from cloudtrace.session import work_dir
from cloudtrace.sources import changelog as cl

QUARANTINE_COLUMNS = ("table_name", "audit_id", "audit_event_type", "bad_json", "bad_time", "data")
PROFILE_COLUMNS = ("table_name", "rows", "distinct_ids", "replayed", "late", "bad_json", "bad_time")


def _not_one_object(name: str) -> Column:
    """Whether a text is anything but one JSON object; as an array's element, nothing may stand beside it."""
    alone = F.try_parse_json(F.concat(F.lit("["), F.col(name), F.lit("]")))
    second = F.try_variant_get(alone, "$[1]", "variant")
    odd = alone.isNull() | second.isNotNull()
    # A repeated name is no error in JSON, but variants refuse it; such texts are read again as a map.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    entries = F.from_json(F.concat(F.lit("["), F.col(name), F.lit("]")), "array<map<string,string>>", strict)
    object_with_repeats = (F.size(entries) == 1) & entries[0].isNotNull() & F.rtrim(F.col(name)).endswith("}")
    return F.json_object_keys(name).isNull() | F.when(odd, ~F.coalesce(object_with_repeats, F.lit(False))).otherwise(F.lit(False))


def checked_rows(raw: DataFrame, table: str) -> DataFrame:
    """Stored rows with their parsed capture time and the two decoding checks."""
    changed = as_naive_time("audit_changed_at", raw.schema["audit_changed_at"].dataType)
    return raw.select(
        F.lit(table).alias("table_name"),
        "audit_id",
        "audit_event_type",
        changed.alias("_t"),
        _not_one_object("data").alias("bad_json"),
        changed.isNull().alias("bad_time"),
        "data",
    )


def running_max_before(
    df: DataFrame, keys: list[str], order_col: str, value_col: str, slice_width: int
) -> DataFrame:
    """Add ``_max_before``: per key, the greatest ``value_col`` over rows with a smaller ``order_col``.

    Computed per slice of ``order_col`` (``order_col div slice_width``) with a carry of the earlier slices'
    maxima, so no single task sees a whole table; only the one-row-per-slice summary is scanned per key.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(order_col) / F.lit(slice_width)))
    part = [*keys, "_slice"]
    w_in = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.withColumn("_in", F.max(value_col).over(w_in))
    per_slice = sliced.groupBy(*part).agg(F.max(value_col).alias("_slice_max"))
    w_carry = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(*part, F.max("_slice_max").over(w_carry).alias("_carry"))
    return (
        within.join(carry, part, "left")
        .withColumn("_max_before", F.greatest("_in", "_carry"))
        .drop("_slice", "_in", "_carry")
    )


def _all_checked(spark: SparkSession, data_dir: str, tables) -> DataFrame:
    out = None
    for spec in tables or cl.ALL_CHANGE_LOGS:
        checked = checked_rows(cl.read_change_log(spark, data_dir, spec.table), spec.table)
        out = checked if out is None else out.unionByName(checked)
    return out


def profile_checked(checked: DataFrame, slice_width: int = 1 << 20) -> DataFrame:
    """One profile row per table of checked rows."""
    per_id = checked.groupBy("table_name", "audit_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("_t").alias("_t"),
        F.first("bad_json").alias("bad_json"),
        F.first("bad_time").alias("bad_time"),
    )
    flagged = running_max_before(per_id, ["table_name"], "audit_id", "_t", slice_width).withColumn(
        "_late", F.coalesce(F.col("_t") < F.col("_max_before"), F.lit(False))
    )
    return flagged.groupBy("table_name").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("replayed"),
        F.count_if("_late").alias("late"),
        F.count_if("bad_json").alias("bad_json"),
        F.count_if("bad_time").alias("bad_time"),
    ).select(*PROFILE_COLUMNS)


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rows that fail decoding, one per (table, audit id)."""
    return checked.where(F.col("bad_json") | F.col("bad_time")).select(*QUARANTINE_COLUMNS).distinct()


def profile_change_logs(spark: SparkSession, data_dir: str, tables=None) -> tuple[DataFrame, DataFrame]:
    """(profile, quarantine rows) of the change logs in a data folder."""
    failing = F.col("bad_json") | F.col("bad_time")
    checked = materialize(_all_checked(spark, data_dir, tables).withColumn("data", F.when(failing, F.col("data"))))
    return profile_checked(checked), quarantine_rows(checked)


def audit_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Profile every change log and write the rows that fail decoding to a quarantine table (Parquet).

    By default the quarantine table goes to a fresh folder under the session's shared checkpoint folder.
    """
    profiles, quarantine = profile_change_logs(spark, data_dir)
    path = quarantine_path or work_dir(spark, "quarantine")
    quarantine.write.mode("errorifexists").partitionBy("table_name").parquet(path)
    return profiles
