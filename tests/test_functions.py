import datetime as dt
import json

from pyspark.sql import functions as F

from cloudtrace.functions import (
    extract_rack,
    iso_time,
    json_flag,
    json_int,
    machine_event_seconds,
    mask_column,
    masker_preset,
    parse_time,
    seconds_between,
)
from cloudtrace.plans.validation import checked_rows
from cloudtrace.sinks.render import json_string
from cloudtrace.sources import changelog


def test_parse_time_accepts_only_exact_iso_times(spark):
    cases = {
        "2024-01-01T10:00:00+02:00": dt.datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01 10:00:00": dt.datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01T10:00:00.5Z": dt.datetime(2024, 1, 1, 10, 0, 0, 500000),
        "2024-01-01T10:00:00.123456-05:00": dt.datetime(2024, 1, 1, 10, 0, 0, 123456),
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2023-02-29 00:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 10:00:00.1234567": None,
        " 2024-01-01 10:00:00": None,
        "2024-01-01": None,
        "0000-00-00 00:00:00": None,
        "None": None,
        "": None,
        "junk": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_time("s").alias("t")).collect()}
    assert got == cases


def test_json_int_and_flag(spark):
    df = spark.createDataFrame([("48",), ("-5",), ("48.0",), ("true",), ("1",), ("0",), ("false",), (None,), ("x1",)], "v string")
    rows = df.select("v", json_int(F.col("v")).alias("i"), json_flag(F.col("v")).alias("f")).collect()
    got = {r["v"]: (r["i"], r["f"]) for r in rows}
    assert got["48"] == (48, False)
    assert got["-5"] == (-5, False)
    assert got["48.0"] == (None, False)
    assert got["true"] == (None, True)
    assert got["1"] == (1, True)
    assert got["0"] == (0, False)
    assert got[None] == (None, False)
    assert got["x1"] == (None, False)


def test_mask_presets_match_published_check_values(spark):
    df = spark.createDataFrame([("host-a",), ("",), (None,)], "v string")
    salted = masker_preset("sha2-salted", "pepper")
    legacy = masker_preset("sha1-raw")
    rows = df.select("v", mask_column(F.col("v"), salted).alias("s"), mask_column(F.col("v"), legacy).alias("l")).collect()
    got = {r["v"]: (r["s"], r["l"]) for r in rows}
    assert got["host-a"] == ("77c3c794f9b6e680fd31289ef41afffb", "b7a07e28ccc7fb6d577f7bf02b21c31dbc545157")
    assert got[""] == ("", "")
    assert got[None] == ("", "")


def test_mask_matches_python_hashlib_on_unicode(spark):
    import hashlib

    values = ["Zürich-01", "a b ", "ÅÄÖ", "x" * 300]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    m = masker_preset("sha2-salted", "s3")
    got = {r["v"]: r["m"] for r in df.select("v", mask_column(F.col("v"), m).alias("m")).collect()}
    for v in values:
        assert got[v] == hashlib.sha256(b"s3" + v.encode("utf-8")).hexdigest()[:32]


def test_seconds_and_iso_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2015, 9, 17, 0, 0, 7, 250000), dt.datetime(2015, 9, 16, 23, 59, 59, 500000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    r = df.select(
        seconds_between(F.col("b"), F.col("a")).alias("d"),
        machine_event_seconds(F.col("a"), "2015-09-17T00:00:00").alias("ma"),
        machine_event_seconds(F.col("b"), "2015-09-17T00:00:00").alias("mb"),
        iso_time(F.col("a")).alias("ia"),
        iso_time(F.lit(dt.datetime(2020, 1, 2, 3, 4, 5)).cast("timestamp_ntz")).alias("ib"),
    ).first()
    assert r["d"] == 7.75
    assert r["ma"] == 7.25
    assert r["mb"] == -1.0
    assert r["ia"] == "2015-09-17T00:00:07.250000"
    assert r["ib"] == "2020-01-02T03:04:05"


def test_extract_rack(spark):
    df = spark.createDataFrame([("c07-12.kvm.example.test",), ("weird-host",), ("xc01-02",), (None,)], "h string")
    got = [r["r"] for r in df.select(extract_rack(F.col("h"), r"(\w\d{2})-(\d{2})", 1).alias("r")).collect()]
    assert got == ["c07", "UNKNOWN", "c01", "UNKNOWN"]


def test_nanosecond_capture_times(spark):
    from pyspark.sql.types import LongType

    from cloudtrace.functions import as_naive_time

    ns = [1_704_103_200_123_456_000, 0, -1_000_000_000, 1_445_000_000_000_000_000]
    df = spark.createDataFrame([(v,) for v in ns], "v long")
    got = [r[0] for r in df.select(as_naive_time("v", LongType())).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [epoch + dt.timedelta(microseconds=v // 1000) for v in ns]


def test_invalid_payloads_decode_to_nulls_or_fail_when_strict(spark, change_log_dir):
    import pytest

    from cloudtrace.sources import changelog as cl

    # deliberately corrupted payload text, made up for the test
    d = change_log_dir("audit_nova_services", [
        (1, "INSERT", "2024-01-01 00:00:00", {"host": "h", "binary": "nova-compute", "disabled": 1}),
        (2, "INSERT", "2024-01-01 00:00:01", '{"host": "h", "binary": '),
    ], text_time=True)
    rows = {r["audit_id"]: r for r in cl.changes(spark, d, cl.SERVICES).collect()}
    assert rows[1]["disabled"] is True and rows[2]["host"] is None and rows[2]["disabled"] is False
    with pytest.raises(Exception):
        cl.changes(spark, d, cl.SERVICES, strict=True).collect()


def test_numbers_and_flags_keep_their_json_type(spark, change_log_dir):
    values = [1, True, "1", "true", 0, None, -5, "-5", "48", "48\n", 1.5, "2024-01-01T00:00:00\n", 48.0]
    folder = change_log_dir(
        "audit_ironic_nodes",
        [(i, "INSERT", dt.datetime(2024, 1, 1), {"id": v, "maintenance": v, "updated_at": v}) for i, v in enumerate(values)],
    )
    rows = changelog.changes(spark, folder, changelog.IRONIC_NODES).orderBy("audit_id").collect()
    assert [r.maintenance for r in rows] == [True, True] + [False] * 11
    assert [r.id for r in rows] == [1, None, 1, None, 0, None, -5, None, 48, None, None, None, None]
    assert [r.updated_at for r in rows] == [None] * 13


def test_only_one_json_object_is_a_good_payload(spark):
    texts = ['{"a": 1}', ' {"a": {}}\n', '{"a": 1} x', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", "[1]", "", None, '{"a": 1, "a": 2}', '{"a": 1, "a": 2} x']
    raw = spark.createDataFrame([(i, "INSERT", dt.datetime(2024, 1, 1), t) for i, t in enumerate(texts)], "audit_id long, audit_event_type string, audit_changed_at timestamp_ntz, data string")
    rows = checked_rows(raw, "t").orderBy("audit_id").collect()
    assert [r.bad_json for r in rows] == [False, False] + [True] * 7 + [False, True]


def test_json_text_survives_line_separators(spark):
    texts = ["a\u2028b", "\u0085", "line\nbreak", '"quoted"', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_string(F.col("t")).alias("j")).collect()
    assert [json.loads(r.j) for r in rows] == texts
