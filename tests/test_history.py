"""As-of join and segmented scans against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cloudtrace.operators.history import asof_join, last_before, time_slice


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1)
    hosts = ["a", "b", "c", "d"]
    left = [(i, rnd.choice(hosts + [None]), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))) for i in range(400)]
    left.append((1000, "a", None))
    right = [(100 + i, rnd.choice(hosts), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5)), rnd.random() < 0.5) for i in range(300)]
    right.append((999, "a", None, True))
    # exact ties between left and right times, and between right rows
    right.append((998, "b", left[0][2], True))
    right.append((997, "b", left[0][2], False))
    ldf = spark.createDataFrame(left, "lid long, host string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid long, host string, rt timestamp_ntz, flag boolean")
    got = {
        r["lid"]: (r["rid"], r["flag"])
        for r in asof_join(ldf, rdf, "host", "t", "rt", "rid", ["rid", "flag"]).collect()
    }

    def expected(lid, host, t):
        if host is None or t is None:
            return (None, None)
        cands = [r for r in right if r[1] == host and r[2] is not None and r[2] <= t]
        if not cands:
            return (None, None)
        best = max(cands, key=lambda r: (r[2], r[0]))
        return (best[0], best[3])

    assert len(got) == len(left)
    for lid, host, t in left:
        assert got[lid] == expected(lid, host, t), lid


def test_last_before_matches_plain_window(spark):
    rnd = random.Random(9)
    base = dt.datetime(2024, 1, 1)
    rows = [(k, base + dt.timedelta(hours=rnd.randint(0, 200)), i, rnd.choice([None, "x", "y", "z"])) for i in range(500) for k in ["k1", "k2"][: 1 + (i % 2)]]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, i long, v string")
    out = last_before(df, ["k"], ["t", "i"], {"prev": F.col("v")}, time_slice("t", 7_200))
    got = {(r["k"], r["i"]): r["prev"] for r in out.collect()}
    for k in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2]))
        last = None
        for r in seq:
            assert got[(k, r[2])] == last
            if r[3] is not None:
                last = r[3]


def test_asof_join_carries_matches_across_days_without_right_rows(spark):
    base = dt.datetime(2024, 3, 1, 12)
    left = [(i, "a", base + dt.timedelta(days=i)) for i in range(6)]
    right = [(100, "a", base - dt.timedelta(hours=1), True), (101, "a", base + dt.timedelta(days=3, hours=1), False)]
    ldf = spark.createDataFrame(left, "lid long, host string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid long, host string, rt timestamp_ntz, flag boolean")
    got = {r["lid"]: r["rid"] for r in asof_join(ldf, rdf, "host", "t", "rt", "rid", ["rid", "flag"]).collect()}
    assert got == {0: 100, 1: 100, 2: 100, 3: 100, 4: 101, 5: 101}


def test_rank_dictionary_is_byte_order_position(spark):
    from cloudtrace.operators.ranks import rank_dictionary

    rnd = random.Random(3)
    words = {"".join(rnd.choice("abcXYZ_09é") for _ in range(rnd.randint(1, 4))) for _ in range(3000)}
    rows = [(w,) for w in words] + [(None,), ("",), ("UNKNOWN",), ("abc",), ("abc",)]
    df = spark.createDataFrame(rows, "rack string").repartition(7)
    got = {r["value"]: r["rank"] for r in rank_dictionary(df, "rack").collect()}
    expected = sorted({w for (w,) in rows if w}, key=lambda s: s.encode("utf-8"))
    assert got == {w: i for i, w in enumerate(expected)}
