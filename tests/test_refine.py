"""The window-based refinement against a plain sequential statement of the rules (random made-up events)."""

import datetime as dt
import random

from cloudtrace.operators.events import EVENT_SCHEMA_DDL
from cloudtrace.operators.refine import (
    alternate_lifecycle,
    alternate_status,
    drop_noop_updates,
    refine_events,
    trim_before_create,
)

EVENTS = ["CREATE", "DELETE", "DISABLE", "ENABLE", "UPDATE"]


def sequential_refine(rows):
    """The refinement rules applied one event at a time per host (the specification)."""
    kept = []
    by_host = {}
    for r in rows:
        by_host.setdefault(r[1], []).append(r)
    for host, events in by_host.items():
        events.sort(key=lambda r: (r[0], r[2]))
        prev_event = prev_props = None
        created = enabled = False
        for t, h, e, p in events:
            if prev_event is None:
                if e != "CREATE":
                    continue
            else:
                if e == prev_event and p == prev_props:
                    continue
                if e == "UPDATE" and p == prev_props:
                    continue
                if (e == "CREATE" and created) or (e == "DELETE" and not created):
                    continue
                if (e == "ENABLE" and enabled) or (e == "DISABLE" and not enabled):
                    continue
            prev_event, prev_props = e, p
            created = True if e == "CREATE" else (False if e == "DELETE" else created)
            enabled = True if e == "ENABLE" else (False if e == "DISABLE" else enabled)
            kept.append((t, h, e, p))
    return kept


def _key(rows):
    return sorted((r[0], r[1], r[2], tuple(sorted((r[3] or {}).items(), key=lambda kv: kv[0]))) for r in rows)


def _random_events(seed, hosts=40, per_host=60):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    props_choices = [{"a": "1"}, {"a": "2"}, {"a": None}, {}, {"a": "1", "b": "x"}]
    rows = set()
    for h in range(hosts):
        host = f"h{h:02d}"
        for _ in range(per_host):
            # Coarse times spread over several days force ties and slice boundaries.
            t = base + dt.timedelta(hours=rnd.randint(0, 24 * 6))
            rows.add((t, host, rnd.choice(EVENTS), rnd.randrange(len(props_choices))))
    out = []
    for t, host, e, pi in sorted(rows):
        p = {} if e == "DELETE" and rnd.random() < 0.7 else props_choices[pi]
        out.append((t, host, e, dict(p)))
    # one key per (time, host, event)
    dedup = {}
    for r in out:
        dedup[(r[0], r[1], r[2])] = r
    return list(dedup.values())


def test_refine_equals_sequential_rules(spark):
    rows = _random_events(7)
    df = spark.createDataFrame(rows, EVENT_SCHEMA_DDL)
    got = [tuple(r) for r in refine_events(df, slice_seconds=86_400).collect()]
    assert _key(got) == _key(sequential_refine(rows))


def test_refine_independent_of_slice_width(spark):
    rows = _random_events(11, hosts=10, per_host=80)
    df = spark.createDataFrame(rows, EVENT_SCHEMA_DDL)
    a = _key([tuple(r) for r in refine_events(df, slice_seconds=86_400).collect()])
    b = _key([tuple(r) for r in refine_events(df, slice_seconds=365 * 86_400).collect()])
    c = _key([tuple(r) for r in refine_events(df, slice_seconds=3_600).collect()])
    assert a == b == c


def test_steps_compose_to_the_full_refinement(spark):
    rows = _random_events(3, hosts=15, per_host=50)
    df = spark.createDataFrame(rows, EVENT_SCHEMA_DDL)
    trimmed = trim_before_create(df)
    both = alternate_status(alternate_lifecycle(trimmed))
    stepwise = _key([tuple(r) for r in drop_noop_updates(both).select("event_time", "host", "event", "properties").collect()])
    assert stepwise == _key(sequential_refine(rows))


def test_golden_single_host(spark):
    def t(s):
        return dt.datetime(2024, 1, 1, 0, 0, s)

    A, B, C = {"p": "A"}, {"p": "B"}, {"p": "C"}
    rows = [
        (t(1), "h", "ENABLE", A), (t(2), "h", "CREATE", A), (t(2), "h", "UPDATE", A), (t(3), "h", "DISABLE", A),
        (t(4), "h", "ENABLE", A), (t(5), "h", "ENABLE", B), (t(6), "h", "UPDATE", B), (t(7), "h", "UPDATE", B),
        (t(8), "h", "CREATE", C), (t(9), "h", "DELETE", {}), (t(10), "h", "DELETE", {}), (t(11), "h", "UPDATE", B),
        (t(12), "h", "CREATE", B), (t(13), "h", "ENABLE", B), (t(14), "h", "DISABLE", B),
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA_DDL)
    got = sorted((r["event_time"].second, r["event"]) for r in refine_events(df).collect())
    assert got == [(2, "CREATE"), (4, "ENABLE"), (6, "UPDATE"), (9, "DELETE"), (11, "UPDATE"), (12, "CREATE"), (14, "DISABLE")]
