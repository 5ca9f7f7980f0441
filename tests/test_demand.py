"""Demand, users, availability, failure causes and overdue steps against plain versions, on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from cloudtrace.plans.workload import availability_of, causes_of, demand_of, groups_of_users
from cloudtrace.streaming.overdue import overdue_of, overdue_steps, sightings_of

EPOCH = dt.datetime(2015, 9, 17)
DAY = 86_400
TRACE = (
    "INSTANCE_UUID string, USER_ID string, EVENT string, START_SEC double, FINISH_SEC double, RESULT string, "
    "PROPERTIES struct<memory_mb: long, root_gb: long, vcpus: long>"
)


def test_peaks_of_every_day(spark):
    rng = random.Random(2)
    trace, runs, end = [], [], 20 * DAY + 5.5
    for i in range(60):
        size = rng.choice([(512, 1, 1), (1024, 1, 2), (None, None, None)])
        start = rng.choice([None, rng.randrange(-2, 12) * DAY, rng.randrange(12 * 24) * 3600.0, rng.random() * 9 * DAY])
        stop = rng.choice([None, rng.randrange(13) * DAY, rng.randrange(13 * 24) * 3600.0])
        trace.append((str(i), "u", "compute_run", start and float(start), 1.0, None, size))
        if start is not None:
            trace[-1] = (*trace[-1][:3], float(start), *trace[-1][4:])
            runs.append((start, end if stop is None else stop, size[2] or 0, size[0] or 0))
        if stop is not None:
            trace.append((str(i), "u", "compute_terminate_instance", None, float(stop), "Success", size))
    trace.append(("late", "u", "compute_run", None, end, None, (1, 1, 1)))
    runs = [run for run in runs if run[0] < run[1]]
    wanted = {}
    for day in range(-3, 22):
        moments = {day * DAY, *(t for run in runs for t in run[:2] if day * DAY <= t < (day + 1) * DAY)}
        totals = [[(1, v, m) for a, b, v, m in runs if a <= t < b] for t in moments]
        peaks = [max(sum(row[i] for row in total) for total in totals) for i in range(3)]
        if peaks[0]:
            wanted[(EPOCH + dt.timedelta(days=day)).date()] = tuple(peaks)
    found = {row[0]: tuple(row[1:]) for row in demand_of(spark.createDataFrame(trace, TRACE)).collect()}
    assert found == wanted and len(found) > 15
    assert demand_of(spark.createDataFrame([], TRACE)).count() == 0


def test_users_with_equal_sets_of_sizes(spark):
    a, b, none = (1, 2, 3), (4, 5, 6), (None, None, None)
    used = {"u1": [a, b], "u2": [b, a, a], "u3": [a], "u4": [none], "u5": [none, none], "u6": [a, none], "": [b], "u7": [(1, None, 3)]}
    rows = [(user, *size) for user, sizes in used.items() for size in sizes]
    workload = spark.createDataFrame(rows, "USER_ID string, vcpus long, memory_mb long, root_gb long")
    sizes = Counter(Counter(frozenset(s) for user, s in used.items() if user).values())
    assert {tuple(row) for row in groups_of_users(workload).collect()} == {(n, k, n * k) for n, k in sizes.items()}


def test_availability_by_rack_and_month(spark):
    rng = random.Random(6)
    rows, last = [("end", EPOCH + dt.timedelta(days=200, hours=5), "UPDATE", {"rack": "9"})], EPOCH + dt.timedelta(days=200, hours=5)
    wanted = defaultdict(lambda: [set(), 0.0, 0.0])
    for host in "abcdef":
        rack, time, events, alive, on = rng.randrange(3), EPOCH + dt.timedelta(days=rng.randrange(50)), [], False, False
        for _ in range(rng.randrange(1, 9)):
            if rng.random() < 0.5 or not alive:
                alive = not alive
                events.append((time, "CREATE" if alive else "DELETE"))
            else:
                on = not on
                events.append((time, "ENABLE" if on else "DISABLE"))
            time += dt.timedelta(hours=rng.choice([1, 700, 900]))
        rows += [(host, t, e, {"rack": None if e == "DELETE" else str(rack)}) for t, e in events if t <= last]
        hour, alive, off, events = dt.timedelta(hours=1), False, False, sorted(e for e in events if e[0] <= last)
        time = events[0][0]
        while time < last:  # hour by hour
            for _, event in (e for e in events if e[0] == time):
                alive = event == "CREATE" if event in ("CREATE", "DELETE") else alive
                off = event == "DISABLE" if event in ("ENABLE", "DISABLE") else off
            if alive:
                month = wanted[rack, time.date().replace(day=1)]
                month[0].add(host)
                month[1] += 1
                month[2] += off
            time += hour
    machines = spark.createDataFrame(
        rows, "`HOST_NAME (PHYSICAL)` string, EVENT_TIME timestamp_ntz, EVENT string, PROPERTIES map<string, string>"
    )
    found = {(r.rack, r.month): (r.hosts, round(r.machine_hours, 6), round(r.disabled_hours, 6), round(r.available_percent, 6))
             for r in availability_of(machines).collect()}
    assert found == {k: (len(h), n, off, round(100 * (n - off) / n, 6)) for k, (h, n, off) in wanted.items()}
    assert len(found) > 5 and any(row[2] for row in found.values())


def test_causes_of_failed_steps(spark):
    at = lambda n: EPOCH + dt.timedelta(minutes=n)
    traces = {
        "Traceback:\n  File\nnova.exception.Foo: no host: x\n": "nova.exception.Foo", "One\r\n \t\r\n": "One", "  KeyError \n\n": "KeyError",
        None: None, "": None, " \n\t\n": None, ": odd": "", "a\nValueError:": "ValueError",
    }
    rows = [(i, "UPDATE", at(i), i, "run", "Error", f"h{i % 2}" if i else "", trace, at(i)) for i, trace in enumerate(traces)]
    rows += [(50, "UPDATE", at(50), 0, None, "Error", None, "Late: 1", None), (51, "INSERT", at(3), 0, "run", "Success", "h", None, None),
             (52, "DELETE", at(90), 1, "run", "Success", "h", None, None), (53, "INSERT", at(60), 2, "run", "error", "h", None, None),
             (54, "INSERT", at(60), None, "run", "Error", "h", None, None)]
    schema = ("audit_id long, audit_event_type string, audit_changed_at timestamp_ntz, id long, event string, result string, host string, "
              "traceback string, finish_time timestamp_ntz")
    found = {tuple(row) for row in causes_of(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        (None, "Late", 1, 0, None), ("run", "One", 1, 1, at(1)), ("run", None, 3, 2, at(5)), ("run", "", 1, 1, at(6)), ("run", "ValueError", 1, 1, at(7)),
    }


def test_overdue_steps_in_any_order_of_arrival(spark, change_log_dir):
    at = lambda n: EPOCH + dt.timedelta(minutes=n)
    step = lambda i, **more: {"id": i, "action_id": 10 * i, "event": f"e{i}", "host": "h", **more}
    done = {"finish_time": "2015-09-17T00:01:00"}
    rows = [
        (1, "INSERT", at(0), step(1)), (2, "UPDATE", at(4), step(1, **done)),  # in time
        (3, "INSERT", at(0), step(2)), (4, "UPDATE", at(6), step(2, **done)),  # late
        (5, "INSERT", at(1), step(3, host="first")), (6, "UPDATE", at(2), step(3)), (5, "INSERT", at(1), step(3, host="first")),  # never
        (7, "INSERT", at(0), step(4, **done)), (8, "INSERT", at(5), step(5)),  # seen finished only; not due yet
        (9, "INSERT", at(0), step(6)), (10, "DELETE", at(99), step(6, **done)), (11, "UPDATE", at(5), step(6, **done)),  # at the limit
        (12, "INSERT", at(10), {"action_id": 1}), (13, "INSERT", at(9), step(7)),
    ]
    wanted = {(2, 20, "e2", "h", at(0), at(6)), (3, 30, "e3", "first", at(1), None)}
    folder = change_log_dir("audit_nova_instance_actions_events", rows)
    assert {tuple(row) for row in overdue_steps(spark, folder).collect()} == wanted

    # The same changes in many small batches, shuffled.
    flat = [(i, kind, time, d.get("id"), d["action_id"], d.get("event"), d.get("host"), time if "finish_time" in d else None) for i, kind, time, d in rows]
    random.Random(1).shuffle(flat)
    schema = ("audit_id long, audit_event_type string, audit_changed_at timestamp_ntz, id long, action_id long, event string, host string, "
              "finish_time timestamp_ntz")
    parts = [sightings_of(spark.createDataFrame(flat[i : i + 4], schema)) for i in range(0, len(flat), 4)]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    assert {tuple(row) for row in overdue_of(together).collect()} == wanted
