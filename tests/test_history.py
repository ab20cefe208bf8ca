import datetime as dt
import random

from chargebase.operators.history import station_change_log, station_history_scd2

FIELDS = ["city", "num_charging_points"]


def _versions(spark):
    """One hot station with many versions plus small stations; values repeat so that states
    form runs, and NULLs appear."""
    rnd = random.Random(5)
    rows = []
    base = dt.datetime(2025, 1, 1)
    for i in range(400):
        rows.append((1, 1000 + i, base + dt.timedelta(hours=i), rnd.choice(["A", "B", None]), rnd.choice([1, 1, 2, None])))
    for sid in range(2, 40):
        for j in range(rnd.randint(1, 4)):
            rows.append((sid, 5000 + sid * 10 + j, base + dt.timedelta(days=j), rnd.choice(["X", None]), 3))
    return rows, spark.createDataFrame(rows, "station_id bigint, fetch_id bigint, landed_at timestamp, city string, num_charging_points int")


def _brute(rows):
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    log, states = [], []
    for sid, vs in by.items():
        vs.sort(key=lambda r: (r[2], r[1]))
        for prev, cur in zip(vs, vs[1:]):
            changed = [f for f, a, b in zip(FIELDS, prev[3:], cur[3:]) if a != b]
            log.append((sid, cur[1], prev[1], tuple(sorted(changed))))
        starts = [vs[0]] + [cur for prev, cur in zip(vs, vs[1:]) if prev[3:] != cur[3:]]
        for a, b in zip(starts, starts[1:] + [None]):
            states.append((sid, a[2], b[2] if b else None, b is None, a[1], *a[3:]))
    return sorted(log), sorted(states, key=repr)


def test_change_log_and_history_with_hot_station(spark):
    rows, df = _versions(spark)
    want_log, want_states = _brute(rows)
    got_log = sorted((r.station_id, r.fetch_id, r.prev_fetch_id, tuple(r.changed_fields)) for r in station_change_log(df, FIELDS).collect())
    assert got_log == want_log
    got_states = sorted((tuple(r) for r in station_history_scd2(df, FIELDS).collect()), key=repr)
    assert got_states == want_states


def test_history_shuffles_versions_once(spark):
    """Once per key range, and once to bring a station's versions together; its states stay there."""
    plan = station_history_scd2(_versions(spark)[1], FIELDS)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(station_id" not in plan
