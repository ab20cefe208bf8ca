import datetime as dt
import random

from chargebase.operators.outages import station_outages


def test_outages_of_a_station_with_very_many_reports(spark):
    """Long runs span several tasks' ranges; stations 2 and 3 have one report each."""
    rnd, start = random.Random(3), dt.datetime(2025, 1, 1)
    states = [s for _ in range(12) for s in [rnd.random() < 0.5] * rnd.randint(1, 400)]
    rows = [(1, start + dt.timedelta(minutes=i), s) for i, s in enumerate(states)] + [(2, start, False), (3, start, True)]
    expected, run = {(2, start, None, 1)}, []
    for _, at, works in rows[: len(states)] + [(1, None, True)]:
        if not works:
            run.append(at)
        elif run:
            expected.add((1, run[0], at, len(run)))
            run = []
    found = station_outages(spark.createDataFrame(rows, "station_id long, reported_at timestamp, is_operational boolean").repartition(8)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
