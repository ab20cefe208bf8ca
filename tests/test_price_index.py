import collections
import datetime as dt
import random
import statistics

from chargebase.operators.snapshots import operator_price_index


def month(n):
    return dt.date(2025 + n // 12, n % 12 + 1, 1)


def test_index_follows_matched_stations(spark):
    """Random histories with gaps, changes of operator and a nameless operator, against a month-by-month count."""
    rnd, last = random.Random(8), 14
    rows, known = [], collections.defaultdict(dict)
    for station in range(150):
        at = rnd.randint(0, 8)
        while at <= last:
            until = at + rnd.randint(0, 5)
            version = (rnd.choice(["A", "A", "B", None]), float(rnd.randint(1, 9) * 10))
            if rnd.random() < 0.85:
                rows.append((station, *version, month(at), month(until) if until < last else None))
                for m in range(at, min(until, last) + 1):
                    known[m][station] = version
            at = until + 1
    expected, index = {}, {}
    for m in range(last + 1):
        for name in {v[0] for v in known[m].values()}:
            now = {s: p for s, (o, p) in known[m].items() if o == name}
            both = [s for s in now if m and known[m - 1].get(s, ("", 0))[0] == name]
            change = statistics.median(now[s] for s in both) / statistics.median(known[m - 1][s][1] for s in both) if both else 1
            index[name] = index[name] * change if name in index else 100
            expected[month(m), name] = (len(now), len(both), statistics.median(now.values()), round(index[name], 6))
    priced = spark.createDataFrame(rows, "station_id long, operator string, price double, since date, until date")
    span = spark.createDataFrame([(month(0), month(last))], "first date, last date")
    found = operator_price_index(priced, span).collect()
    assert len(found) == len(expected)
    assert {(r.month, r.operator): (r.stations, r.matched_stations, r.median_price, round(r.price_index, 6)) for r in found} == expected
