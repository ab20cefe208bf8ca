import random

import numpy as np

from chargebase.operators.statistics import exact_quantiles


def test_exact_quantiles_match_numpy_with_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.uniform(-5, 5)) for _ in range(3000)]
    rows += [(f"g{i}", float(rnd.randint(0, 9))) for i in range(50) for _ in range(rnd.randint(1, 6))]
    rows += [("nulls", None), ("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.25, 0.5, 0.75]
    got = {r.g: (r.n, r.q_0, r.q_1, r.q_2) for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        want = np.quantile(np.array(vals), qs, method="linear")
        assert got[g][0] == len(vals)
        assert np.allclose(got[g][1:], want, rtol=1e-12, atol=1e-12), g


def test_global_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "v double")
    row = exact_quantiles(df, [], "v", [0.5]).collect()
    assert len(row) == 1 and row[0].n == 0 and row[0].q_0 is None
