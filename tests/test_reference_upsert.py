import os

import duckdb
import pytest

from chargebase.functions.county import COUNTY_DICTIONARY
from chargebase.plans import jobs
from chargebase.schemas import STATIONS_COLUMNS
from tests.reference_sql import _close, normalise, sql_file, stations_connection

CUTOFF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_matches_reference_sql(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    target = stations_connection(source, COUNTY_DICTIONARY, f"landed_at < {CUTOFF}").sql("SELECT * FROM stations").to_arrow_table()
    batch = stations_connection(source, COUNTY_DICTIONARY, f"landed_at >= {CUTOFF}").sql("SELECT * FROM stations").to_arrow_table()
    con = duckdb.connect()
    con.register("target", target)
    con.register("batch", batch)
    cols = [c for c in STATIONS_COLUMNS if c != "created_at"]
    want = normalise(con.execute(f"SELECT {', '.join(cols)} FROM ({sql_file('operators/upsert_stations.sql')})").fetchall())
    got = normalise(jobs.upsert_stations(spark, source).select(*cols).collect())
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:2]
