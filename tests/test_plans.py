"""Plan checks: the jobs compile to equi-joins and JVM expressions; Python runs only inside the
hull job's pandas steps."""

import datetime as dt

import pytest

from chargebase.operators.snapshots import cleaned_versions
from chargebase.plans import jobs
from chargebase.schemas import GAZETTEER_DDL, POI_LANDINGS_DDL
from chargebase.sources.landings import flatten_raw

JOBS = [
    "clean_stations", "explode_connections", "reverse_geocode_fill", "status_counts", "operator_market_share",
    "pricing_model_analysis", "city_price_competition", "validation_report", "station_connection_summary",
    "power_band_summary", "landing_completeness", "landing_lateness", "payment_method_by_operator",
    "cross_filtered_growth", "ac_price_histogram", "nearest_stations", "value_counts", "city_coverage_hull",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_pairwise_joins_and_no_row_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name != "city_coverage_hull":
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_fold_uses_partial_aggregation(spark, small_dir):
    plan = _plan(jobs.latest_station_versions(spark, small_dir))
    assert "partial_max_by" in plan


def test_versions_are_cleaned_without_writing_them(spark):
    """The landings and the place are made up for the test."""
    def landing(fetch_id, month, lat):
        return {"ID": 1, "UUID": "u", "fetch_id": fetch_id, "landed_at": dt.datetime(2025, month, 3), "AddressInfo": {"Latitude": lat, "Longitude": 19.0}}

    landings = spark.createDataFrame([landing(1, 1, 47.0), landing(2, 2, 10.0), landing(3, 4, 47.01)], POI_LANDINGS_DDL)
    place = {"place_id": 1, "latitude": 47.0, "longitude": 19.0, "address": {"county": "Pest vármegye"}}
    found = cleaned_versions(flatten_raw(landings, keep_connections=False), spark.createDataFrame([place], GAZETTEER_DDL))
    assert "FileScan" not in _plan(found)
    assert sorted((r.station_id, r.county, r.since.month, r.until and r.until.month) for r in found.collect()) == [(1, "Pest", 1, 1), (1, "Pest", 4, None)]
