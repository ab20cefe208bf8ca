import os

import pytest
from pyspark.sql import functions as F

from chargebase.plans import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


def test_csv_export_round_trip_is_exact(spark, source):
    back = jobs.export_cleaned_csv(spark, source)
    clean = jobs.clean_stations(spark, source)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in clean.schema]
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_approx_distinct_within_five_percent(spark, source):
    landed = spark.read.parquet(os.path.join(source, "poi_landings.parquet"))
    exact = landed.agg(
        F.countDistinct("ID").alias("ID"), F.countDistinct("UUID").alias("UUID"), F.countDistinct("UsageCost").alias("usage_cost"),
        F.countDistinct("AddressInfo.Town").alias("town"), F.countDistinct("AddressInfo.Postcode").alias("postcode"),
        F.countDistinct("OperatorInfo.Title").alias("operator_title"),
    ).first().asDict()
    for row in jobs.approx_distinct_profile(spark, source).collect():
        assert abs(row.approx_distinct - exact[row.dimension]) <= 0.05 * exact[row.dimension]


def test_approx_quantiles_rank_error(spark, source):
    prices = sorted(r[0] for r in jobs.clean_stations(spark, source).select("ac_price_huf_kwh").dropna().collect())
    n = len(prices)
    rows = jobs.approx_price_quantiles(spark, source).orderBy("q").collect()
    assert [r.q for r in rows] == ([0.05, 0.25, 0.5, 0.75, 0.95] if n else [])
    for r in rows:
        ranks = [i + 1 for i, p in enumerate(prices) if p == r.price]
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)
    assert [r.price for r in rows] == sorted(r.price for r in rows)


def test_laws_between_jobs(spark, source):
    clean_n = jobs.clean_stations(spark, source).count()
    resolution = jobs.county_resolution_summary(spark, source)
    assert resolution.where("method != 'unresolved'").agg(F.sum("stations")).first()[0] == clean_n
    assert jobs.tariff_text_catalog(spark, source).agg(F.sum("stations")).first()[0] == jobs.latest_station_versions(spark, source).count()
    assert jobs.county_filtered_kpis(spark, source).agg(F.sum("total_stations")).first()[0] == clean_n
    compat_ids = {r.station_id for r in jobs.clean_stations_compat(spark, source).select("station_id").collect()}
    assert compat_ids == {r.station_id for r in jobs.clean_stations(spark, source).select("station_id").collect()}
    check = jobs.verify_load(spark, source).first()
    assert check.missing_coordinates == 0 and check.duplicate_keys == 0
    latest = jobs.latest_station_versions(spark, source)
    assert latest.count() == latest.select("station_id").distinct().count()
    ingested = jobs.ingest_poi_landings(spark, source)
    assert ingested.count() == ingested.select("station_id", "fetch_id").distinct().count()
    monthly = jobs.stream_new_stations_monthly(spark, source)
    assert monthly.agg(F.sum("new_stations")).first()[0] == latest.count()
