
from pyspark.sql import functions as F

from chargebase.operators.dashboards import filter_members, with_attributes
from chargebase.plans import jobs


def test_filter_members_with_null_member(spark, small_dir):
    clean = with_attributes(jobs.clean_stations(spark, small_dir))
    counties = [r.county for r in clean.select("county").distinct().limit(2).collect()]
    picked = filter_members(clean, {"county": counties, "status_label": ["Operational", None]})
    want = clean.where(F.col("county").isin(*counties) & (F.col("status_label").isNull() | (F.col("status_label") == "Operational")))
    assert picked.count() == want.count() > 0
    assert filter_members(clean).count() == clean.count()


def test_run_cleaning_writes_all_outputs(spark, small_dir):
    paths = jobs.run_cleaning(spark, small_dir)
    clean_n = jobs.clean_stations(spark, small_dir).count()
    assert spark.read.parquet(paths["stations"]).count() == clean_n
    assert spark.read.parquet(paths["connections"]).count() == jobs.explode_connections(spark, small_dir).count()
    report = spark.read.parquet(paths["validation"]).first()
    assert report.geo_cleaned_count == clean_n and report.quality_score is not None
    assert spark.read.csv(paths["stations_csv"], header=True).count() == clean_n
