import gzip
import json
import os

from pyspark.sql import functions as F

from chargebase.operators import loading
from chargebase.plans import jobs
from chargebase.schemas import STATIONS_COLUMNS
from chargebase.sources import landings as src
from chargebase.sources import tables


def test_json_landings_round_trip_and_country_filter(spark, small_dir, tmp_path):
    parquet = src.read_poi_landings(spark, os.path.join(small_dir, "poi_landings.parquet"))
    parquet.write.json(str(tmp_path / "json"))
    back = src.read_poi_json(spark, str(tmp_path / "json"))
    assert back.exceptAll(parquet).count() == 0 and parquet.exceptAll(back).count() == 0
    hu = src.read_poi_json(spark, str(tmp_path / "json"), country_code="hu")
    want = parquet.where(F.upper(F.col("AddressInfo.Country.ISOCode")) == "HU").count()
    assert hu.count() == want


def test_csv_export_files_load_like_cleaned_rows(spark, small_dir, tmp_path):
    
    clean = jobs.clean_stations(spark, small_dir)
    tables.write_csv(clean.withColumnRenamed("station_id", "ID"), str(tmp_path / "export"))
    cells = tables.read_export_cells(spark, str(tmp_path / "export"))
    assert cells.count() == clean.count()
    assert cells.where("line_no < 2").count() == 0
    from_csv = loading.load_station_csv(cells, load_time="2026-01-01 00:00:00").accepted
    # the loader reads empty text cells as missing
    blanked = clean.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in clean.dtypes])
    direct = loading.conform_stations(blanked, load_time="2026-01-01 00:00:00").accepted
    cols = [c for c in STATIONS_COLUMNS]
    assert from_csv.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert direct.select(*cols).exceptAll(from_csv.select(*cols)).count() == 0


def test_append_stations(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "station_id bigint, city string")
    tables.append_stations(df, str(tmp_path / "t"))
    tables.append_stations(df.where("station_id = 2"), str(tmp_path / "t"))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3


def test_json_responses_of_one_country(spark, tmp_path):
    """The records are made up for the test."""
    records = [{"ID": i, "AddressInfo": {"Country": {"ISOCode": c}}} for i, c in enumerate(["HU", "hu", "AT", None])]
    (tmp_path / "response.json").write_text(json.dumps(records))
    ids = lambda code: sorted(r.ID if "ID" in r else r[0] for r in jobs.ingest_json_landings(spark, str(tmp_path), code).collect())
    assert ids("hu") == [0, 1] and ids(None) == [0, 1, 2, 3]


def test_compressed_json_responses(spark, tmp_path):
    """The record is made up for the test."""
    (tmp_path / "response.json.gz").write_bytes(gzip.compress(json.dumps([{"ID": 7, "UUID": "u"}]).encode()))
    assert [r.station_id for r in jobs.ingest_json_landings(spark, str(tmp_path)).collect()] == [7]


def test_records_that_landed_once_are_not_shuffled(spark):
    rows = [(i, None if i % 5 == 0 else i % 7, f"text {i}") for i in range(200)]
    raw = spark.createDataFrame(rows, "station_id long, fetch_id long, text string").repartition(4).withColumn("part", F.spark_partition_id()).localCheckpoint()
    copies = raw.where("station_id < 20")
    found = src.distinct_landings(raw.unionByName(copies)).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r.station_id for r in found) == list(range(200))
    assert all(r.now == r.part for r in found if r.station_id >= 20)
