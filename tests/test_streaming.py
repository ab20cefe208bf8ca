import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargebase.schemas import STATIONS_COLUMNS
from chargebase.sources import landings as src
from chargebase.streaming import monthly, station_stream

LOAD_TIME = "2026-06-01 00:00:00"


def _split_landings(spark, small_dir, folder, parts=4):
    """Writes the landed rows as `parts` files, in landing-time order, plus a replay of the
    first file (repeated landings), so the stream sees several triggers."""
    landed = spark.read.parquet(os.path.join(small_dir, "poi_landings.parquet"))
    bucket = F.ntile(parts).over(Window.orderBy("landed_at", "fetch_id", "ID"))
    tagged = landed.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    tagged.where(F.col("_part") == 1).drop("_part").coalesce(1).write.parquet(f"{folder}/part{parts + 1}")
    return [f"{folder}/part{i}" for i in range(1, parts + 2)]


def _copy_into(spark, src_dir, landing):
    spark.read.parquet(src_dir).coalesce(1).write.mode("append").parquet(landing)


def _batch_expectation(spark, small_dir):
    raw = src.flatten_raw(spark.read.parquet(os.path.join(small_dir, "poi_landings.parquet")), keep_connections=False)
    gaz = src.read_gazetteer(spark, os.path.join(small_dir, "gazetteer.parquet"))
    staged = station_stream.conformed_records(raw, gaz, LOAD_TIME)
    accepted = staged.where(F.col("reason").isNull()).drop("reason")
    return station_stream.unfold_station_rows(station_stream.fold_station_rows(accepted)).select(*STATIONS_COLUMNS)


def test_station_stream_restart_and_batch_sizes(spark, small_dir, tmp_path):
    parts = _split_landings(spark, small_dir, str(tmp_path / "parts"))
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    gaz = src.read_gazetteer(spark, os.path.join(small_dir, "gazetteer.parquet"))
    for p in parts[:2]:
        _copy_into(spark, p, landing)
    station_stream.start_station_stream(spark, landing, gaz, table, ckpt, load_time=LOAD_TIME, max_files_per_trigger=1).awaitTermination()
    station_stream.compact_stations_table(spark, table)
    for p in parts[2:]:
        _copy_into(spark, p, landing)
    # restart from the same checkpoint with the remaining files
    station_stream.start_station_stream(spark, landing, gaz, table, ckpt, load_time=LOAD_TIME, max_files_per_trigger=2).awaitTermination()
    got = station_stream.read_stations_table(spark, table)
    want = _batch_expectation(spark, small_dir)
    station_stream.compact_stations_table(spark, table)
    compacted = station_stream.read_stations_table(spark, table)
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, got.collect()))
    assert got.count() == want.count() == got.select("station_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert spark.read.parquet(f"{table}/quarantine").count() > 0


def test_first_seen_stream_counts(spark, small_dir, tmp_path):
    parts = _split_landings(spark, small_dir, str(tmp_path / "parts"), parts=3)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for p in reversed(parts):  # later landings arrive first: earliest times must still win
        _copy_into(spark, p, landing)
        monthly.start_first_seen_stream(spark, landing, out, str(tmp_path / "ckpt")).awaitTermination()
    got = {r.month: r.new_stations for r in monthly.read_monthly(spark, out).collect()}
    landed = spark.read.parquet(os.path.join(small_dir, "poi_landings.parquet"))
    want = {r.month: r.n for r in landed.groupBy("ID").agg(F.min("landed_at").alias("t"))
            .groupBy(F.trunc(F.to_date("t"), "month").alias("month")).agg(F.count("*").alias("n")).collect()}
    assert got == want
    assert sum(got.values()) == landed.select("ID").distinct().count()
