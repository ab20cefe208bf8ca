"""Keeps the stations table current from the landing stream.

Each micro-batch of landed records is cleaned and conformed record by record (dictionary
county, nearest gazetteer place, tariff, operator, storage types) and folded per station: the
columns a later record may overwrite come from the record with the greatest stream key
(landed_at, fetch_id, ID), all other columns from the record with the smallest. The fold rows
of a batch are written to ``<table>/changes/batch=<id>`` and its dropped records to
``<table>/quarantine/batch=<id>``; a retried batch overwrites its own folder, and the stream
checkpoint records which files each batch consumed, so a restart neither loses nor repeats
records.

The table is read by folding the change rows of all batches per station with the same min/max
rule. Min and max are order-free and idempotent, so micro-batch sizes, late files, repeated
landings and restarts do not change the result; compaction is a rewrite of that fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargebase.operators import cleaning, loading
from chargebase.schemas import POI_LANDINGS_DDL, STATIONS_COLUMNS, UPSERT_OVERWRITE_COLUMNS
from chargebase.sources import landings as src

_OVERWRITTEN = [*UPSERT_OVERWRITE_COLUMNS, "location_point"]


def conformed_records(raw: DataFrame, gazetteer: DataFrame, load_time=None) -> DataFrame:
    """Every record of a batch of flat raw records, cleaned and conformed on its own, with
    ``_meta_key`` (stream key) and ``reason``: NULL for a stations-table row, otherwise why the
    record is dropped (county unresolved, missing coordinates, or the broken constraint). Repeated
    landings of one record stay: the fold makes one of them, without a shuffle of its own."""
    keyed = raw.where(F.col("station_id").isNotNull()).withColumn(
        "_meta_key", F.struct(F.col("landed_at").alias("landed_at"), F.col("fetch_id").alias("fetch_id"), F.col("station_id").alias("id"))
    )
    filled = cleaning.resolve_geography(keyed, gazetteer)
    clean = cleaning.clean_resolved(filled, extra_columns=["_meta_key"], drop_unresolved=False)
    typed = loading.typed_for_table(clean, load_time)
    reason = (
        F.when(F.col("county").isNull(), F.lit("county unresolved"))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing coordinates"))
        .otherwise(loading.constraint_violation())
    )
    return loading.computed_once(typed.select(*STATIONS_COLUMNS, "_meta_key", reason.alias("reason")))


def fold_station_rows(rows: DataFrame, key_col: str = "_meta_key") -> DataFrame:
    """Per station: overwritten columns from the greatest key, the rest from the smallest."""
    keep = [c for c in STATIONS_COLUMNS if c != "station_id" and c not in _OVERWRITTEN]
    return rows.groupBy("station_id").agg(
        F.min_by(F.struct(*keep), F.col(key_col)).alias("_first"),
        F.max_by(F.struct(*_OVERWRITTEN), F.col(key_col)).alias("_last"),
        F.min(key_col).alias("_first_key"),
        F.max(key_col).alias("_last_key"),
    )


def unfold_station_rows(folded: DataFrame) -> DataFrame:
    cols = {c: F.col(f"_first.{c}") for c in STATIONS_COLUMNS if c != "station_id" and c not in _OVERWRITTEN}
    cols.update({c: F.col(f"_last.{c}") for c in _OVERWRITTEN})
    return folded.select("station_id", *[cols[c].alias(c) for c in STATIONS_COLUMNS if c != "station_id"])


def _fold_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("station_id").agg(
        F.min_by(F.col("_first"), F.col("_first_key")).alias("_first"),
        F.max_by(F.col("_last"), F.col("_last_key")).alias("_last"),
        F.min("_first_key").alias("_first_key"),
        F.max("_last_key").alias("_last_key"),
    )


def _latest_snapshot(spark: SparkSession, table_dir: str):
    """(path, last batch id) of the newest snapshot, or (None, -1)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/snapshots")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None, -1
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    if not done:
        return None, -1
    return f"{table_dir}/snapshots/upto={max(done)}", max(done)


def _current_fold(spark: SparkSession, table_dir: str) -> tuple[DataFrame, int]:
    snapshot, upto = _latest_snapshot(spark, table_dir)
    changes = spark.read.parquet(f"{table_dir}/changes")
    newer = changes.where(F.col("batch") > upto).drop("batch")
    parts = newer if snapshot is None else spark.read.parquet(snapshot).unionByName(newer)
    last = changes.agg(F.max("batch")).first()[0]
    return _fold_changes(parts), (last if last is not None else -1)


def read_stations_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current stations table: the newest snapshot folded with the change rows of later
    batches (only those batch folders are read)."""
    folded, _ = _current_fold(spark, table_dir)
    return unfold_station_rows(folded).select(*STATIONS_COLUMNS)


def compact_stations_table(spark: SparkSession, table_dir: str) -> str:
    """Writes the current fold as a snapshot tagged with the last batch id it includes and returns
    its path. Older snapshots and change folders stay in place (nothing is deleted); readers
    switch to the new snapshot once it is complete."""
    folded, last = _current_fold(spark, table_dir)
    path = f"{table_dir}/snapshots/upto={last}"
    folded.write.mode("overwrite").parquet(path)
    return path


def process_batch(batch: DataFrame, gazetteer: DataFrame, table_dir: str, batch_id: int, load_time=None) -> None:
    """Cleans, conforms and folds one micro-batch of flat raw records and writes its change rows
    and quarantined records under the batch id. The conformed batch is computed once, kept in
    executor storage for the two writes and released afterwards."""
    staged = conformed_records(batch, gazetteer, load_time).persist()
    try:
        accepted = staged.where(F.col("reason").isNull()).drop("reason")
        fold_station_rows(accepted).write.mode("overwrite").parquet(f"{table_dir}/changes/batch={batch_id}")
        staged.where(F.col("reason").isNotNull()).select(
            "station_id", F.col("_meta_key.fetch_id").alias("fetch_id"), F.col("_meta_key.landed_at").alias("landed_at"), "reason",
        ).dropDuplicates(["station_id", "fetch_id"]).write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch={batch_id}")
    finally:
        staged.unpersist()


def start_station_stream(
    spark: SparkSession,
    landing_path: str,
    gazetteer: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    load_time=None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Starts the stream that maintains the stations table and returns it."""
    reader = spark.readStream.schema(POI_LANDINGS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = src.flatten_raw(reader.parquet(landing_path), keep_connections=False)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, gazetteer, table_dir, batch_id, load_time)

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        raw.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/stations")
        .trigger(**trigger)
        .start()
    )
