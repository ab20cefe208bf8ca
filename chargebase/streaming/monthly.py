"""Stations first seen per month from the landing stream.

Each micro-batch writes the earliest landed_at of every station id in it, under the batch's number.
A minimum can be taken in any order, so the monthly counts are the per-id minimum over all written
rows, bucketed by UTC month; repeats, late rows and replayed batches cannot double count, and the
stream itself keeps no state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargebase.schemas import POI_LANDINGS_DDL


def utc_month(ts) -> F.Column:
    """First day of the UTC calendar month of a timestamp (independent of the session zone)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def first_seen(landings: DataFrame) -> DataFrame:
    return landings.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.min("landed_at").alias("first_landed_at"))


def monthly_from_first_seen(first: DataFrame) -> DataFrame:
    per_id = first.groupBy("ID").agg(F.min("first_landed_at").alias("first_landed_at"))
    return per_id.groupBy(utc_month(F.col("first_landed_at")).alias("month")).agg(F.count(F.lit(1)).alias("new_stations"))


def start_first_seen_stream(spark: SparkSession, landing_path: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(POI_LANDINGS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(landing_path).select("ID", "landed_at")

    def write_firsts(batch: DataFrame, batch_id: int) -> None:
        first_seen(batch).write.mode("overwrite").parquet(f"{out_dir}/first_seen/batch={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        landed.writeStream.foreachBatch(write_firsts)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def read_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    return monthly_from_first_seen(spark.read.parquet(f"{out_dir}/first_seen"))
