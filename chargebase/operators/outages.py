"""When stations were out of order, from their status reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargebase.session import checkpoint


def status_reports(raw: DataFrame) -> DataFrame:
    """(station_id, reported_at, is_operational): a station's status at each time for which it was
    reported; of several reports for one time the last landed counts."""
    reported_at = F.try_to_timestamp("status_updated")
    reports = raw.select("station_id", reported_at.alias("reported_at"), "is_operational", "landed_at", "fetch_id")
    usable = reports.where("station_id is not null and reported_at is not null and is_operational is not null")
    return usable.groupBy("station_id", "reported_at").agg(F.max_by("is_operational", F.struct("landed_at", "fetch_id")).alias("is_operational"))


def station_outages(reports: DataFrame) -> DataFrame:
    """(station_id, started_at, ended_at, reports) for each unbroken run of reports that a station is out
    of order; ``ended_at`` is null while none says that it works again.

    Reports are dealt to tasks by ranges of (station, time), so a station with very many is split. Each
    report gets its number within the station; a range learns from a table with one row per range and
    station how many reports came before, how they ended, and when a later range has the station working."""
    ranges = checkpoint(reports.repartitionByRange("station_id", "reported_at").withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy("_range", "station_id")
    forward = inside.orderBy("reported_at")
    placed = ranges.select("*", F.row_number().over(forward).alias("_number"), F.lag("is_operational").over(forward).alias("_was"))
    works = F.when(F.col("is_operational"), F.struct("reported_at", "_number"))
    later = inside.orderBy(F.col("reported_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_next", F.last(works, ignorenulls=True).over(later))

    edges = placed.groupBy("_range", "station_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(works).alias("_works"), F.max_by("is_operational", "reported_at").alias("_last")
    )
    order = Window.partitionBy("station_id").orderBy("_range")
    edges = edges.withColumn("_before", F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    following = Window.partitionBy("station_id").orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_working = F.struct(F.col("_works.reported_at").alias("at"), (F.col("_before") + F.col("_works._number")).alias("number"))
    edges = edges.select(
        "_range", "station_id", "_before", F.lag("_last").over(order).alias("_was_before"),
        F.last(F.when(F.col("_works").isNotNull(), first_working), ignorenulls=True).over(following).alias("_works_later"),
        F.sum("_n").over(Window.partitionBy("station_id")).alias("_all"),
    )

    starts = placed.where(~F.col("is_operational")).join(edges, ["_range", "station_id"]).where(F.coalesce("_was", "_was_before", F.lit(True)))
    end = F.coalesce(F.col("_before") + F.col("_next._number"), "_works_later.number", F.col("_all") + 1)
    return starts.select(
        "station_id", F.col("reported_at").alias("started_at"), F.coalesce("_next.reported_at", "_works_later.at").alias("ended_at"),
        (end - F.col("_before") - F.col("_number")).alias("reports"),
    )
