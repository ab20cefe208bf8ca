"""Connector table (one row per connector) and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargebase.schemas import CONNECTION_COLUMNS

# Power bands of connectors: (order, label, lower bound exclusive, upper bound inclusive), in kW.
POWER_BANDS = [
    (1, "Slow (≤7kW)", 0, 7),
    (2, "Medium (7-22kW)", 7, 22),
    (3, "Fast (22-50kW)", 22, 50),
    (4, "Rapid (50-150kW)", 50, 150),
    (5, "Ultra-rapid (>150kW)", 150, 1000),
]

_ELEMENT_FIELDS = {
    "connection_id": "ID",
    "connection_type_id": "ConnectionTypeID",
    "connection_type_title": "ConnectionType.Title",
    "connection_formal_name": "ConnectionType.FormalName",
    "is_discontinued": "ConnectionType.IsDiscontinued",
    "is_obsolete": "ConnectionType.IsObsolete",
    "reference": "Reference",
    "status_type_id": "StatusTypeID",
    "status_title": "StatusType.Title",
    "is_operational": "StatusType.IsOperational",
    "is_user_selectable": "StatusType.IsUserSelectable",
    "level_id": "LevelID",
    "level_title": "Level.Title",
    "level_comments": "Level.Comments",
    "is_fast_charge_capable": "Level.IsFastChargeCapable",
    "amps": "Amps",
    "voltage": "Voltage",
    "power_kw": "PowerKW",
    "current_type_id": "CurrentTypeID",
    "current_type_title": "CurrentType.Title",
    "current_type_description": "CurrentType.Description",
    "quantity": "Quantity",
    "comments": "Comments",
}


def explode_connections(stations: DataFrame) -> DataFrame:
    """One row per non-NULL connector of each station (``station_id`` plus a nested
    ``connections`` list), nested fields flattened, list position kept in ``pos``. A NULL or
    empty list gives no row. A narrow operation: no shuffle."""
    exploded = stations.select("station_id", F.posexplode("connections").alias("pos", "c")).where(F.col("c").isNotNull())
    cols = []
    for name, path in _ELEMENT_FIELDS.items():
        col = F.col("c")
        for part in path.split("."):
            col = col.getField(part)
        cols.append(col.alias(name))
    return exploded.select("station_id", F.col("pos").cast("int").alias("pos"), *cols).select(*CONNECTION_COLUMNS)


def connection_overview(conns: DataFrame) -> DataFrame:
    """One-row overview of connectors."""
    return conns.agg(
        F.count(F.lit(1)).alias("total_connections"),
        F.countDistinct("station_id").alias("stations_with_connections"),
        F.avg("power_kw").alias("power_mean"),
        F.min("power_kw").alias("power_min"),
        F.max("power_kw").alias("power_max"),
        F.count_if(F.col("is_operational")).alias("operational_connections"),
        F.count_if(F.col("is_fast_charge_capable")).alias("_fast"),
        F.count("is_fast_charge_capable").alias("_fast_known"),
        F.avg("quantity").alias("quantity_mean"),
        F.max("quantity").alias("quantity_max"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity_sum"),
    ).select(
        "total_connections",
        "stations_with_connections",
        F.try_divide(F.col("total_connections").cast("double"), F.col("stations_with_connections").cast("double")).alias("connections_per_station"),
        "power_mean",
        "power_min",
        "power_max",
        "operational_connections",
        (F.col("total_connections") - F.col("operational_connections")).alias("other_connections"),
        F.try_divide((F.col("_fast") * 100).cast("double"), F.col("_fast_known").cast("double")).alias("fast_charge_pct"),
        "quantity_mean",
        "quantity_max",
        "quantity_sum",
    )


def connection_type_summary(conns: DataFrame) -> DataFrame:
    """Connector statistics by connector type and level (both non-NULL)."""
    return (
        conns.where(F.col("connection_type_title").isNotNull() & F.col("level_title").isNotNull())
        .groupBy("connection_type_title", "level_title")
        .agg(
            F.count("connection_id").alias("connection_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
            F.bround(F.avg("power_kw"), 2).alias("avg_power"),
            F.max("power_kw").alias("max_power"),
            F.min("power_kw").alias("min_power"),
            F.count_if(F.col("is_operational")).alias("operational_count"),
        )
    )


def station_connection_summary(stations: DataFrame) -> DataFrame:
    """Per station with connectors: connector count, total quantity, maximum power, distinct connector
    types in list order joined by ', ', and whether every connector is operational.

    ``stations`` has each station's nested ``connections`` list, which already holds all that is
    needed in one row: a narrow operation without a shuffle."""
    listed = stations.select("station_id", F.filter("connections", lambda c: c.isNotNull()).alias("c")).where(F.size("c") > 0)
    titles = F.filter(F.transform("c", lambda c: c["ConnectionType"]["Title"]), lambda t: t.isNotNull())
    quantity = F.aggregate("c", F.lit(0).cast("long"), lambda total, c: total + F.coalesce(c["Quantity"], F.lit(0)))
    return listed.select(
        "station_id",
        F.size(F.filter("c", lambda c: c["ID"].isNotNull())).cast("long").alias("connection_count"),
        quantity.alias("total_quantity"),
        F.array_max(F.transform("c", lambda c: c["PowerKW"])).alias("max_power"),
        F.array_join(F.array_distinct(titles), ", ").alias("connection_types"),
        F.forall("c", lambda c: F.coalesce(c["StatusType"]["IsOperational"], F.lit(False))).alias("all_operational"),
    )


def power_band_summary(conns: DataFrame) -> DataFrame:
    """Connector statistics per power band, all five bands present. One pass of conditional
    aggregates, then the five bands are unpivoted into rows."""
    aggs = []
    for order, _label, lo, hi in POWER_BANDS:
        in_band = (F.col("power_kw") > F.lit(lo)) & (F.col("power_kw") <= F.lit(hi))
        aggs += [
            F.count(F.when(in_band, F.col("connection_id"))).alias(f"n{order}"),
            F.coalesce(F.sum(F.when(in_band, F.col("quantity"))), F.lit(0)).cast("long").alias(f"q{order}"),
            F.bround(F.avg(F.when(in_band, F.col("power_kw"))), 2).alias(f"a{order}"),
            F.max(F.when(in_band, F.col("power_kw"))).alias(f"m{order}"),
            F.count_if(in_band & F.coalesce(F.col("is_fast_charge_capable"), F.lit(False))).alias(f"f{order}"),
        ]
    wide = conns.agg(*aggs)
    bands = F.array(*[
        F.struct(
            F.lit(order).cast("int").alias("band_order"),
            F.lit(label).alias("power_band"),
            F.col(f"n{order}").alias("connection_count"),
            F.col(f"q{order}").alias("total_quantity"),
            F.col(f"a{order}").alias("avg_power"),
            F.col(f"m{order}").alias("max_power"),
            F.col(f"f{order}").alias("fast_capable_count"),
        )
        for order, label, _lo, _hi in POWER_BANDS
    ])
    return wide.select(F.inline(bands))


def top_connection_types(conns: DataFrame, k: int = 10) -> DataFrame:
    """The k most common connector types (ties to the smaller title) with their percent share of
    all connector rows (NULL titles included in the denominator). Counts per type are
    aggregated once; the total is a window sum over those aggregated rows."""
    order = [F.col("connections").desc(), F.col("connection_type_title").asc()]
    per_type = conns.groupBy("connection_type_title").agg(F.count(F.lit(1)).alias("connections"))
    per_type = per_type.withColumn("_all", F.sum("connections").over(Window.partitionBy()))
    top = per_type.where(F.col("connection_type_title").isNotNull()).orderBy(*order).limit(k)
    # the window below runs over at most k rows
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "connection_type_title",
        "connections",
        ((F.col("connections") * 100).cast("double") / F.col("_all")).alias("pct"),
    )
