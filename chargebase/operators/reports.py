"""Reports over the stations table: status, cities, market share, prices, growth, pricing models
and competition. Every ordering names its tie-breaker, so results are stable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargebase.functions.attributes import data_issue, location_type, pricing_model
from chargebase.functions.numeric import ratio_half_up


def _cents(price: Column) -> Column:
    """A decimal(6,2) price as whole hundredths (exact)."""
    return (price * 100).cast("long")


def with_group_total(grouped: DataFrame, count_col: str, total_col: str = "_total") -> DataFrame:
    """Adds the sum of ``count_col`` over all groups. The window runs over the aggregated rows
    (one per group), so the input is scanned once and no row-level data meets in one task."""
    return grouped.withColumn(total_col, F.sum(count_col).over(Window.partitionBy()))


def status_counts(stations: DataFrame) -> DataFrame:
    return stations.groupBy("is_operational").agg(F.count(F.lit(1)).alias("station_count"))


def top_cities(stations: DataFrame, k: int = 5) -> DataFrame:
    """The k cities with most stations (NULL city is a group), ties by city ascending."""
    return (
        stations.groupBy("city")
        .agg(F.count(F.lit(1)).alias("no_of_charging_stations"))
        .orderBy(F.col("no_of_charging_stations").desc(), F.col("city").asc_nulls_last())
        .limit(k)
    )


def operator_market_share(stations: DataFrame) -> DataFrame:
    """Station count and percent share (2 dp) per non-NULL operator; the denominator is the whole
    table, NULL operators included."""
    grouped = with_group_total(stations.groupBy("operator").agg(F.count(F.lit(1)).alias("station_count")), "station_count")
    return (
        grouped.where(F.col("operator").isNotNull())
        .select("operator", "station_count",
                ratio_half_up(F.col("station_count") * 100, F.col("_total"), 2).alias("percentage_of_total_stations"))
        .orderBy(F.col("percentage_of_total_stations").desc(), F.col("operator").asc_nulls_last())
    )


def avg_ac_price_by_operator(stations: DataFrame) -> DataFrame:
    """Mean AC price (2 dp, exact decimal mean rounded half up) per operator over paid stations
    that state one."""
    return (
        stations.where((F.col("is_free") == F.lit(False)) & F.col("ac_price_huf_kwh").isNotNull())
        .groupBy("operator")
        .agg(F.sum(_cents(F.col("ac_price_huf_kwh"))).alias("_c"), F.count("ac_price_huf_kwh").alias("_n"))
        .select("operator", ratio_half_up(F.col("_c"), F.col("_n") * 100, 2).alias("average_ac_price_per_kwh"))
        .orderBy(F.col("average_ac_price_per_kwh").desc(), F.col("operator").asc_nulls_last())
    )


def stations_added_monthly(stations: DataFrame) -> DataFrame:
    return (
        stations.where(F.col("creation_date").isNotNull())
        .groupBy(F.trunc("creation_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("stations_added"))
        .orderBy("month")
    )


def charging_points_distribution(stations: DataFrame) -> DataFrame:
    return (
        stations.where(F.col("num_charging_points").isNotNull())
        .groupBy("num_charging_points")
        .agg(F.count(F.lit(1)).alias("station_count"))
        .orderBy("num_charging_points")
    )


def county_share_per_mille(stations: DataFrame) -> DataFrame:
    """Stations per county and their share of all stations per thousand (whole number, half up).
    A share of stations, not a density per area."""
    grouped = with_group_total(stations.groupBy("county").agg(F.count(F.lit(1)).alias("station_count")), "station_count")
    return (
        grouped.select("county", "station_count",
                       ratio_half_up(F.col("station_count") * 1000, F.col("_total"), 0).cast("long").alias("stations_per_mille"))
        .orderBy(F.col("stations_per_mille").desc(), F.col("station_count").desc(), F.col("county").asc_nulls_last())
    )


def pricing_model_analysis(stations: DataFrame) -> DataFrame:
    """Operational stations by pricing model and location type: counts, mean points (1 dp), mean
    kWh price (0 dp), mean minute price (1 dp) and share of operational stations (1 dp)."""
    operational = stations.where(F.col("is_operational") == F.lit(True))
    grouped = operational.groupBy(
        pricing_model(F.col("ac_price_huf_kwh"), F.col("time_based_price_huf_min"), F.col("is_free")).alias("pricing_model"),
        location_type(F.col("city")).alias("location_type"),
    ).agg(
        F.count(F.lit(1)).alias("station_count"),
        F.sum("num_charging_points").alias("_p"),
        F.count("num_charging_points").alias("_pn"),
        F.sum(_cents(F.col("ac_price_huf_kwh"))).alias("_a"),
        F.count("ac_price_huf_kwh").alias("_an"),
        F.sum(_cents(F.col("time_based_price_huf_min"))).alias("_m"),
        F.count("time_based_price_huf_min").alias("_mn"),
    )
    return with_group_total(grouped, "station_count").select(
        "pricing_model",
        "location_type",
        "station_count",
        ratio_half_up(F.col("_p"), F.col("_pn"), 1).alias("avg_charging_points"),
        ratio_half_up(F.col("_a"), F.col("_an") * 100, 0).alias("avg_kwh_price_huf"),
        ratio_half_up(F.col("_m"), F.col("_mn") * 100, 1).alias("avg_minute_price_huf"),
        ratio_half_up(F.col("station_count") * 100, F.col("_total"), 1).alias("market_share_pct"),
    ).orderBy("pricing_model", "location_type")


def operator_pricing_strategy(stations: DataFrame, min_stations: int = 5) -> DataFrame:
    """Pricing mix and price level of operators with at least ``min_stations`` operational
    stations, largest first."""
    grouped = (
        stations.where(F.col("is_operational") == F.lit(True))
        .groupBy("operator")
        .agg(
            F.count(F.lit(1)).alias("total_stations"),
            F.count("ac_price_huf_kwh").alias("_kwh"),
            F.count("time_based_price_huf_min").alias("_min"),
            F.count_if(F.col("is_free")).alias("_free"),
            F.sum(_cents(F.col("ac_price_huf_kwh"))).alias("_a"),
            F.stddev_samp(F.col("ac_price_huf_kwh").cast("double")).alias("_sd"),
        )
        .where(F.col("total_stations") >= min_stations)
    )
    return grouped.select(
        "operator",
        "total_stations",
        ratio_half_up(F.col("_kwh") * 100, F.col("total_stations"), 1).alias("kwh_model_pct"),
        ratio_half_up(F.col("_min") * 100, F.col("total_stations"), 1).alias("minute_model_pct"),
        ratio_half_up(F.col("_free") * 100, F.col("total_stations"), 1).alias("free_model_pct"),
        ratio_half_up(F.col("_a"), F.col("_kwh") * 100, 0).alias("avg_kwh_price"),
        F.round(F.col("_sd"), 1).alias("price_consistency_score"),
    ).orderBy(F.col("total_stations").desc(), F.col("operator").asc_nulls_last())


def competition_level(operator_count: Column, spread: Column) -> Column:
    return (
        F.when((operator_count >= 3) & (spread > 50), "High Competition")
        .when(operator_count == 2, "Moderate Competition")
        .otherwise("Low Competition")
    )


def city_price_competition(stations: DataFrame, min_stations: int = 3) -> DataFrame:
    """Price spread and competition level per named city with at least ``min_stations``
    operational AC-priced stations, widest spread first."""
    grouped = (
        stations.where(
            (F.col("is_operational") == F.lit(True)) & F.col("ac_price_huf_kwh").isNotNull() & F.col("city").isNotNull()
        )
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("station_count"),
            F.countDistinct("operator").alias("operator_count"),
            F.sum("ac_price_huf_kwh").alias("_sum"),
            F.min("ac_price_huf_kwh").alias("_min"),
            F.max("ac_price_huf_kwh").alias("_max"),
        )
        .where(F.col("station_count") >= min_stations)
    )
    spread = F.col("_max") - F.col("_min")
    return grouped.select(
        "city",
        "station_count",
        "operator_count",
        (F.col("_sum").cast("double") / F.col("station_count")).alias("avg_market_price"),
        F.col("_min").cast("double").alias("min_price"),
        F.col("_max").cast("double").alias("max_price"),
        spread.cast("double").alias("price_spread"),
        competition_level(F.col("operator_count"), spread).alias("competition_level"),
    ).orderBy(F.col("price_spread").desc(), F.col("city").asc_nulls_last())


def data_issue_audit(stations: DataFrame) -> DataFrame:
    """Stations with a data problem, labelled by the first rule that fires."""
    issue = data_issue(
        F.col("is_free"), F.col("ac_price_huf_kwh"), F.col("is_operational"),
        F.col("num_charging_points"), F.col("last_verified_date"), F.col("creation_date"),
    )
    return stations.select("station_id", "city", "operator", issue.alias("data_issue")).where(F.col("data_issue").isNotNull())
