"""Datasets behind the growth, operations and pricing dashboards, over cleaned stations (NULL
flags kept). Each returns the aggregated rows a chart needs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargebase.functions import attributes as A
from chargebase.functions.numeric import ratio_half_up
from chargebase.operators.sizing import broadcast_if_bounded
from chargebase.session import checkpoint

AC_PRICE_BIN_WIDTH = Decimal("28.3")  # HUF per kWh
AC_PRICE_LIMIT = 10_000


def station_attributes(clean: DataFrame) -> DataFrame:
    """Derived dashboard attributes per cleaned station."""
    return clean.select(
        "station_id",
        A.pricing_model(F.col("ac_price_huf_kwh"), F.col("time_based_price_huf_min"), F.col("is_free")).alias("pricing_model"),
        A.location_type(F.col("city")).alias("location_type"),
        A.payment_method(F.col("is_pay_at_location"), F.col("is_membership_required")).alias("payment_method"),
        A.accessibility_score(F.col("is_free"), F.col("is_membership_required"), F.col("is_pay_at_location")).alias("accessibility_score"),
        A.availability(F.col("access_comments")).alias("availability"),
        A.has_pricing(F.col("ac_price_huf_kwh")).alias("has_ac_pricing"),
        A.has_pricing(F.col("dc_price_huf_kwh")).alias("has_dc_pricing"),
        A.price_category(F.col("is_free"), F.col("is_paid_unspecified")).alias("price_category"),
        A.status_label(F.col("is_operational")).alias("status_label"),
    )


def with_attributes(clean: DataFrame) -> DataFrame:
    """Cleaned stations plus the attributes the dashboards filter and group by."""
    return clean.select(
        "*",
        A.payment_method(F.col("is_pay_at_location"), F.col("is_membership_required")).alias("payment_method"),
        A.accessibility_score(F.col("is_free"), F.col("is_membership_required"), F.col("is_pay_at_location")).alias("accessibility_score"),
        A.availability(F.col("access_comments")).alias("availability"),
        A.status_label(F.col("is_operational")).alias("status_label"),
    )


def filter_members(df: DataFrame, selections: dict | None = None) -> DataFrame:
    """Restricts to chosen members per dimension ({column: [values]}); None in a member list
    selects NULL. No selection keeps everything."""
    for column, members in (selections or {}).items():
        members = list(members)
        values = [m for m in members if m is not None]
        cond = F.col(column).isin(*values) if values else F.lit(False)
        if len(values) != len(members):
            cond = cond | F.col(column).isNull()
        df = df.where(cond)
    return df


def capacity_by_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.year("creation_date").alias("year")).agg(
        F.sum("num_charging_points").cast("long").alias("charging_points"),
        F.count("station_id").alias("stations"),
    )


def capacity_trend(by_year: DataFrame) -> DataFrame:
    """Least-squares line value = intercept + slope * year through each yearly series; NULL with
    values in fewer than two years. ``by_year`` has one row per year."""
    year = F.col("year").cast("double")
    lines = []
    for measure in ("charging_points", "stations"):
        value = F.col(measure).cast("double")
        enough = F.count(F.when(year.isNotNull(), value)) >= 2
        lines.append(F.struct(
            F.lit(measure).alias("measure"),
            F.when(enough, F.regr_slope(value, year)).alias("slope"),
            F.when(enough, F.regr_intercept(value, year)).alias("intercept"),
        ))
    return by_year.agg(F.array(*lines).alias("lines")).select(F.inline("lines"))


def status_distribution(clean: DataFrame) -> DataFrame:
    return clean.groupBy(A.status_label(F.col("is_operational")).alias("status")).agg(F.count("station_id").alias("stations"))


def operator_scorecard(clean: DataFrame) -> DataFrame:
    return clean.groupBy(A.status_label(F.col("is_operational")).alias("status"), "operator").agg(
        F.count("station_id").alias("stations"),
        F.avg("num_charging_points").alias("avg_points"),
    )


def growth_timeline(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.trunc("creation_date", "month").alias("month")).agg(F.count("station_id").alias("stations"))


def cumulative_growth(timeline: DataFrame) -> DataFrame:
    """Running total of monthly counts. The window runs over the aggregated months only."""
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return timeline.where(F.col("month").isNotNull()).select(
        "month", "stations", F.sum("stations").over(running).alias("cumulative_stations")
    )


def operator_growth_monthly(clean: DataFrame) -> DataFrame:
    """New stations per operator and creation month, with the operator's running total. The window
    runs over the months of one operator."""
    monthly = clean.where(F.col("creation_date").isNotNull()).groupBy("operator", F.trunc("creation_date", "month").alias("month"))
    so_far = Window.partitionBy("operator").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.agg(F.count("station_id").alias("new_stations")).withColumn("cumulative_stations", F.sum("new_stations").over(so_far))


def selection_totals(clean: DataFrame, selections: dict | None = None) -> DataFrame:
    """Totals per combination of the five dashboard filters, for the chosen members of each (see
    ``filter_members``). Totals of selections without common stations add up."""
    labelled = with_attributes(clean).withColumnRenamed("status_label", "status")
    return filter_members(labelled, selections).groupBy("county", "operator", "payment_method", "availability", "status").agg(
        F.count("station_id").alias("stations"),
        F.coalesce(F.sum("num_charging_points"), F.lit(0)).cast("long").alias("charging_points"),
        F.coalesce(F.sum("accessibility_score"), F.lit(0)).cast("long").alias("accessibility_total"),
        F.count_if("is_membership_required").alias("membership_stations"),
    )


def station_density(stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Stations per 1,000 km² of every county that has stations or a listed area."""
    counts = stations.groupBy("county").agg(F.count(F.lit(1)).alias("station_count"))
    listed = areas.select(F.col("county").alias("listed"), "area_km2")
    count = F.coalesce("station_count", F.lit(0)).cast("long")
    density = F.when(F.col("area_km2") > 0, ratio_half_up(count * 1000, F.col("area_km2"), 0).cast("long"))
    return (
        counts.join(listed, F.col("county") == F.col("listed"), "full_outer")
        .select(F.coalesce("county", "listed").alias("county"), count.alias("station_count"), "area_km2", density.alias("stations_per_1000_km2"))
        .orderBy(F.col("stations_per_1000_km2").desc_nulls_last(), "county")
    )


def postal_code_coverage(clean: DataFrame) -> DataFrame:
    grouped = clean.groupBy("postal_code", "city").agg(
        F.countDistinct("station_id").alias("stations"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.min("county").alias("_cmin"),
        F.max("county").alias("_cmax"),
        F.count("county").alias("_cn"),
        F.count(F.lit(1)).alias("_n"),
    )
    county = (
        F.when(F.col("_cn") == 0, F.lit(None).cast("string"))
        .when((F.col("_cn") == F.col("_n")) & (F.col("_cmin") == F.col("_cmax")), F.col("_cmin"))
        .otherwise(F.lit("*"))
    )
    return grouped.select("postal_code", "city", "stations", "latitude", "longitude", county.alias("county"))


def _kpis(df: DataFrame, *keys):
    score = A.accessibility_score(F.col("is_free"), F.col("is_membership_required"), F.col("is_pay_at_location"))
    return df.groupBy(*keys).agg(
        F.count("station_id").alias("total_stations"),
        F.avg(score).alias("avg_accessibility"),
        F.try_divide(F.count_if(F.col("is_membership_required")).cast("double"), F.count("station_id").cast("double")).alias("membership_share"),
    )


def kpi_total_stations(clean: DataFrame) -> DataFrame:
    return _kpis(clean).select("total_stations")


def kpi_avg_accessibility(clean: DataFrame) -> DataFrame:
    return _kpis(clean).select("avg_accessibility")


def membership_share(clean: DataFrame) -> DataFrame:
    return _kpis(clean).select("membership_share")


def county_filtered_kpis(clean: DataFrame) -> DataFrame:
    """The headline KPIs with each county taken alone as the shared filter."""
    return _kpis(clean, "county")


def payment_method_by_operator(clean: DataFrame) -> DataFrame:
    """Stations per operator and payment method; operators ranked by their total (the rank
    window runs over the aggregated rows only)."""
    counts = clean.groupBy(
        "operator", A.payment_method(F.col("is_pay_at_location"), F.col("is_membership_required")).alias("payment_method")
    ).agg(F.count("station_id").alias("stations"))
    totals = counts.withColumn("operator_total", F.sum("stations").over(Window.partitionBy("operator")))
    ranked = totals.withColumn(
        "operator_rank",
        F.dense_rank().over(Window.orderBy(F.col("operator_total").desc(), F.col("operator").asc_nulls_last())).cast("int"),
    )
    return ranked.orderBy("operator_rank", F.col("payment_method").asc_nulls_last())


def availability_centroids(clean: DataFrame) -> DataFrame:
    return clean.groupBy(A.availability(F.col("access_comments")).alias("availability")).agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )


def ac_price_histogram(clean: DataFrame, width: Decimal = AC_PRICE_BIN_WIDTH) -> DataFrame:
    """AC price counts in fixed bins of ``width`` anchored at 0, computed in decimals, with the
    empty bins between the lowest and highest occupied bin included. Prices of ``AC_PRICE_LIMIT``
    or more, which are typing errors, are counted together in a row without ``bin_start``."""
    spark = clean.sparkSession
    w = F.lit(width).cast("decimal(10,1)")
    price = F.col("ac_price_huf_kwh").cast("decimal(27,10)")
    binned = clean.where(price.isNotNull()).select(F.when(price < AC_PRICE_LIMIT, F.call_function("div", price, w)).alias("bin"))
    # read twice, for the range of bins and for their counts
    counts = checkpoint(binned.groupBy("bin").agg(F.count(F.lit(1)).alias("stations")))
    lo, hi = counts.agg(F.min("bin"), F.max("bin")).first()
    bins = spark.range(0 if lo is None else lo, 0 if hi is None else hi + 1).select(F.col("id").alias("bin"))
    return bins.join(counts, "bin", "left").unionByName(counts.where("bin is null")).select(
        (F.col("bin").cast("decimal(20,0)") * w).cast("decimal(10,1)").alias("bin_start"),
        F.coalesce(F.col("stations"), F.lit(0)).cast("long").alias("stations"),
    ).orderBy("bin_start")


def default_scorecard_selection(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k largest (status, operator) marks of the scorecard, ties by status then operator."""
    return (
        operator_scorecard(clean)
        .orderBy(F.col("stations").desc(), F.col("status").asc_nulls_last(), F.col("operator").asc_nulls_last())
        .limit(k)
        .select("status", "operator")
    )


def cross_filtered_growth(clean: DataFrame, selection: DataFrame | None = None) -> DataFrame:
    """Monthly growth of the stations whose (status, operator) pair is selected (NULL equals
    NULL). ``selection`` is a small DataFrame of (status, operator); by default the three
    largest scorecard marks. It is broadcast if its size allows."""
    if selection is None:
        selection = default_scorecard_selection(clean)
    labelled = clean.withColumn("status", A.status_label(F.col("is_operational")))
    sel = broadcast_if_bounded(selection.select(F.col("status").alias("_s"), F.col("operator").alias("_o")))
    kept = labelled.join(
        sel, F.col("status").eqNullSafe(F.col("_s")) & F.col("operator").eqNullSafe(F.col("_o")), "left_semi"
    )
    return growth_timeline(kept)
