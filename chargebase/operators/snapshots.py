"""The network as it was known at the end of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargebase.functions import attributes as A
from chargebase.operators import cleaning
from chargebase.session import stored
from chargebase.sources.landings import version_order
from chargebase.streaming.monthly import utc_month


def known_versions(raw: DataFrame, order: Column | None = None) -> DataFrame:
    """The version of each station that was its latest at the end of a month, with ``since`` and
    ``until``, the first and last such month (the last is open for the current version). ``order``
    tells which of two versions is later, by default as everywhere.

    Landings are first folded to the best version per station and month, so a station's history
    is at most as long as the months; a running maximum over them carries older ones on."""
    columns = [c for c in raw.columns if c != "station_id"]
    key = version_order(raw) if order is None else order
    monthly = (
        raw.where(F.col("station_id").isNotNull())
        .groupBy("station_id", utc_month(F.col("landed_at")).alias("since"))
        .agg(F.max_by(F.struct(*columns), key).alias("v"), F.max(key).alias("version"))
    )
    by_month = Window.partitionBy("station_id").orderBy("since")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, -1)
    newer = monthly.withColumn("_best", F.max("version").over(so_far)).where(F.col("_best").isNull() | (F.col("version") > F.col("_best")))
    until = F.add_months(F.lead("since").over(by_month), -1)
    return newer.withColumn("until", until).select("station_id", "since", "until", *[F.col("v").getField(c).alias(c) for c in columns])


def _span(raw: DataFrame) -> DataFrame:
    """One row with the ``first`` and ``last`` month in which anything landed."""
    return raw.agg(F.min(utc_month(F.col("landed_at"))).alias("first"), F.max(utc_month(F.col("landed_at"))).alias("last"))


def _in_each_month(periods: DataFrame, span: DataFrame) -> DataFrame:
    """A row for every ``month`` from ``since`` to ``until`` (or, where open, the last month)."""
    return periods.join(F.broadcast(span)).withColumn("month", F.explode(F.sequence("since", F.coalesce("until", "last"), F.expr("interval 1 month"))))


def cleaned_versions(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The versions of ``known_versions``, each cleaned once, with ``since`` and ``until``."""
    return cleaning.clean_resolved(cleaning.resolve_geography(known_versions(raw), gazetteer), extra_columns=["since", "until"])


def network_snapshots(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Stations, charging points, mean AC price, mean accessibility and market share of every
    operator at the end of each month, as far as known by then.

    Each version is cleaned once, whatever the number of months it was valid for: months are
    filled in after the versions have been added up per operator and period."""
    score = A.accessibility_score(F.col("is_free"), F.col("is_membership_required"), F.col("is_pay_at_location"))
    periods = (
        cleaned_versions(raw, gazetteer)
        .groupBy("operator", "since", "until")
        .agg(
            F.count(F.lit(1)).alias("stations"), F.count_if("is_operational").alias("operational_stations"),
            F.coalesce(F.sum("num_charging_points"), F.lit(0)).cast("long").alias("charging_points"),
            F.sum("ac_price_huf_kwh").alias("prices"), F.count("ac_price_huf_kwh").alias("priced"), F.sum(score).alias("scores"), F.count(score).alias("scored"),
        )
    )
    months = _in_each_month(periods, _span(raw))
    totals = months.groupBy("month", "operator").agg(*[
        F.sum(c).alias(c) for c in ("stations", "operational_stations", "charging_points", "prices", "priced", "scores", "scored")
    ])
    return totals.select(
        "month", "operator", "stations", "operational_stations", "charging_points",
        F.try_divide("prices", "priced").alias("avg_ac_price"),
        F.try_divide(F.col("scores").cast("double"), F.col("scored")).alias("avg_accessibility"),
        (F.col("stations") * 100 / F.sum("stations").over(Window.partitionBy("month"))).alias("market_share_pct"),
    )


def connector_availability(versions: DataFrame) -> DataFrame:
    """Connectors, and how many of them work, per connector type at the end of each month.

    ``versions`` has (station_id, status_updated, landed_at, fetch_id, connectors_only, connections): the
    connector list of each landed version, ``connectors_only`` telling lists that landed on their own,
    which win ties. Lists are cut down to type and state first and added up per period, so months
    multiply a few sums and no connectors. Unnamed types are left out."""
    named = F.filter("connections", lambda c: c["ConnectionType"]["Title"].isNotNull())
    brief = F.transform(named, lambda c: F.struct(c["ConnectionType"]["Title"].alias("connection_type"), c["StatusType"]["IsOperational"].alias("works")))
    versions = versions.withColumn("connections", brief)
    known = known_versions(versions, F.struct(version_order(versions).alias("version"), "connectors_only"))
    periods = known.select("since", "until", F.inline("connections")).groupBy("connection_type", "since", "until").agg(
        F.count(F.lit(1)).alias("connectors"), F.count_if("works").alias("operational_connectors")
    )
    totals = _in_each_month(periods, _span(versions)).groupBy("month", "connection_type").agg(
        F.sum("connectors").alias("connectors"), F.sum("operational_connectors").alias("operational_connectors")
    )
    return totals.withColumn("operational_share", F.col("operational_connectors") / F.col("connectors"))


def _median(counted: DataFrame, value: str, into: str) -> DataFrame:
    """Exact median of ``value`` per (month, operator), each row standing for ``n`` equal ones. What is
    sorted are the different prices of an operator, however many stations share them."""
    group = ["month", "operator"]
    values = counted.groupBy(*group, value).agg(F.sum("n").alias("n"))
    upto = values.select(
        "*", F.sum("n").over(Window.partitionBy(*group).orderBy(value)).alias("_upto"), F.sum("n").over(Window.partitionBy(*group)).alias("_all")
    )
    low, high = (F.min(F.when(half, F.col(value))) for half in (F.col("_upto") * 2 >= F.col("_all"), F.col("_upto") * 2 > F.col("_all")))
    return upto.groupBy(*group).agg(((low + high) / 2).alias(into), F.first("_all").alias("n"))


def operator_price_index(priced: DataFrame, span: DataFrame) -> DataFrame:
    """Monthly AC price index of each operator, 100 in its first month, chained over the stations that
    it had in both of two successive months, so that new stations don't pass for price changes.

    ``priced`` has (station_id, operator, price, since, until): every version that states a price, and
    the months at whose end it was current; ``span`` the last month. A version is matched with itself
    in all its months but the first, and there with the version before it."""
    history = Window.partitionBy("station_id").orderBy("since")
    before = F.lag(F.struct("operator", "price", "until")).over(history)
    versions = priced.withColumn("_before", before)
    follows = F.col("_before.operator").eqNullSafe(F.col("operator")) & (F.add_months("_before.until", 1) == F.col("since"))
    prices = versions.groupBy("operator", "price", "since", "until").agg(F.count(F.lit(1)).alias("n"))
    months = stored(_in_each_month(prices, span).select("month", "operator", "price", "n", (F.col("month") > F.col("since")).alias("kept")), "price_index")
    kept = months.where("kept").select("month", "operator", "price", F.col("price").alias("earlier"), "n")
    changed = versions.where(follows).groupBy(F.col("since").alias("month"), "operator", "price", F.col("_before.price").alias("earlier")).agg(F.count(F.lit(1)).alias("n"))
    matched = kept.unionByName(changed)
    now, then = _median(matched, "price", "now"), _median(matched, "earlier", "then").drop("n")
    # an operator without a name is one of them, so joins must match nulls
    link = _median(months, "price", "median_price").withColumnRenamed("n", "stations").alias("m")
    for side, name in ((now, "a"), (then, "b")):
        side = side.alias(name)
        link = link.join(side, (F.col("m.month") == F.col(f"{name}.month")) & F.col("m.operator").eqNullSafe(F.col(f"{name}.operator")), "left")
    link = link.select("m.month", "m.operator", "stations", F.coalesce("n", F.lit(0)).alias("matched_stations"), "median_price", F.coalesce(F.col("now") / F.col("then"), F.lit(1.0)).alias("_change"))
    so_far = Window.partitionBy("operator").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return link.withColumn("price_index", 100 * F.product("_change").over(so_far)).drop("_change")


def operator_price_index_monthly(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``operator_price_index`` of the network as it was known at each month's end."""
    priced = cleaned_versions(raw, gazetteer).where("ac_price_huf_kwh > 0").select("station_id", "operator", F.col("ac_price_huf_kwh").alias("price"), "since", "until")
    return operator_price_index(stored(priced, "priced_versions"), _span(raw))
