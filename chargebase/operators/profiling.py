"""Profiles of the raw and cleaned layers: missing values, frequencies, distinct values, price
statistics, descriptive statistics and approximate sketches. Each profile is one aggregation
pass (partial aggregates before the shuffle) followed by an unpivot of its single row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargebase.operators.statistics import exact_quantiles
from chargebase.session import checkpoint

PRICE_KINDS = [("ac", "ac_price_huf_kwh", True), ("dc", "dc_price_huf_kwh", True), ("minute", "time_based_price_huf_min", False)]
APPROX_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def _unpivot_row(row: DataFrame, structs: list[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame) -> DataFrame:
    """Row count and NULL count and percent per column (empty strings are not missing)."""
    cols = [c for c in df.columns if c != "connections"]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    return _unpivot_row(row, [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"_m{i}").alias("missing"),
            F.try_divide((F.col(f"_m{i}") * 100).cast("double"), F.col("_rows").cast("double")).alias("missing_pct"),
        )
        for i, c in enumerate(cols)
    ])


def value_counts(layers: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Frequency of each non-NULL value of the given columns of each layer, with its percent of all
    rows of that layer (NULL rows included).

    Every layer is read once, as (column, value) pairs that are counted together. Totals per
    column come from the stored counts."""
    pairs = [
        df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value")) for c in columns])))
        for df, columns in layers
    ]
    counts = checkpoint(reduce(DataFrame.unionByName, pairs).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("dimension").agg(F.sum("count").alias("_all"))
    return counts.where(F.col("value").isNotNull()).join(F.broadcast(totals), "dimension").select(
        "dimension", "value", "count", ((F.col("count") * 100).cast("double") / F.col("_all")).alias("pct")
    )


def distinct_profile(df: DataFrame, dims: dict[str, str]) -> DataFrame:
    """Per dimension name -> column: number of distinct non-NULL values and whether NULL occurs."""
    aggs = []
    for i, column in enumerate(dims.values()):
        aggs += [F.countDistinct(column).alias(f"_d{i}"), F.coalesce(F.max(F.col(column).isNull()), F.lit(False)).alias(f"_n{i}")]
    row = df.agg(*aggs)
    return _unpivot_row(row, [
        F.struct(F.lit(name).alias("dimension"), F.col(f"_d{i}").alias("distinct_count"), F.col(f"_n{i}").alias("has_null"))
        for i, name in enumerate(dims)
    ])


def _measures_long(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """(measure, v) rows for the given measure name -> column, written to the checkpoint folder
    once so that the statistics below read the computed values instead of re-running the plan."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(column).cast("double").alias("v")) for name, column in measures.items()
    ])))
    return checkpoint(long)


def _by_measure(long: DataFrame, measures: list[str], quantiles: list[float]) -> DataFrame:
    """Count, mean, sample std, min and max per measure (every measure present, n = 0 when it
    has no values) joined with its exact quantiles ``q_<i>``."""
    names = long.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    stats = long.groupBy("measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    qs = exact_quantiles(long, ["measure"], "v", quantiles).drop("n")
    return names.join(stats, "measure", "left").join(qs, "measure", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))


def price_statistics(clean: DataFrame) -> DataFrame:
    """Count, min, max, mean and exact median of each price kind (no median for the minute
    price). Medians come from the balanced exact-quantile operator."""
    long = _measures_long(clean, {kind: column for kind, column, _m in PRICE_KINDS})
    stats = _by_measure(long, [kind for kind, _c, _m in PRICE_KINDS], [0.5])
    with_median = [kind for kind, _c, m in PRICE_KINDS if m]
    return stats.select(
        F.col("measure").alias("price_kind"),
        F.col("n").cast("long").alias("n"),
        F.col("min").alias("min_price"),
        F.col("max").alias("max_price"),
        F.col("mean").alias("mean_price"),
        F.when(F.col("measure").isin(*with_median), F.col("q_0")).alias("median_price"),
    )


def pricing_summary(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_free")).alias("free_count"),
        F.count_if(F.col("is_inaccessible")).alias("restricted_count"),
        F.count_if(F.col("is_paid_unspecified")).alias("unspecified_count"),
        F.count("ac_price_huf_kwh").alias("ac_count"),
        F.avg("ac_price_huf_kwh").cast("double").alias("ac_mean"),
        F.count("dc_price_huf_kwh").alias("dc_count"),
        F.avg("dc_price_huf_kwh").cast("double").alias("dc_mean"),
    )


def describe_numeric(df: DataFrame, columns=("power_kw", "quantity")) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per measure. Quartiles come
    from the balanced exact-quantile operator."""
    long = _measures_long(df, {c: c for c in columns})
    stats = _by_measure(long, list(columns), [0.25, 0.5, 0.75])
    return stats.select(
        "measure", F.col("n").cast("long").alias("count"), "mean", "std", "min",
        F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"), "max",
    )


def priced_sample(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first n stations by id whose tariff is neither free, restricted nor unspecified."""
    return (
        clean.where(~F.col("is_free") & ~F.col("is_inaccessible") & ~F.col("is_paid_unspecified"))
        .select("station_id", "usage_cost", "ac_price_huf_kwh", "dc_price_huf_kwh", "time_based_price_huf_min")
        .orderBy("station_id")
        .limit(n)
    )


def approx_distinct_profile(landings: DataFrame, dims: dict[str, Column], lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct estimates in one pass (Apache DataSketches sketches, 2^lg_config_k
    buckets: about 0.8% relative standard error at the default). Sketches are compact binary
    buffers merged across tasks, and could be stored to profile new landings incrementally. They
    skip empty strings, so values go in as hashes."""
    hashed = [F.when(c.isNotNull(), F.xxhash64(c)) for c in dims.values()]
    row = landings.agg(*[F.hll_sketch_agg(c, lg_config_k).alias(f"_s{i}") for i, c in enumerate(hashed)])
    return _unpivot_row(row, [
        F.struct(F.lit(name).alias("dimension"), F.hll_sketch_estimate(F.col(f"_s{i}")).cast("double").alias("approx_distinct"))
        for i, name in enumerate(dims)
    ])


def approx_quantiles(df: DataFrame, column: str, quantiles=APPROX_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile summaries (rank error about 1/accuracy), merged across tasks."""
    row = df.agg(F.percentile_approx(F.col(column).cast("double"), list(quantiles), accuracy).alias("_q"))
    return row.where(F.col("_q").isNotNull()).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_q").alias("price")))
    )
