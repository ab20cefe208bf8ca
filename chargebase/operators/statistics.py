"""Exact order statistics that stay balanced when one group holds most of the rows.

Equal values are counted before anything is sorted, so a value that half of the rows share is one
row from then on. The distinct values are range-partitioned on (group, value), which spreads a
large group over several contiguous slices. Running sums of the counts inside a slice, plus the
counts of the slices before it, tell which ranks each value holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargebase.session import checkpoint


def value_slices(values: DataFrame, groups: list[str], n_slices: int) -> DataFrame:
    """Distinct (group, ``_v``) with their number of rows ``_times`` and the ``_slice`` of the sorted
    order that they lie in."""
    distinct = values.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_times"))
    return checkpoint(distinct.repartitionByRange(n_slices, *groups, "_v").withColumn("_slice", F.spark_partition_id()))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: list[float]) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-NULL values) and ``q_<i>`` for each quantile, the value
    at position (n - 1) * q of the sorted values (counted from 0), linearly interpolated
    between its two neighbours. Groups with no non-NULL value get n = 0 and NULL quantiles.
    An empty ``keys`` list computes one global row."""
    spark = df.sparkSession
    group = [F.col(k) for k in keys] if keys else [F.lit(0).alias("_g")]
    gcols = keys if keys else ["_g"]
    vals = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    n_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = value_slices(vals, gcols, n_slices)

    counts = sliced.groupBy(*gcols, "_slice").agg(F.sum("_times").alias("_c"))
    before = Window.partitionBy(*gcols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *gcols, "_slice", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
        F.sum("_c").over(Window.partitionBy(*gcols)).alias("_n"),
    )
    local = Window.partitionBy(*gcols, "_slice").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = sliced.select("*", F.coalesce(F.sum("_times").over(local), F.lit(0)).alias("_local")).join(offsets, [*gcols, "_slice"])
    ranked = ranked.withColumn("_first", F.col("_local") + F.col("_offset")).withColumn("_last", F.col("_first") + F.col("_times") - 1)

    wanted = []
    for i, q in enumerate(quantiles):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        wanted.append((i, lo, hi, pos - lo))
    keep = F.lit(False)
    for _i, lo, hi, _f in wanted:
        keep = keep | lo.between(F.col("_first"), F.col("_last")) | hi.between(F.col("_first"), F.col("_last"))
    picked = ranked.where(keep)
    aggs = [F.first("_n").alias("n")]
    for i, lo, hi, frac in wanted:
        lo_v = F.max(F.when(lo.between(F.col("_first"), F.col("_last")), F.col("_v")))
        hi_v = F.max(F.when(hi.between(F.col("_first"), F.col("_last")), F.col("_v")))
        if quantiles[i] == 0.5:
            aggs.append(((lo_v + hi_v) / 2).alias(f"q_{i}"))
        else:
            aggs.append((lo_v + (hi_v - lo_v) * F.first(frac)).alias(f"q_{i}"))
    stats = picked.groupBy(*gcols).agg(*aggs)
    if not keys:
        # one global row even when there are no values
        empty = spark.range(1).select(F.lit(0).alias("_g"))
        stats = empty.join(stats, "_g", "left").select(
            F.coalesce(F.col("n"), F.lit(0)).alias("n"), *[F.col(f"q_{i}") for i in range(len(quantiles))]
        )
    return stats


def exact_median(df: DataFrame, keys: list[str], value: str, alias: str = "median") -> DataFrame:
    """Per group: the exact median (mean of the two middle values for an even count)."""
    return exact_quantiles(df, keys, value, [0.5]).select(*keys, F.col("q_0").alias(alias))
