"""Running totals over an order of all rows, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargebase.session import stored


def with_total_before(df: DataFrame, group: str | None, order: list[str | Column], value: str, into: str) -> DataFrame:
    """``df`` with column ``into``: the sum of ``value`` over the rows that come earlier in ``order``,
    within the same ``group`` (null is a group) or, without one, over all rows.

    Rows are dealt to tasks by ranges of (group, order), so a group may span many tasks. Sums per
    range, a table of as many rows as there are tasks and groups, give each range its start.
    ``order`` should tell all rows apart; which of two equal rows comes first is open. The ranges
    are stored, since a lost task would otherwise draw other borders."""
    group_key = [F.col(group)] if group else []
    dealt = df.repartitionByRange(*group_key, *order).withColumn("_range", F.spark_partition_id())
    dealt = stored(dealt, "running_totals")
    keys = ["_range", *([group] if group else [])]
    sums = dealt.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*(group_key or [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("_range").alias("_r"), *([F.col(group).alias("_g")] if group else []), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    same = F.col("_range") == F.col("_r")
    if group:
        same &= F.col(group).eqNullSafe(F.col("_g"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return placed.join(starts, same).withColumn(into, F.col("_start") + F.col("_inside")).select(*df.columns, into)


def with_latest_before(df: DataFrame, keys: list[str], order: list[str], value: str, into: str) -> DataFrame:
    """``df`` with column ``into``: the last ``value`` that isn't null among the rows that come earlier in
    ``order`` and have the same ``keys``; null if there is none, or if a key is null.

    As with running totals, ranges of (keys, order) split a key that has many rows. What a range
    needs from earlier ones is one row for each key that goes on, so that table is tiny."""
    dealt = stored(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "latest_before")
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    ends = dealt.where(F.col(keys[0]).isNotNull()).groupBy("_range", *keys).agg(last.alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).where("_carried is not null").drop("_last")
    inside = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = dealt.withColumn("_seen", F.last(value, ignorenulls=True).over(inside)).join(carried, ["_range", *keys], "left")
    known = F.when(F.col(keys[0]).isNotNull(), F.coalesce("_seen", "_carried"))
    return seen.withColumn(into, known).select(*df.columns, into)
