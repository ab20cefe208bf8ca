"""Audits of the landing zone against the fetch manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargebase.operators.sizing import broadcast_if_bounded
from chargebase.operators.statistics import exact_median


def landing_completeness(landings: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per fetch in the manifest or the landings: status, declared and landed counts, repeats and
    a state. Rows with equal (ID, fetch_id) are copies, so distinct rows per fetch equal distinct
    ids; two partial aggregations keep a very large fetch from loading one task."""
    per_record = landings.groupBy("fetch_id", "ID").agg(F.count(F.lit(1)).alias("_copies"))
    per_fetch = per_record.groupBy("fetch_id").agg(
        F.sum("_copies").cast("long").alias("landed_rows"),
        F.count(F.lit(1)).alias("landed_records"),
    )
    runs = fetch_runs.select("fetch_id", "http_status", "declared_records", F.lit(True).alias("_listed"))
    joined = runs.join(per_fetch, "fetch_id", "full_outer")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    landed_records = F.coalesce(F.col("landed_records"), F.lit(0)).cast("long")
    state = (
        F.when(F.col("_listed").isNull(), "missing_manifest")
        .when(~F.coalesce(F.col("http_status") == 200, F.lit(False)), "failed")
        .when(landed_records < F.col("declared_records"), "short")
        .when(landed_records > F.col("declared_records"), "over")
        .otherwise("complete")
    )
    return joined.select(
        "fetch_id", "http_status", "declared_records",
        landed_rows.alias("landed_rows"),
        landed_records.alias("landed_records"),
        (landed_rows - landed_records).alias("repeated_rows"),
        state.alias("state"),
    )


def landing_lateness(landings: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per completed fetch with landings: row count, maximum and exact median lateness (seconds
    from fetch completion to landing, may be negative), and rows over one hour and one day.
    The median is computed from range slices, so one very large fetch stays spread out."""
    completed = fetch_runs.where(F.col("completed_at").isNotNull()).select("fetch_id", "completed_at")
    rows = landings.select("fetch_id", "landed_at").join(broadcast_if_bounded(completed), "fetch_id")
    late = rows.select(
        "fetch_id",
        ((F.unix_micros("landed_at") - F.unix_micros("completed_at")) / F.lit(1_000_000.0)).alias("lateness_s"),
    )
    summary = late.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("lateness_s").alias("max_lateness_s"),
        F.count_if(F.col("lateness_s") > 3600).alias("rows_over_1h"),
        F.count_if(F.col("lateness_s") > 86400).alias("rows_over_1d"),
    )
    medians = exact_median(late, ["fetch_id"], "lateness_s", "median_lateness_s")
    return summary.join(medians, "fetch_id", "left").select(
        "fetch_id", "rows", "max_lateness_s", "median_lateness_s", "rows_over_1h", "rows_over_1d"
    )
