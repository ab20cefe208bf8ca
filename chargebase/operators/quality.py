"""Validation counts across the raw, cleaned and connector layers and the quality score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validation_report(latest: DataFrame, clean: DataFrame, conns: DataFrame) -> DataFrame:
    """One row of counts. Each layer is aggregated once; the three one-row results are combined
    as scalar subqueries."""
    has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    raw = latest.agg(F.count(F.lit(1)).alias("original_count"), F.count_if(has_coords).alias("original_geo_complete"))
    cl = clean.agg(
        F.count(F.lit(1)).alias("geo_cleaned_count"),
        F.count_if(has_coords).alias("cleaned_geo_complete"),
        F.countDistinct("county").alias("unique_counties"),
        F.count_if(F.col("is_free")).alias("free_stations"),
        F.count_if(F.col("is_free") == F.lit(False)).alias("paid_stations"),
        F.count_if(F.col("is_inaccessible")).alias("inaccessible"),
        F.count_if(
            F.col("ac_price_huf_kwh").isNotNull() | F.col("dc_price_huf_kwh").isNotNull() | F.col("time_based_price_huf_min").isNotNull()
        ).alias("has_price_info"),
        F.count_if(F.col("operator") == F.lit("Unknown")).alias("unknown_operators"),
    )
    cn = conns.agg(F.count(F.lit(1)).alias("connections_count"), F.count_if(F.col("is_operational")).alias("operational_connections"))
    return cl.select(
        raw.select("original_count").scalar().alias("original_count"),
        "geo_cleaned_count",
        cn.select("connections_count").scalar().alias("connections_count"),
        raw.select("original_geo_complete").scalar().alias("original_geo_complete"),
        "cleaned_geo_complete",
        "unique_counties",
        "free_stations",
        "paid_stations",
        "inaccessible",
        "has_price_info",
        "unknown_operators",
        cn.select("operational_connections").scalar().alias("operational_connections"),
    )


# Weights of the quality score components.
SCORE_WEIGHTS = {"coordinates": 0.2, "prices": 0.3, "operators": 0.2, "connections": 0.3}


def quality_score() -> F.Column:
    """Weighted score out of 100 over the columns of a validation report; NULL when there are
    no cleaned stations or no connectors."""
    stations = F.col("geo_cleaned_count").cast("double")
    conns = F.col("connections_count").cast("double")
    score = F.lit(100.0) * (
        F.lit(SCORE_WEIGHTS["coordinates"]) * F.col("cleaned_geo_complete") / stations
        + F.lit(SCORE_WEIGHTS["prices"]) * F.col("has_price_info") / F.greatest(F.lit(1), F.col("paid_stations"))
        + F.lit(SCORE_WEIGHTS["operators"]) * (F.lit(1.0) - F.col("unknown_operators") / stations)
        + F.lit(SCORE_WEIGHTS["connections"]) * F.col("operational_connections") / conns
    )
    return F.when((stations > 0) & (conns > 0), score)


def data_quality_score(report: DataFrame) -> DataFrame:
    """One row with the weighted quality score of a validation report."""
    return report.select(quality_score().alias("quality_score"))
