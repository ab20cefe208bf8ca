"""The cleaning job: county standardisation, gazetteer fill, type conversion, tariff parsing
and operator normalisation, as one lazy plan over the latest version of each station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargebase.functions.county import standardize_county
from chargebase.functions.operator import normalize_operator, tesla_type
from chargebase.functions.tariff import with_tariff
from chargebase.operators.geocode import DEFAULT_RADIUS_KM, with_nearest_place
from chargebase.schemas import CLEAN_COLUMNS


def with_standard_county(latest: DataFrame) -> DataFrame:
    """Adds ``county``: the dictionary's canonical county of ``state`` (NULL when unknown)."""
    return latest.withColumn("county", standardize_county(F.col("state")))


def geocode_gap(df: DataFrame):
    """Condition of a row that still lacks county, city or postal code."""
    return F.col("county").isNull() | F.col("city").isNull() | F.col("postal_code").isNull()


def geocode_backlog(latest: DataFrame) -> DataFrame:
    """Size of the reverse-geocoding backlog after dictionary standardisation (one row)."""
    df = with_standard_county(latest)
    return df.agg(
        F.count_if(geocode_gap(df)).alias("backlog_rows"),
        F.count_if(F.col("county").isNull()).alias("missing_county"),
        F.count_if(F.col("city").isNull()).alias("missing_city"),
        F.count_if(F.col("postal_code").isNull()).alias("missing_postal_code"),
    )


def fill_from_gazetteer(df: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Fills NULL county, city and postal_code from the nearest gazetteer place; existing values
    are never overwritten. Adds place_id, distance_km and ``county_method`` ('dictionary',
    'gazetteer' or NULL when unresolved). Only rows with a gap are looked up.

    Each row is filled where it stands, so ``station_id`` may recur."""
    return with_nearest_place(df, gazetteer, radius_km, geocode_gap(df)).select(
        *[c for c in df.columns if c not in ("county", "city", "postal_code")],
        F.coalesce(F.col("county"), F.col("place_county")).alias("county"),
        F.coalesce(F.col("city"), F.col("place_city")).alias("city"),
        F.coalesce(F.col("postal_code"), F.col("place_postal_code")).alias("postal_code"),
        F.when(F.col("county").isNotNull(), F.lit("dictionary"))
        .when(F.col("place_county").isNotNull(), F.lit("gazetteer"))
        .alias("county_method"),
        "place_id",
        "distance_km",
    )


def reverse_geocode_fill(latest: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Stations with a county, city or postal-code gap and the values after the gazetteer fill."""
    df = with_standard_county(latest)
    gaps = df.where(geocode_gap(df))
    filled = fill_from_gazetteer(gaps, gazetteer, radius_km)
    return filled.select("station_id", "place_id", "distance_km", "county", "city", "postal_code")


def utc_date(text):
    """UTC calendar date of an ISO-8601 timestamp text; NULL when it does not parse.
    Computed from epoch microseconds, so the session time zone does not matter."""
    micros = F.unix_micros(F.try_to_timestamp(text))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def drop_trailing_zero_decimal(text):
    """Postal code as text with one trailing '.0' removed ('1051.0' -> '1051')."""
    return F.regexp_replace(text, r"\.0\z", "")


def resolve_geography(latest: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Dictionary county, gazetteer fill for the gaps; keeps unresolved rows (county NULL)."""
    return fill_from_gazetteer(with_standard_county(latest), gazetteer, radius_km)


def clean_resolved(
    resolved: DataFrame, compat: bool = False, extra_columns: list[str] | None = None, drop_unresolved: bool = True
) -> DataFrame:
    """Cleaned stations from rows with resolved geography: unresolved counties dropped, dates and
    postal codes converted, tariffs parsed and operators normalised on the same row.
    ``extra_columns`` are carried through unchanged after the cleaned columns. With
    ``drop_unresolved=False`` rows without a county are kept (for callers that route them)."""
    kept = resolved.where(F.col("county").isNotNull()) if drop_unresolved else resolved
    parsed = with_tariff(kept.withColumnRenamed("operator", "_raw_operator"), "usage_cost", compat=compat)
    cols = {
        "postal_code": drop_trailing_zero_decimal(F.col("postal_code")),
        "last_verified_date": utc_date(F.col("last_verified_date")),
        "creation_date": utc_date(F.col("creation_date")),
        "operator": normalize_operator(F.col("_raw_operator"), compat=compat),
        "tesla_type": tesla_type(F.col("_raw_operator"), compat=compat),
    }
    selected = [cols.get(name, F.col(name)).alias(name) for name in CLEAN_COLUMNS]
    selected += [F.col(c) for c in extra_columns or []]
    return parsed.select(*selected)


def clean_stations(
    latest: DataFrame,
    gazetteer: DataFrame,
    compat: bool = False,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """The whole cleaning job over the latest version of each station: one cleaned row per
    station whose county could be resolved."""
    return clean_resolved(resolve_geography(latest, gazetteer, radius_km), compat)


def county_resolution_summary(resolved: DataFrame) -> DataFrame:
    """Stations per resulting county and resolution method (dictionary, gazetteer, unresolved)."""
    return resolved.groupBy(
        F.col("county"), F.coalesce(F.col("county_method"), F.lit("unresolved")).alias("method")
    ).agg(F.count(F.lit(1)).alias("stations"))


def tariff_text_catalog(latest: DataFrame) -> DataFrame:
    """Distinct tariff texts with station counts and their parse. Aggregates first, so each
    distinct text is parsed once."""
    texts = latest.groupBy("usage_cost").agg(F.count(F.lit(1)).alias("stations"))
    return with_tariff(texts, "usage_cost").select(
        "usage_cost", "stations", "is_free", "is_paid_unspecified", "is_inaccessible",
        "ac_price_huf_kwh", "dc_price_huf_kwh", "time_based_price_huf_min", "notes",
    )


def operator_alias_catalog(latest: DataFrame) -> DataFrame:
    """Distinct raw operator titles with their normalised name, Tesla type and station count."""
    titles = latest.groupBy(F.col("operator").alias("raw_title")).agg(F.count(F.lit(1)).alias("stations"))
    return titles.select(
        "raw_title",
        normalize_operator(F.col("raw_title")).alias("operator"),
        tesla_type(F.col("raw_title")).alias("tesla_type"),
        "stations",
    )
