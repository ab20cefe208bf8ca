"""Runnable jobs. Each takes a session and the folder holding the landed tables
(``poi_landings``, ``gazetteer``, ``fetch_runs``, ``station_csv_rows`` as ``<name>.parquet``)
and returns the job's result as a DataFrame. Jobs that persist tables write them below the
session's checkpoint folder (``spark.checkpoint.dir``), in a fresh sub-folder per run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargebase.functions.county import standardize_county as county_of
from chargebase.functions.operator import normalize_operator as operator_of
from chargebase.functions.operator import tesla_type as tesla_type_of
from chargebase.functions.tariff import with_tariff
from chargebase.operators import audits, cleaning, dashboards, history, loading, outages, profiling, quality, reports, snapshots, spatial
from chargebase.operators import connections as conn_ops
from chargebase.plans.layers import StationLayers
from chargebase.schemas import CLEAN_COLUMNS, RAW_COLUMNS, STATION_CSV_ROWS_DDL, STATIONS_COLUMNS, TARIFF_COLUMNS
from chargebase.session import run_folder, stored
from chargebase.sources import landings as src
from chargebase.sources import tables

log = logging.getLogger(__name__)

DEFAULT_UPSERT_CUTOFF = "2026-01-01T00:00:00Z"

#: Chosen members per dashboard filter, such as {"county": ["Pest", None]}.
Selection = dict[str, list] | None


# ---- raw layer -----------------------------------------------------------------------------

def ingest_poi_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reads landed records with the declared schema, quarantines records without an ID, drops
    repeated landings and writes the flat raw layer (connectors kept nested). Returns the
    written raw layer."""
    layers = StationLayers(spark, source_dir)
    missing = src.missing_core_fields(spark.read.parquet(layers.path("poi_landings")).schema)
    if missing:
        log.warning("landed schema lacks expected fields: %s", ", ".join(missing))
    return _write_raw_layer(spark, layers.landings, run_folder(spark, "ingest_poi_landings"))


def _write_raw_layer(spark, landings, out):
    with_id, without_id = src.split_null_ids(landings)
    tables.write_parquet(without_id, f"{out}/quarantine")
    tables.write_parquet(src.distinct_landings(src.flatten_raw(with_id)), f"{out}/raw")
    return spark.read.parquet(f"{out}/raw").select(*RAW_COLUMNS)


def ingest_json_landings(spark: SparkSession, source_dir: str, country_code: str | None = None) -> DataFrame:
    """Writes the flat raw layer from the directory service's own JSON responses, the ``*.json`` and
    ``*.json.gz`` files in ``source_dir``, each an array of records; with ``country_code``, such as HU, only that country's. What
    can't be read is quarantined with its file name."""
    out = run_folder(spark, "ingest_json_landings")
    records, unreadable = src.read_json_responses(spark, f"{source_dir.rstrip('/')}/*.json{{,.gz}}")
    tables.write_parquet(unreadable, f"{out}/unreadable")
    return _write_raw_layer(spark, src.in_country(records, country_code), out)


def latest_station_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of each station chosen from all its landings (latest status update, then landing time, then fetch)."""
    return StationLayers(spark, source_dir).latest.select(*RAW_COLUMNS)


def select_core_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected source fields, their clean names, and whether and with which type the landed schema has them."""
    layers = StationLayers(spark, source_dir)
    return src.core_field_report(spark, spark.read.parquet(layers.path("poi_landings")).schema)


# ---- cleaning ------------------------------------------------------------------------------

def standardize_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical county of each station's raw state text through the fixed dictionary."""
    latest = StationLayers(spark, source_dir).latest
    return latest.select("station_id", "state", county_of(F.col("state")).alias("county"))


def geocode_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many current stations still lack a county, city or postal code after the dictionary."""
    return cleaning.geocode_backlog(StationLayers(spark, source_dir).latest)


def reverse_geocode_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest gazetteer place (10 km) for stations with a gap, and the filled county, city and postal code."""
    layers = StationLayers(spark, source_dir)
    return cleaning.reverse_geocode_fill(layers.latest, layers.gazetteer)


def _parse_tariff(spark, source_dir, compat):
    latest = StationLayers(spark, source_dir).latest.select("station_id", "usage_cost")
    return with_tariff(latest, "usage_cost", compat=compat).select("station_id", *TARIFF_COLUMNS)


def parse_tariff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tariff flags, prices, fee marker and note parsed from each station's free-text tariff."""
    return _parse_tariff(spark, source_dir, compat=False)


def parse_tariff_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tariff parse in compatibility mode (a zero ending any price counts as free)."""
    return _parse_tariff(spark, source_dir, compat=True)


def _normalize_operator(spark, source_dir, compat):
    latest = StationLayers(spark, source_dir).latest
    return latest.select(
        "station_id",
        F.col("operator").alias("raw_title"),
        operator_of(F.col("operator"), compat=compat).alias("operator"),
        tesla_type_of(F.col("operator"), compat=compat).alias("tesla_type"),
    )


def normalize_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised operator name and Tesla network type from each station's raw operator title."""
    return _normalize_operator(spark, source_dir, compat=False)


def normalize_operator_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operator normalisation in compatibility mode (dots removed first, no Tesla type)."""
    return _normalize_operator(spark, source_dir, compat=True)


def clean_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole cleaning run: one row per station with a resolved county. Returns the written layer;
    connectors, validation report and CSV exports are written beside it."""
    return spark.read.parquet(run_cleaning(spark, source_dir)["stations"])


def clean_stations_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned stations layer with the compatibility-mode tariff and operator rules."""
    return StationLayers(spark, source_dir).cleaned(compat=True)


def run_cleaning(spark: SparkSession, source_dir: str, out: str | None = None) -> dict[str, str]:
    """The whole cleaning run: writes the cleaned stations, the connector table, the validation
    report with the quality score, and CSV exports of both tables. Returns the written paths."""
    layers = StationLayers(spark, source_dir)
    out = out or run_folder(spark, "cleaning")
    paths = {name: f"{out}/{name}" for name in ("stations", "connections", "validation", "stations_csv", "connections_csv")}
    # the landings are folded once: all outputs come from the stored current versions
    layers.latest = stored(layers.latest, "current_versions")
    tables.write_parquet(layers.clean, paths["stations"])
    clean = layers.clean = spark.read.parquet(paths["stations"])
    tables.write_parquet(layers.connections, paths["connections"])
    conns = spark.read.parquet(paths["connections"])
    report = quality.validation_report(layers.latest, clean, conns)
    tables.write_parquet(report.withColumn("quality_score", quality.quality_score()), paths["validation"])
    tables.write_csv(clean, paths["stations_csv"])
    tables.write_csv(conns, paths["connections_csv"])
    return paths


def explode_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per connector of each cleaned station's current version."""
    return StationLayers(spark, source_dir).connections


def county_resolution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations per resulting county and how the county was resolved (dictionary, gazetteer, unresolved)."""
    return cleaning.county_resolution_summary(StationLayers(spark, source_dir).resolved)


def tariff_text_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct tariff text with its station count and parse, for reviewing the parser."""
    return cleaning.tariff_text_catalog(StationLayers(spark, source_dir).latest)


def operator_alias_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw operator title with its normalised name, Tesla type and station count."""
    return cleaning.operator_alias_catalog(StationLayers(spark, source_dir).latest)


def station_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pricing model, location type, payment method, accessibility, opening hours, pricing flags and status label per cleaned station."""
    return dashboards.station_attributes(StationLayers(spark, source_dir).clean)


def export_cleaned_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes cleaned stations and connectors as headered CSV and returns the stations file read
    back with the cleaned types (an exact round trip)."""
    layers = StationLayers(spark, source_dir)
    out = run_folder(spark, "export_cleaned_csv")
    tables.write_csv(layers.clean, f"{out}/stations")
    tables.write_csv(layers.connections, f"{out}/connections")
    return tables.read_csv(spark, f"{out}/stations", layers.clean.schema).select(*CLEAN_COLUMNS)


# ---- loading -------------------------------------------------------------------------------

def write_stations_table(spark: SparkSession, source_dir: str, load_time=None) -> str:
    """Loads cleaned stations into a new stations table (rejects written beside it), checks the stored
    table and returns its path. The cleaned layer is written once and both the table and the rejects
    are split from that copy."""
    layers = StationLayers(spark, source_dir, load_time=load_time)
    out = run_folder(spark, "stations")
    tables.write_parquet(layers.clean, f"{out}/cleaned")
    result = loading.conform_stations(spark.read.parquet(f"{out}/cleaned"), load_time=load_time)
    tables.write_parquet(result.accepted, f"{out}/table")
    tables.write_parquet(result.rejects, f"{out}/rejects")
    check = loading.verify_load(spark.read.parquet(f"{out}/table")).first()
    log.info("stations table %s: %s", out, check.asDict())
    return f"{out}/table"


def load_cleaned_stations(spark: SparkSession, source_dir: str, load_time=None) -> DataFrame:
    """Loads cleaned stations into a new, checked stations table and returns it."""
    return spark.read.parquet(write_stations_table(spark, source_dir, load_time))


def load_station_csv(spark: SparkSession, source_dir: str, load_time=None, stations_table: str | None = None) -> DataFrame:
    """Appends the stations of cleaned CSV exports, read from their text cells, to ``stations_table`` (by
    default a new one) and returns them. Rows that can't be loaded, among them stations that the
    table already has, are written to the rejects beside the staged rows."""
    rows = spark.read.schema(STATION_CSV_ROWS_DDL).parquet(f"{source_dir.rstrip('/')}/station_csv_rows.parquet")
    result = loading.load_station_csv(rows, load_time=load_time)
    out = run_folder(spark, "stations_from_csv")
    tables.write_parquet(result.accepted, f"{out}/accepted")
    tables.write_parquet(result.rejects, f"{out}/rejects")
    accepted = spark.read.parquet(f"{out}/accepted")
    if stations_table:
        known = spark.read.parquet(stations_table).select("station_id")
        tables.write_parquet(accepted.join(known, "station_id", "left_semi"), f"{out}/already_stored")
        tables.write_parquet(accepted.join(known, "station_id", "left_anti").select(*STATIONS_COLUMNS), f"{out}/new")
        accepted = spark.read.parquet(f"{out}/new")
    table = stations_table or f"{out}/table"
    tables.append_stations(accepted, table)
    log.info("stations table %s: %s", table, loading.verify_load(spark.read.parquet(table)).first().asDict())
    return accepted


def import_station_exports(spark: SparkSession, source_dir: str, stations_table: str, load_time=None) -> DataFrame:
    """Merges cleaned CSV export files, the ``*.csv`` files in ``source_dir``, into a stored stations table in
    order of their names. Writes the merged table as a new version, rejected lines beside it, and
    returns it."""
    cells = tables.read_export_cells(spark, f"{source_dir.rstrip('/')}/*.csv")
    out = run_folder(spark, "station_exports")
    result = loading.load_station_csv(cells, load_time=load_time, per_file=True)
    tables.write_parquet(result.accepted, f"{out}/accepted")
    tables.write_parquet(result.rejects, f"{out}/rejects")
    tables.write_parquet(loading.merge_files(spark.read.parquet(stations_table), spark.read.parquet(f"{out}/accepted")), f"{out}/table")
    merged = spark.read.parquet(f"{out}/table")
    log.info("stations table %s: %s", out, loading.verify_load(merged).first().asDict())
    return merged


def upsert_stations(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_UPSERT_CUTOFF, load_time=None) -> DataFrame:
    """Stations table built from landings before ``cutoff``, merged with a batch built from the
    landings at or after it. Both sides are written first, as a stored table and a staged
    batch would be; the merged table is written as a new version and returned."""
    layers = StationLayers(spark, source_dir)
    t = F.lit(cutoff).cast("timestamp")
    load_time = load_time if load_time is not None else spark.range(1).select(F.current_timestamp()).first()[0]
    out = run_folder(spark, "stations_upsert")
    for name, cond in (("target", F.col("landed_at") < t), ("batch", F.col("landed_at") >= t)):
        side = StationLayers(spark, source_dir, load_time=load_time, landings=layers.landings.where(cond)).stations
        tables.write_parquet(side, f"{out}/{name}")
    merged, rejects = loading.upsert_stations(spark.read.parquet(f"{out}/target"), spark.read.parquet(f"{out}/batch"))
    tables.write_parquet(merged, f"{out}/table")
    tables.write_parquet(rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/table")


def verify_load(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Post-load check of a stored stations table, by default a freshly loaded one: rows, rows without
    coordinates, duplicate keys."""
    return loading.verify_load(spark.read.parquet(stations_table) if stations_table else load_cleaned_stations(spark, source_dir))


# ---- reports over the stations table --------------------------------------------------------

def _stations(spark, source_dir, stations_table=None):
    """The stored stations table, if its path is given, or the one that the landings lead to."""
    return spark.read.parquet(stations_table) if stations_table else StationLayers(spark, source_dir).stations


def status_counts(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Stations per operational status in the stations table."""
    return reports.status_counts(_stations(spark, source_dir, stations_table))


def top_cities(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """The five cities with the most stations."""
    return reports.top_cities(_stations(spark, source_dir, stations_table))


def operator_market_share(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Station count and percent share of all stations per operator."""
    return reports.operator_market_share(_stations(spark, source_dir, stations_table))


def avg_ac_price_by_operator(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Mean AC price per kWh per operator over paid stations that state one."""
    return reports.avg_ac_price_by_operator(_stations(spark, source_dir, stations_table))


def stations_added_monthly(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Stations added per calendar month of creation."""
    return reports.stations_added_monthly(_stations(spark, source_dir, stations_table))


def charging_points_distribution(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Number of stations per charging-point count."""
    return reports.charging_points_distribution(_stations(spark, source_dir, stations_table))


def county_share_per_mille(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Stations per county and their share of all stations per thousand."""
    return reports.county_share_per_mille(_stations(spark, source_dir, stations_table))


def pricing_model_analysis(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Operational stations by pricing model and location type with counts, averages and market share."""
    return reports.pricing_model_analysis(_stations(spark, source_dir, stations_table))


def operator_pricing_strategy(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Pricing mix, average price and price spread of operators with at least five operational stations."""
    return reports.operator_pricing_strategy(_stations(spark, source_dir, stations_table))


def city_price_competition(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """AC price spread and competition level in cities with at least three priced operational stations."""
    return reports.city_price_competition(_stations(spark, source_dir, stations_table))


def data_issue_audit(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Stations with a data problem, labelled by the first rule that applies."""
    return reports.data_issue_audit(_stations(spark, source_dir, stations_table))


def station_density_per_area(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Stations per 1,000 km² of each county, to find underserved ones."""
    areas = spark.read.parquet(f"{source_dir.rstrip('/')}/county_areas.parquet")
    return dashboards.station_density(_stations(spark, source_dir, stations_table), areas)


def publish_reports(spark: SparkSession, source_dir: str, stations_table: str | None = None, out: str | None = None) -> DataFrame:
    """Runs every report on one stored stations table, writes each under its name below ``out`` and
    returns their row counts. Without ``stations_table`` the landings are cleaned and loaded first,
    once for all reports. A second run into the same folder replaces the results."""
    stations_table = stations_table or write_stations_table(spark, source_dir)
    out = out or run_folder(spark, "reports")
    counts = []
    for report in PUBLISHED_REPORTS:
        name = report.__name__
        tables.write_parquet(report(spark, source_dir, stations_table=stations_table), f"{out}/{name}", mode="overwrite")
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "report string, row_count long")


# ---- connectors ----------------------------------------------------------------------------

def _conns(spark, source_dir):
    return StationLayers(spark, source_dir).connections


def connection_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row overview of connectors: counts, power range, operational and fast-charge shares, quantities."""
    return conn_ops.connection_overview(_conns(spark, source_dir))


def connection_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connector statistics per connector type and charging level."""
    return conn_ops.connection_type_summary(_conns(spark, source_dir))


def station_connection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station: connectors, total quantity, maximum power, connector types in list order, all operational."""
    return conn_ops.station_connection_summary(StationLayers(spark, source_dir).connection_lists)


def power_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connector statistics per power band from slow to ultra-rapid, empty bands included."""
    return conn_ops.power_band_summary(_conns(spark, source_dir))


def top_connection_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most common connector types with their share of all connectors."""
    return conn_ops.top_connection_types(_conns(spark, source_dir))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min, quartiles and max of connector power and quantity."""
    return profiling.describe_numeric(_conns(spark, source_dir))


# ---- dashboards ----------------------------------------------------------------------------

def _clean(spark, source_dir, cleaned_table=None, selection=None):
    """Cleaned stations, stored ones if a path is given, restricted to the chosen members of each
    dashboard filter."""
    clean = spark.read.parquet(cleaned_table) if cleaned_table else StationLayers(spark, source_dir).clean
    return dashboards.filter_members(dashboards.with_attributes(clean), selection).select(*CLEAN_COLUMNS) if selection else clean


def capacity_by_year(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Charging points and stations added per creation year."""
    return dashboards.capacity_by_year(_clean(spark, source_dir, cleaned_table, selection))


def capacity_trend(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Least-squares trend line through the yearly points and stations added."""
    return dashboards.capacity_trend(dashboards.capacity_by_year(_clean(spark, source_dir, cleaned_table, selection)))


def status_distribution(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Stations per labelled operational status."""
    return dashboards.status_distribution(_clean(spark, source_dir, cleaned_table, selection))


def operator_scorecard(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Stations and mean charging points per status and operator."""
    return dashboards.operator_scorecard(_clean(spark, source_dir, cleaned_table, selection))


def growth_timeline(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Stations per creation month, with one row for stations without a creation date."""
    return dashboards.growth_timeline(_clean(spark, source_dir, cleaned_table, selection))


def cumulative_growth(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Running total of stations by creation month."""
    return dashboards.cumulative_growth(dashboards.growth_timeline(_clean(spark, source_dir, cleaned_table, selection)))


def postal_code_coverage(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Stations, mean position and county per postal code and city, for coverage maps."""
    return dashboards.postal_code_coverage(_clean(spark, source_dir, cleaned_table, selection))


def kpi_total_stations(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Headline number of cleaned stations."""
    return dashboards.kpi_total_stations(_clean(spark, source_dir, cleaned_table, selection))


def kpi_avg_accessibility(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Headline mean accessibility score."""
    return dashboards.kpi_avg_accessibility(_clean(spark, source_dir, cleaned_table, selection))


def membership_share(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Fraction of cleaned stations that require a membership."""
    return dashboards.membership_share(_clean(spark, source_dir, cleaned_table, selection))


def payment_method_by_operator(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Stations per operator and payment method, operators ranked by their total."""
    return dashboards.payment_method_by_operator(_clean(spark, source_dir, cleaned_table, selection))


def availability_centroids(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Mean position of stations per opening-hours class."""
    return dashboards.availability_centroids(_clean(spark, source_dir, cleaned_table, selection))


def ac_price_histogram(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """AC price histogram in bins of 28.3 HUF, empty inner bins included."""
    return dashboards.ac_price_histogram(_clean(spark, source_dir, cleaned_table, selection))


def cross_filtered_growth(
    spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None,
    marks: list[tuple[str | None, str | None]] | None = None,
) -> DataFrame:
    """Monthly growth of the stations in the selected (status, operator) ``marks``, by default the three largest."""
    chosen = None if marks is None else spark.createDataFrame(marks, "status string, operator string")
    return dashboards.cross_filtered_growth(_clean(spark, source_dir, cleaned_table, selection), chosen)


def county_filtered_kpis(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """The headline KPIs computed for each county taken alone."""
    return dashboards.county_filtered_kpis(_clean(spark, source_dir, cleaned_table, selection))


def operator_growth_monthly(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """New stations per operator and creation month with the operator's running total."""
    return dashboards.operator_growth_monthly(_clean(spark, source_dir, cleaned_table, selection))


def dashboard_selection_totals(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Station, charging-point, accessibility and membership totals per combination of the dashboard filters."""
    return dashboards.selection_totals(_clean(spark, source_dir, cleaned_table), selection)


def network_snapshots_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations, prices, accessibility and market share per operator, as known at each month's end."""
    layers = StationLayers(spark, source_dir)
    return snapshots.network_snapshots(layers.raw_flat, layers.gazetteer)


def connector_availability_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of working connectors per connector type at each month's end, to see which types fail and when."""
    layers = StationLayers(spark, source_dir)
    return snapshots.connector_availability(src.connector_lists(layers.landings, layers.path("connector_landings")))


def operator_price_index_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly AC price index of each operator, chained over the stations that it had in both months."""
    layers = StationLayers(spark, source_dir)
    return snapshots.operator_price_index_monthly(layers.raw_flat, layers.gazetteer)


# ---- quality and profiling -----------------------------------------------------------------

def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts comparing the raw, cleaned and connector layers."""
    layers = StationLayers(spark, source_dir)
    return quality.validation_report(layers.latest, layers.clean, layers.connections)


def data_quality_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted data-quality score out of 100."""
    return quality.data_quality_score(validation_report(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and missing values per column of the current raw records."""
    return profiling.null_profile(StationLayers(spark, source_dir).latest.select(*RAW_COLUMNS))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency and share of each value of the profiled categorical fields."""
    layers = StationLayers(spark, source_dir)
    connectors = ["connection_type_title", "level_title", "current_type_title"]
    return profiling.value_counts([(layers.latest, ["state"]), (layers.clean, ["operator"]), (layers.connections, connectors)])


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct values, and whether NULL occurs, for key fields before and after cleaning."""
    layers = StationLayers(spark, source_dir)
    raw = profiling.distinct_profile(layers.latest, {"raw_state": "state", "raw_city": "city", "raw_operator": "operator"})
    clean = profiling.distinct_profile(
        layers.clean,
        {"county": "county", "city": "city", "postal_code": "postal_code", "operator": "operator", "usage_cost": "usage_cost"},
    )
    return raw.unionByName(clean)


def price_statistics(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Count, min, max, mean and exact median of each parsed price kind."""
    return profiling.price_statistics(_clean(spark, source_dir, cleaned_table, selection))


def pricing_summary(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """One-row summary of tariff parsing outcomes and AC/DC price counts and means."""
    return profiling.pricing_summary(_clean(spark, source_dir, cleaned_table, selection))


def priced_sample(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """The first ten stations by id whose tariff is not free, restricted or unspecified."""
    return profiling.priced_sample(_clean(spark, source_dir, cleaned_table, selection))


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct counts of high-cardinality fields over the whole landing history."""
    landings = StationLayers(spark, source_dir).landings
    dims = {
        "ID": F.col("ID"),
        "UUID": F.col("UUID"),
        "usage_cost": F.col("UsageCost"),
        "town": F.col("AddressInfo.Town"),
        "postcode": F.col("AddressInfo.Postcode"),
        "operator_title": F.col("OperatorInfo.Title"),
    }
    return profiling.approx_distinct_profile(landings, dims)


def approx_price_quantiles(spark: SparkSession, source_dir: str, cleaned_table: str | None = None, selection: Selection = None) -> DataFrame:
    """Approximate AC price quantiles with a bounded rank error."""
    return profiling.approx_quantiles(_clean(spark, source_dir, cleaned_table, selection), "ac_price_huf_kwh")


# ---- landing audits and history ------------------------------------------------------------

def landing_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fetch's landed records against the fetch manifest, with a state."""
    layers = StationLayers(spark, source_dir)
    return audits.landing_completeness(layers.landings, layers.fetch_runs)


def landing_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late records land after their fetch completed, per fetch."""
    layers = StationLayers(spark, source_dir)
    return audits.landing_lateness(layers.landings, layers.fetch_runs)


def station_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields that changed between consecutive landed versions of each station."""
    return history.station_change_log(StationLayers(spark, source_dir).versions)


def station_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each station's distinct consecutive states."""
    return history.station_history_scd2(StationLayers(spark, source_dir).versions)


def price_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change of a station's parsed AC, DC or per-minute price between its landed versions."""
    return history.price_change_log(StationLayers(spark, source_dir).versions)


def station_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start, end and number of reports of each station's outages, by its status reports."""
    return outages.station_outages(outages.status_reports(StationLayers(spark, source_dir).raw_flat))


# ---- spatial -------------------------------------------------------------------------------

def nearest_stations(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """The ten nearest operational stations with a stated tariff to each of two fixed points."""
    return spatial.nearest_stations(_stations(spark, source_dir, stations_table))


def nearest_stations_compat(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Nearest-station report ranked by planar degrees and reported in Web-Mercator km."""
    return spatial.nearest_stations(_stations(spark, source_dir, stations_table), compat=True)


def nearest_stations_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest operational stations with a stated tariff to every gazetteer place."""
    layers = StationLayers(spark, source_dir)
    return spatial.nearest_stations_batch(layers.stations, layers.gazetteer)


def uncovered_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gazetteer places farther than 50 km from any operational station."""
    layers = StationLayers(spark, source_dir)
    return spatial.uncovered_places(layers.stations, layers.gazetteer)


def city_coverage_hull(spark: SparkSession, source_dir: str, stations_table: str | None = None) -> DataFrame:
    """Convex hull of each city's operational stations."""
    return spatial.city_coverage_hull(_stations(spark, source_dir, stations_table))


def expansion_sites(spark: SparkSession, source_dir: str, stations_table: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` places to build at next, each the farthest from any operational station or earlier choice."""
    return spatial.expansion_sites(_stations(spark, source_dir, stations_table), StationLayers(spark, source_dir).gazetteer, k)


PUBLISHED_REPORTS = [
    status_counts, top_cities, operator_market_share, avg_ac_price_by_operator, stations_added_monthly,
    charging_points_distribution, county_share_per_mille, data_issue_audit, nearest_stations, city_coverage_hull,
    pricing_model_analysis, operator_pricing_strategy, city_price_competition,
]


# ---- streaming -----------------------------------------------------------------------------

def landing_glob(source_dir: str) -> str:
    """Landing files of the folder: ``poi_landings.parquet`` and any later ``poi_landings*``
    files, picked up incrementally by the file stream source."""
    return f"{source_dir.rstrip('/')}/poi_landings*.parquet"


def stream_upsert_stations(spark: SparkSession, source_dir: str, load_time=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the station stream over everything landed so far and returns the resulting table."""
    from chargebase.streaming import station_stream

    layers = StationLayers(spark, source_dir)
    out = run_folder(spark, "stations_stream")
    query = station_stream.start_station_stream(
        spark, landing_glob(source_dir), layers.gazetteer, f"{out}/table", f"{out}/checkpoints",
        load_time=load_time, max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return station_stream.read_stations_table(spark, f"{out}/table")


def stream_new_stations_monthly(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the first-seen stream over everything landed so far and returns stations first seen
    per UTC month."""
    from chargebase.streaming import monthly

    out = run_folder(spark, "first_seen_stream")
    q = monthly.start_first_seen_stream(spark, landing_glob(source_dir), out, f"{out}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return monthly.read_monthly(spark, out)
