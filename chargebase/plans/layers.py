"""Lazily built layers shared by the jobs of one run.

Each property builds its DataFrame once per ``StationLayers`` object, so a job that needs the
cleaned stations and the connectors reuses one plan fragment and Spark can reuse the same
exchange instead of re-reading and re-shuffling the landings."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargebase.operators import cleaning, connections, loading
from chargebase.sources import landings as src


class StationLayers:
    """Landed tables in ``source_dir`` (``<name>.parquet``) and the layers derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str, load_time=None, landings: DataFrame | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.load_time = load_time
        self._landings = landings

    def path(self, table: str) -> str:
        return f"{self.source_dir}/{table}.parquet"

    @cached_property
    def landings(self) -> DataFrame:
        if self._landings is not None:
            return self._landings
        return src.read_poi_landings(self.spark, self.path("poi_landings"))

    @cached_property
    def gazetteer(self) -> DataFrame:
        return src.read_gazetteer(self.spark, self.path("gazetteer"))

    @cached_property
    def fetch_runs(self) -> DataFrame:
        return src.read_fetch_runs(self.spark, self.path("fetch_runs"))

    @cached_property
    def raw(self) -> DataFrame:
        """Flat raw layer, one row per landed row (repeats included), connectors nested."""
        return src.flatten_raw(self.landings)

    @cached_property
    def raw_flat(self) -> DataFrame:
        """Flat raw layer without the connector lists (what the per-station fold needs)."""
        return src.flatten_raw(self.landings, keep_connections=False)

    @cached_property
    def versions(self) -> DataFrame:
        """One row per (station, fetch)."""
        return src.distinct_landings(self.raw)

    @cached_property
    def latest(self) -> DataFrame:
        """Current version of each station (flat fields; the version is identified by fetch_id)."""
        return src.latest_versions(self.raw_flat)

    @cached_property
    def resolved(self) -> DataFrame:
        return cleaning.resolve_geography(self.latest, self.gazetteer)

    def cleaned(self, compat: bool = False) -> DataFrame:
        return cleaning.clean_resolved(self.resolved, compat=compat)

    @cached_property
    def clean(self) -> DataFrame:
        return self.cleaned()

    @cached_property
    def connection_lists(self) -> DataFrame:
        """(station_id, connections) of the current version of each cleaned station."""
        versions = self.latest.select("station_id", "fetch_id").join(self.clean.select("station_id"), "station_id", "left_semi")
        return src.attach_connections(versions, self.raw)

    @cached_property
    def connections(self) -> DataFrame:
        """One row per connector of each cleaned station."""
        return connections.explode_connections(self.connection_lists)

    @cached_property
    def stations_load(self) -> loading.LoadResult:
        return loading.conform_stations(self.clean, load_time=self.load_time)

    @cached_property
    def stations(self) -> DataFrame:
        """The stations table as loaded from the cleaned layer (accepted rows)."""
        return self.stations_load.accepted

