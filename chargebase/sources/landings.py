"""Landed station records: declared-schema scan, flat raw layer, repeats and versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chargebase.operators.sizing import is_bounded
from chargebase.schemas import CONNECTOR_LANDINGS_DDL, FETCH_RUNS_DDL, GAZETTEER_DDL, POI_LANDINGS_DDL
from chargebase.session import stored

# Expected source paths of the landed record and their clean names, in output order.
CORE_FIELDS = [
    ("ID", "station_id"),
    ("AddressInfo.Latitude", "latitude"),
    ("AddressInfo.Longitude", "longitude"),
    ("AddressInfo.Town", "city"),
    ("AddressInfo.StateOrProvince", "state"),
    ("AddressInfo.Postcode", "postal_code"),
    ("AddressInfo.Country.Title", "country"),
    ("AddressInfo.AccessComments", "access_comments"),
    ("Connections", "connections"),
    ("NumberOfPoints", "num_charging_points"),
    ("StatusType.IsOperational", "is_operational"),
    ("DateLastVerified", "last_verified_date"),
    ("DateCreated", "creation_date"),
    ("UsageCost", "usage_cost"),
    ("UsageType.IsPayAtLocation", "is_pay_at_location"),
    ("UsageType.IsMembershipRequired", "is_membership_required"),
    ("OperatorInfo.Title", "operator"),
]

# Flat raw layer: clean name -> source path.
RAW_FIELD_PATHS = {
    "station_id": "ID",
    "uuid": "UUID",
    "fetch_id": "fetch_id",
    "landed_at": "landed_at",
    "latitude": "AddressInfo.Latitude",
    "longitude": "AddressInfo.Longitude",
    "city": "AddressInfo.Town",
    "state": "AddressInfo.StateOrProvince",
    "postal_code": "AddressInfo.Postcode",
    "country": "AddressInfo.Country.Title",
    "access_comments": "AddressInfo.AccessComments",
    "num_charging_points": "NumberOfPoints",
    "is_operational": "StatusType.IsOperational",
    "last_verified_date": "DateLastVerified",
    "creation_date": "DateCreated",
    "status_updated": "DateLastStatusUpdate",
    "usage_cost": "UsageCost",
    "is_pay_at_location": "UsageType.IsPayAtLocation",
    "is_membership_required": "UsageType.IsMembershipRequired",
    "operator": "OperatorInfo.Title",
}


def read_poi_landings(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed records with the declared nested schema; a type change fails the read."""
    return spark.read.schema(POI_LANDINGS_DDL).parquet(path)


def read_poi_json(spark: SparkSession, path: str, country_code: str | None = None, multi_line: bool = False) -> DataFrame:
    """Scan station records landed as JSON (JSON Lines by default; ``multi_line`` for files
    holding one JSON array or pretty-printed objects, which cannot be split) with the declared
    nested schema, optionally keeping one country by its ISO code (case-insensitive)."""
    return in_country(spark.read.schema(POI_LANDINGS_DDL).option("multiLine", multi_line).option("mode", "FAILFAST").json(path), country_code)


def in_country(landings: DataFrame, country_code: str | None) -> DataFrame:
    """The records of one country by its ISO code, in any case, or all without one."""
    return landings.where(F.upper("AddressInfo.Country.ISOCode") == country_code.upper()) if country_code else landings


def read_json_responses(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records, unreadable) of files that each hold one response: a JSON array of records, read with
    the declared nested schema. ``unreadable`` has the file name and text of what isn't valid JSON."""
    schema = f"{POI_LANDINGS_DDL}, _unreadable STRING"
    options = {"multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable"}
    # parsed once: both results come from the stored rows
    rows = stored(spark.read.schema(schema).options(**options).json(path).withColumn("source_file", F.input_file_name()), "json_responses")
    readable = rows.where(F.col("_unreadable").isNull()).drop("_unreadable", "source_file")
    return readable, rows.where(F.col("_unreadable").isNotNull()).select("source_file", F.col("_unreadable").alias("text"))


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GAZETTEER_DDL).parquet(path)


def read_fetch_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FETCH_RUNS_DDL).parquet(path)


def connector_lists(landings: DataFrame, connector_path: str) -> DataFrame:
    """The connector list of every landed version: those of station records, and those at ``connector_path``
    that landed alone (``connectors_only``)."""
    alone = landings.sparkSession.read.schema(CONNECTOR_LANDINGS_DDL).parquet(connector_path)
    columns = [F.col("ID").alias("station_id"), "fetch_id", "landed_at", F.col("DateLastStatusUpdate").alias("status_updated"), F.col("Connections").alias("connections")]
    return landings.select(*columns, F.lit(False).alias("connectors_only")).unionByName(alone.select(*columns, F.lit(True).alias("connectors_only")))


def _path_column(path: str) -> Column:
    """Null-safe nested field access: a NULL parent struct yields NULL."""
    parts = path.split(".")
    col = F.col(parts[0])
    for part in parts[1:]:
        col = col.getField(part)
    return col


def flatten_raw(landings: DataFrame, keep_connections: bool = True) -> DataFrame:
    """Flat raw layer: the wanted fields by path under their clean names, values unchanged.
    The connector list stays nested in ``connections``."""
    cols = [_path_column(path).alias(name) for name, path in RAW_FIELD_PATHS.items()]
    if keep_connections:
        cols.append(F.col("Connections").alias("connections"))
    return landings.select(*cols)


def _lookup_type(schema: StructType, path: str):
    dtype = schema
    for part in path.split("."):
        if isinstance(dtype, ArrayType):
            dtype = dtype.elementType
        if not isinstance(dtype, StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    return dtype


def missing_core_fields(schema: StructType) -> list[str]:
    """Expected source paths that a landed schema lacks (case-sensitive)."""
    return [path for path, _ in CORE_FIELDS if _lookup_type(schema, path) is None]


def core_field_report(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per expected path: clean name, whether the schema has it, and its type name."""
    rows = []
    for path, name in CORE_FIELDS:
        dtype = _lookup_type(schema, path)
        rows.append((path, name, dtype is not None, dtype.simpleString() if dtype is not None else None))
    return spark.createDataFrame(rows, "source_path string, clean_name string, present boolean, source_type string")


def split_null_ids(landings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records with an ID, quarantined records without one)."""
    return landings.where(F.col("ID").isNotNull()), landings.where(F.col("ID").isNull())


def distinct_landings(raw: DataFrame) -> DataFrame:
    """One row per (station_id, fetch_id): a record written twice counts once. Rows equal in
    these two keys are copies, so keeping any one of them is exact.

    Few records are written twice, so the keys alone are counted first, and only the records whose
    key repeats are sorted and shuffled; the others stay where they are. Where too many keys repeat
    to broadcast them, all records are."""
    key = ["station_id", "fetch_id"]
    landed = raw.where(F.col("station_id").isNotNull())
    repeated = landed.groupBy(*key).count().where("count > 1").select(F.col("station_id").alias("_station_id"), F.col("fetch_id").alias("_fetch_id"))
    if not is_bounded(repeated):
        return landed.dropDuplicates(key)
    same = (F.col("station_id") == F.col("_station_id")) & F.col("fetch_id").eqNullSafe(F.col("_fetch_id"))
    once, again = (landed.join(F.broadcast(repeated), same, how) for how in ("left_anti", "left_semi"))
    return once.unionByName(again.dropDuplicates(key))


def status_updated_micros(status_updated: Column) -> Column:
    """Status-update time as epoch microseconds; NULL or unparseable text sorts before any time."""
    return F.coalesce(F.unix_micros(F.try_to_timestamp(status_updated)), F.lit(-(2**63)).cast("long"))


def version_order(df: DataFrame) -> Column:
    """Ordering key of versions of one station: status-update time, then landing time, then fetch."""
    return F.struct(
        status_updated_micros(F.col("status_updated")).alias("status_us"),
        F.unix_micros(F.col("landed_at")).alias("landed_us"),
        F.col("fetch_id").alias("fetch_id"),
    )


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per station: its version with the latest status update (ties to the later landing,
    then the larger fetch id). Late rows, replays and repeats never replace a newer version.

    A single grouped max_by: partial aggregation before the shuffle keeps a station with very
    many landings from concentrating rows in one task."""
    cols = [c for c in raw.columns if c != "station_id"]
    latest = (
        raw.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.max_by(F.struct(*cols), version_order(raw)).alias("v"))
    )
    return latest.select("station_id", *[F.col("v").getField(c).alias(c) for c in cols])


def attach_connections(stations: DataFrame, raw: DataFrame) -> DataFrame:
    """(station_id, connections) of each station's chosen version, matched on (station_id,
    fetch_id). ``stations`` must carry the version's ``fetch_id``. Copies of one landing are
    identical, so one copy per key is kept; the connector lists never pass through the
    per-station version fold."""
    keys = stations.select("station_id", "fetch_id")
    lists = raw.select("station_id", "fetch_id", "connections").join(keys, ["station_id", "fetch_id"], "left_semi")
    return lists.dropDuplicates(["station_id", "fetch_id"]).select("station_id", "connections")
