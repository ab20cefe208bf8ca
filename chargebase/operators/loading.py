"""Loading into the stations table: storage types, defaults, constraints, rejects, upsert and
the post-load check."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargebase.functions.geo import location_point
from chargebase.schemas import CLEAN_COLUMNS, STATIONS_COLUMNS, UPSERT_OVERWRITE_COLUMNS

COORDINATE_TYPE = "decimal(12,8)"
PRICE_TYPE = "decimal(6,2)"
PRICE_COLUMNS = ("ac_price_huf_kwh", "dc_price_huf_kwh", "time_based_price_huf_min")
DEFAULT_FALSE_FLAGS = ("is_operational", "is_pay_at_location", "is_membership_required")
ALWAYS_FALSE_WHEN_NULL = ("is_free", "is_paid_unspecified", "is_inaccessible")

# Maximum text lengths of the table's character columns.
TEXT_LIMITS = {"city": 100, "county": 100, "operator": 100, "country": 50, "postal_code": 20}

# Cell values read as missing in CSV exports.
CSV_NULL_MARKERS = ("", "nan", "NaN", "NA", "N/A", "None", "null")
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


@dataclass
class LoadResult:
    """Accepted rows (the table) and rejected rows with the broken constraint in ``reject_reason``."""

    accepted: DataFrame
    rejects: DataFrame


def _load_time(load_time) -> Column:
    if load_time is None:
        return F.current_timestamp()
    return F.lit(load_time).cast("timestamp")


def constraint_violation() -> Column:
    """First broken table constraint of a typed row, NULL when it satisfies all of them."""
    reason = None
    checks = [(F.length(F.col(c)) > limit, f"{c} longer than {limit} characters") for c, limit in TEXT_LIMITS.items()]
    checks += [
        (F.col(f"_src_{c}").isNotNull() & F.col(c).isNull(), f"{c} does not fit {t}")
        for c, t in [("latitude", COORDINATE_TYPE), ("longitude", COORDINATE_TYPE)] + [(p, PRICE_TYPE) for p in PRICE_COLUMNS]
    ]
    for cond, text in checks:
        reason = (F.when if reason is None else reason.when)(F.coalesce(cond, F.lit(False)), F.lit(text))
    return reason


def typed_for_table(df: DataFrame, load_time) -> DataFrame:
    """Casts to storage types (remembering sources to detect overflow) and applies defaults."""
    cols = []
    for name in CLEAN_COLUMNS:
        c = F.col(name)
        if name in ("latitude", "longitude"):
            cols += [c.try_cast(COORDINATE_TYPE).alias(name), c.alias(f"_src_{name}")]
        elif name in PRICE_COLUMNS:
            cols += [c.try_cast(PRICE_TYPE).alias(name), c.alias(f"_src_{name}")]
        elif name in DEFAULT_FALSE_FLAGS or name in ALWAYS_FALSE_WHEN_NULL:
            cols.append(F.coalesce(c, F.lit(False)).alias(name))
        else:
            cols.append(c)
    extra = [c for c in df.columns if c.startswith("_meta_")]  # carried through for rejects and keys
    typed = df.select(*cols, *extra)
    return typed.withColumn("location_point", location_point(F.col("longitude"), F.col("latitude"))).withColumn(
        "created_at", _load_time(load_time)
    )


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, produced by ``inline`` of a one-element array. Filters on the result cannot
    be pushed beneath it, so a split into accepted and rejected rows tests values already
    computed instead of re-evaluating the cleaning expressions inside the filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def conform_stations(clean: DataFrame, load_time=None) -> LoadResult:
    """Cleaned stations -> stations table rows. Rows without coordinates are dropped; NULL flags
    become false; coordinates and prices take their decimal types (rounded half up); rows that
    break a length or precision constraint go to the rejects."""
    has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    typed = computed_once(typed_for_table(clean.where(has_coords), load_time).withColumn("reject_reason", constraint_violation()))
    accepted = typed.where(F.col("reject_reason").isNull()).select(*STATIONS_COLUMNS)
    rejected = typed.where(F.col("reject_reason").isNotNull()).select(*STATIONS_COLUMNS, "reject_reason")
    no_coords = clean.where(~has_coords).select(
        *[F.col(c) for c in CLEAN_COLUMNS], F.lit("missing coordinates").alias("reject_reason")
    )
    rejects = rejected.select(*CLEAN_COLUMNS, "reject_reason").unionByName(no_coords, allowMissingColumns=True)
    return LoadResult(accepted, rejects)


def verify_load(stations: DataFrame) -> DataFrame:
    """Post-load check: stored rows, rows lacking coordinates and keys stored more than once."""
    duplicate_keys = (
        stations.groupBy("station_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    return stations.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_coordinates"),
    ).select("total_rows", "missing_coordinates", duplicate_keys.alias("duplicate_keys"))


def split_duplicate_keys(df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, all rows of keys that occur more than once). The key counts
    come from a partially aggregated group-by; joining them back reuses its partitioning."""
    names = list(keys or ["station_id"])
    dup_keys = df.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*names)
    return df.join(dup_keys, names, "left_anti"), df.join(dup_keys, names, "left_semi")


def upsert_stations(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge ``batch`` into ``target`` by station_id: new keys are inserted; on a match the ten
    location and status columns take the batch values (NULL included), the point is recomputed,
    and every other column keeps the stored value. Returns (merged table, rejected batch rows
    with duplicate keys). Applying the same batch twice gives the same table."""
    batch_ok, batch_dups = split_duplicate_keys(batch)
    t = target.select(*STATIONS_COLUMNS, F.lit(True).alias("_in_t"))
    b = batch_ok.select(*STATIONS_COLUMNS, F.lit(True).alias("_in_b"))
    joined = t.alias("t").join(b.alias("b"), F.col("t.station_id") == F.col("b.station_id"), "full_outer")
    in_t, in_b = F.col("t._in_t").isNotNull(), F.col("b._in_b").isNotNull()
    cols = []
    for name in STATIONS_COLUMNS:
        if name == "location_point":
            continue
        if name == "station_id":
            cols.append(F.coalesce(F.col("t.station_id"), F.col("b.station_id")).alias(name))
        elif name in UPSERT_OVERWRITE_COLUMNS:
            cols.append(F.when(in_b, F.col(f"b.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        else:
            cols.append(F.when(in_t, F.col(f"t.{name}")).otherwise(F.col(f"b.{name}")).alias(name))
    merged = joined.select(*cols).withColumn("location_point", location_point(F.col("longitude"), F.col("latitude")))
    return merged.select(*STATIONS_COLUMNS), batch_dups.withColumn("reject_reason", F.lit("duplicate key in batch"))


def _csv_cell(name: str) -> Column:
    c = F.col(f"`{name}`")
    return F.when(~c.isin(*CSV_NULL_MARKERS), c)


def _csv_number(c: Column) -> Column:
    return F.when(c.rlike(_NUMBER_PATTERN), c.try_cast("double"))


def _csv_integral(c: Column, to: str) -> Column:
    d = _csv_number(c)
    return F.when(d == F.floor(d), d.try_cast(to))


def _csv_bool(c: Column) -> Column:
    return F.when(c == F.lit("True"), F.lit(True)).when(c == F.lit("False"), F.lit(False))


def _csv_date(c: Column) -> Column:
    return F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def read_station_csv_cells(rows: DataFrame) -> DataFrame:
    """Typed cleaned-station rows from CSV text cells (missing markers -> NULL), keeping
    ``_meta_source_file``, ``_meta_line_no`` and the raw ID for rejects."""
    cell = {c: _csv_cell(c) for c in rows.columns}
    typed = {
        "station_id": _csv_integral(cell["ID"], "long"),
        "latitude": _csv_number(cell["latitude"]),
        "longitude": _csv_number(cell["longitude"]),
        "num_charging_points": _csv_integral(cell["num_charging_points"], "int"),
        "last_verified_date": _csv_date(cell["last_verified_date"]),
        "creation_date": _csv_date(cell["creation_date"]),
    }
    for flag in ("is_operational", "is_pay_at_location", "is_membership_required", "is_free", "is_paid_unspecified", "is_inaccessible"):
        typed[flag] = _csv_bool(cell[flag])
    for price in PRICE_COLUMNS:
        typed[price] = _csv_number(cell[price])
    cols = [typed.get(name, cell.get(name)).alias(name) for name in CLEAN_COLUMNS]
    return rows.select(
        *cols,
        F.col("source_file").alias("_meta_source_file"),
        F.col("line_no").alias("_meta_line_no"),
        F.col("ID").alias("_meta_raw_id"),
    )


def load_station_csv(rows: DataFrame, load_time=None, per_file: bool = False) -> LoadResult:
    """CSV export cells -> stations table rows. Rows with an unreadable id or coordinates are
    dropped, every row of an id found more than once is rejected, then types, defaults and
    constraints apply as for cleaned stations. Rejects carry source_file, line_no and reason.
    ``per_file`` lets an id recur in other files, and keeps each accepted row's source_file."""
    typed = read_station_csv_cells(rows)
    bad_id = F.col("station_id").isNull()
    bad_coords = F.col("latitude").isNull() | F.col("longitude").isNull()
    dropped = typed.where(bad_id | bad_coords).withColumn(
        "reject_reason", F.when(bad_id, F.lit("unreadable station id")).otherwise(F.lit("unreadable coordinates"))
    )
    surviving = typed.where(~bad_id & ~bad_coords)
    unique, duplicated = split_duplicate_keys(surviving, "station_id", *(["_meta_source_file"] if per_file else []))
    duplicated = duplicated.withColumn("reject_reason", F.lit("duplicate station id"))
    staged = computed_once(typed_for_table(unique, load_time).withColumn("reject_reason", constraint_violation()))
    accepted = staged.where(F.col("reject_reason").isNull()).select(
        *STATIONS_COLUMNS, *([F.col("_meta_source_file").alias("source_file")] if per_file else [])
    )
    broken = staged.where(F.col("reject_reason").isNotNull())
    meta = ["_meta_source_file", "_meta_line_no", "_meta_raw_id", "reject_reason"]
    rejects = (
        dropped.select(*meta)
        .unionByName(duplicated.select(*meta))
        .unionByName(broken.select(*meta))
        .select(
            F.col("_meta_source_file").alias("source_file"),
            F.col("_meta_line_no").alias("line_no"),
            F.col("_meta_raw_id").alias("raw_id"),
            "reject_reason",
        )
    )
    return LoadResult(accepted, rejects)


def merge_files(target: DataFrame, accepted: DataFrame) -> DataFrame:
    """``target`` after merging the accepted rows (stations columns and source_file) file by file, in
    order of source_file, as ``upsert_stations`` merges one batch.

    The order of merges only decides which row counts: the location and status columns come from a
    station's last file, the rest from the table or, for a new station, from its first file. So all
    files are folded in one aggregation."""
    row = F.struct(*STATIONS_COLUMNS)
    files = accepted.groupBy("station_id").agg(F.min_by(row, "source_file").alias("first"), F.max_by(row, "source_file").alias("last"))
    both = target.select("station_id", row.alias("stored")).join(files, "station_id", "full_outer")
    columns = [
        F.when(F.col("last").isNotNull(), F.col(f"last.{c}")).otherwise(F.col(f"stored.{c}")).alias(c)
        if c in UPSERT_OVERWRITE_COLUMNS
        else F.when(F.col("stored").isNotNull(), F.col(f"stored.{c}")).otherwise(F.col(f"first.{c}")).alias(c)
        for c in STATIONS_COLUMNS
        if c != "station_id"
    ]
    merged = both.select("station_id", *columns)
    return merged.withColumn("location_point", location_point(F.col("longitude"), F.col("latitude"))).select(*STATIONS_COLUMNS)
