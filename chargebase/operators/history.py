"""Version history of stations: field-level change log and slowly changing (type 2) states.

Consecutive versions are compared with a distributed lag that tolerates a station with a very
large number of versions: versions are range-partitioned on (station, landed_at, fetch_id), so
such a station is spread over several contiguous slices; the previous version is taken inside
each slice, and the first version of a slice is matched with the last row before the slice, from
a boundary table of one row per slice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargebase.functions.tariff import with_tariff
from chargebase.schemas import TRACKED_FIELDS
from chargebase.session import checkpoint

ORDER = ("landed_at", "fetch_id")


def _slices(versions: DataFrame, fields) -> DataFrame:
    """Versions with ``_slice``, the index of their contiguous key range. Range bounds come
    from sampling, so the slice numbers are fixed by writing the result to the checkpoint
    folder once; both uses below then read the same assignment."""
    n = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = ["station_id", *ORDER, *fields]
    sliced = versions.select(*cols).repartitionByRange(n, "station_id", *ORDER).withColumn("_slice", F.spark_partition_id())
    return checkpoint(sliced)


def _row_beyond_slice(sliced: DataFrame, columns, backwards: bool = False) -> DataFrame:
    """Per ``_slice``, the last row of the slices before it as ``_beyond``, or with ``backwards`` the first
    row of those after it. Slices are contiguous, so no more than one row of each is needed."""
    pick = F.min_by if backwards else F.max_by
    ends = sliced.groupBy("_slice").agg(pick(F.struct("station_id", *columns), F.struct("station_id", *ORDER)).alias("_end"))
    by_slice = Window.orderBy(F.col("_slice").desc() if backwards else F.col("_slice"))
    return F.broadcast(ends.select("_slice", F.lag("_end").over(by_slice).alias("_beyond")))


def _neighbour(sliced: DataFrame, columns, name: str, backwards: bool = False) -> DataFrame:
    """Each row with the ``columns`` of the same station's row before it (or after it, with ``backwards``) as
    struct ``name``, NULL where there is none."""
    in_slice = Window.partitionBy("_slice", "station_id").orderBy(*ORDER)
    near = (F.lead if backwards else F.lag)(F.struct(*columns)).over(in_slice)
    beyond = F.when(F.col("_beyond.station_id") == F.col("station_id"), F.struct(*[F.col(f"_beyond.{c}").alias(c) for c in columns]))
    joined = sliced.withColumn("_near", near).join(_row_beyond_slice(sliced, columns, backwards), "_slice", "left")
    return joined.withColumn(name, F.coalesce("_near", beyond)).drop("_near", "_beyond")


def _with_previous(versions: DataFrame, fields) -> DataFrame:
    sliced = _slices(versions, fields)
    found = _neighbour(sliced, ["fetch_id", "landed_at", *fields], "_before")
    return found.select(
        "_slice", "station_id", *ORDER, *fields,
        F.col("_before.fetch_id").alias("prev_fetch_id"),
        F.col("_before.landed_at").alias("prev_landed_at"),
        *[F.col(f"_before.{c}").alias(f"_prev_{c}") for c in fields],
    )


def with_previous(versions: DataFrame, fields=TRACKED_FIELDS) -> DataFrame:
    """Each version with ``prev_fetch_id``, ``prev_landed_at`` and ``_prev_<field>`` of the
    version before it (NULL for a station's first version)."""
    return _with_previous(versions, fields).drop("_slice")


def _changed_fields(fields) -> Column:
    flagged = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in sorted(fields)])
    return F.filter(flagged, lambda x: x.isNotNull())


def station_change_log(versions: DataFrame, fields=TRACKED_FIELDS) -> DataFrame:
    """One row per version after a station's first, naming (sorted) the fields whose value
    differs from the preceding version; NULL vs value differs, two NULLs are equal."""
    prev = with_previous(versions, fields)
    return prev.where(F.col("prev_fetch_id").isNotNull()).select(
        "station_id", "fetch_id", "prev_fetch_id", _changed_fields(fields).alias("changed_fields")
    )


PRICE_KINDS = {"ac": "ac_price_huf_kwh", "dc": "dc_price_huf_kwh", "minute": "time_based_price_huf_min"}


def price_change_log(versions: DataFrame) -> DataFrame:
    """One row per version after a station's first and kind of price that differs from the version
    before, prices being those parsed from the tariff text. NULL and a number differ."""
    priced = with_tariff(versions.select("station_id", *ORDER, "usage_cost")).select("station_id", *ORDER, *PRICE_KINDS.values())
    kinds = F.array(*[
        F.struct(F.lit(kind).alias("price_kind"), F.col(f"_prev_{c}").alias("old_price"), F.col(c).alias("new_price"))
        for kind, c in PRICE_KINDS.items()
    ])
    changes = with_previous(priced, list(PRICE_KINDS.values())).where(F.col("prev_fetch_id").isNotNull()).select(
        "station_id", "fetch_id", "prev_fetch_id", F.col("landed_at").alias("changed_at"), F.inline(kinds)
    )
    return changes.where(~F.col("old_price").eqNullSafe(F.col("new_price"))).select(
        "station_id", "fetch_id", "price_kind", "prev_fetch_id", "changed_at", "old_price", "new_price"
    )


def station_history_scd2(versions: DataFrame, fields=TRACKED_FIELDS) -> DataFrame:
    """Validity intervals of the distinct consecutive states of each station: a new state starts
    at the first version and wherever a tracked field changes; it is valid until the next
    state starts. State starts keep the slices of their versions, so the next one is found in place."""
    prev = _with_previous(versions, fields)
    starts = prev.where(F.col("prev_fetch_id").isNull() | (F.size(_changed_fields(fields)) > 0)).select(
        "_slice", "station_id", *ORDER, *fields
    )
    following = _neighbour(starts, ["landed_at"], "_next", backwards=True)
    return following.select(
        "station_id",
        F.col("landed_at").alias("valid_from"),
        F.col("_next.landed_at").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        F.col("fetch_id").alias("first_fetch_id"),
        *fields,
    )
