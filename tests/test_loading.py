import datetime as dt

from chargebase.operators import connections, loading
from chargebase.schemas import CLEAN_COLUMNS, CONNECTION_COLUMNS
from chargebase.sources import tables

CLEAN_DDL = (
    "station_id bigint, latitude double, longitude double, city string, postal_code string, country string, "
    "access_comments string, num_charging_points int, is_operational boolean, last_verified_date date, "
    "creation_date date, usage_cost string, is_pay_at_location boolean, is_membership_required boolean, "
    "operator string, county string, original_text string, is_free boolean, is_paid_unspecified boolean, "
    "is_inaccessible boolean, ac_price_huf_kwh double, dc_price_huf_kwh double, time_based_price_huf_min double, "
    "additional_fees string, notes string, tesla_type string"
)


def _clean_row(sid, **kw):
    base = dict(station_id=sid, latitude=47.5, longitude=19.0, city="Budapest", postal_code="1051", country="Hungary",
                access_comments=None, num_charging_points=2, is_operational=None, last_verified_date=dt.date(2024, 1, 2),
                creation_date=dt.date(2023, 1, 1), usage_cost="100 Ft/kWh", is_pay_at_location=None, is_membership_required=None,
                operator="Op", county="Budapest", original_text="100 Ft/kWh", is_free=False, is_paid_unspecified=False,
                is_inaccessible=False, ac_price_huf_kwh=100.0, dc_price_huf_kwh=None, time_based_price_huf_min=None,
                additional_fees=None, notes=None, tesla_type=None)
    base.update(kw)
    return tuple(base[c] for c in CLEAN_COLUMNS)


def test_conform_defaults_and_rejects(spark):
    rows = [_clean_row(1), _clean_row(2, latitude=None), _clean_row(3, city="x" * 101), _clean_row(4, ac_price_huf_kwh=12345.0),
            _clean_row(5, ac_price_huf_kwh=1.005)]
    res = loading.conform_stations(spark.createDataFrame(rows, CLEAN_DDL), load_time="2026-01-01 00:00:00")
    acc = {r.station_id: r for r in res.accepted.collect()}
    assert set(acc) == {1, 5}
    assert acc[1].is_operational is False and acc[1].is_pay_at_location is False
    assert str(acc[5].ac_price_huf_kwh) == "1.01"
    assert acc[1].location_point.lon == 19.0 and acc[1].location_point.lat == 47.5
    reasons = {r.station_id: r.reject_reason for r in res.rejects.collect()}
    assert set(reasons) == {2, 3, 4}


def test_upsert_semantics_and_idempotence(spark):
    target = loading.conform_stations(spark.createDataFrame([_clean_row(1), _clean_row(2)], CLEAN_DDL), "2025-01-01 00:00:00").accepted
    batch = loading.conform_stations(
        spark.createDataFrame([_clean_row(2, city=None, ac_price_huf_kwh=200.0, longitude=20.0), _clean_row(3)], CLEAN_DDL),
        "2026-01-01 00:00:00",
    ).accepted
    merged, rejects = loading.upsert_stations(target, batch)
    rows = {r.station_id: r for r in merged.collect()}
    assert set(rows) == {1, 2, 3} and rejects.count() == 0
    assert rows[2].city is None and float(rows[2].ac_price_huf_kwh) == 100.0
    assert rows[2].location_point.lon == 20.0 and rows[2].created_at == dt.datetime(2025, 1, 1)
    again, _ = loading.upsert_stations(merged, batch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_rejects_duplicate_batch_keys(spark):
    target = loading.conform_stations(spark.createDataFrame([_clean_row(1)], CLEAN_DDL), "2025-01-01 00:00:00").accepted
    batch = loading.conform_stations(spark.createDataFrame([_clean_row(1, city="A"), _clean_row(1, city="B")], CLEAN_DDL), "2026-01-01 00:00:00").accepted
    merged, rejects = loading.upsert_stations(target, batch)
    assert rejects.count() == 2 and merged.collect()[0].city == "Budapest"


def test_csv_cells(spark):
    cols = ["ID", "latitude", "longitude", "city", "postal_code", "country", "access_comments", "num_charging_points",
            "is_operational", "last_verified_date", "creation_date", "usage_cost", "is_pay_at_location", "is_membership_required",
            "operator", "county", "original_text", "is_free", "is_paid_unspecified", "is_inaccessible", "ac_price_huf_kwh",
            "dc_price_huf_kwh", "time_based_price_huf_min", "additional_fees", "notes", "tesla_type"]

    def row(line, **kw):
        base = {c: "" for c in cols}
        base.update(ID="10.0", latitude="47.5", longitude="19.1", city=" Pécs ", is_operational="True", num_charging_points="2.0",
                    creation_date="2024-02-30", ac_price_huf_kwh="99.5")
        base.update(kw)
        return tuple(base[c] for c in cols) + ("a.csv", line)

    schema = ", ".join(f"`{c}` string" for c in cols) + ", source_file string, line_no bigint"
    rows = [row(2), row(3, ID="x"), row(4, ID="11", latitude="47,5"), row(5, ID="12"), row(6, ID="12"), row(7, ID="13", city="nan")]
    res = loading.load_station_csv(spark.createDataFrame(rows, schema), load_time="2026-01-01 00:00:00")
    acc = {r.station_id: r for r in res.accepted.collect()}
    assert set(acc) == {10, 13}
    assert acc[10].city == " Pécs " and acc[10].creation_date is None and acc[10].num_charging_points == 2
    assert acc[10].is_free is False and acc[13].city is None
    assert sorted(r.line_no for r in res.rejects.collect()) == [3, 4, 5, 6]


def test_csv_round_trip(spark, tmp_path):
    # made-up text values that stress quoting, spaces, accents and line breaks
    rows = [_clean_row(1, city=' "quoted", city ', access_comments="line1\nline2", notes="", operator="Árvíztűrő"),
            _clean_row(2, city=None, access_comments="  ", usage_cost=None)]
    df = spark.createDataFrame(rows, CLEAN_DDL)
    tables.write_csv(df, str(tmp_path / "out"))
    back = tables.read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_power_bands_and_station_summary(spark):
    powers = [0.0, 7.0, 7.4, 22.0, 50.0, 150.0, 1000.0, 1001.0, None]
    elems = [(i, None, ("T" if i % 2 else "C", None, None, None), None, None, (None, None, i % 3 != 0, None), None, None, None, None, p, None, None, 1, None)
             for i, p in enumerate(powers)]
    schema = ("station_id bigint, connections array<struct<ID: bigint, ConnectionTypeID: int, ConnectionType: struct<Title: string, FormalName: string, "
              "IsDiscontinued: boolean, IsObsolete: boolean>, Reference: string, StatusTypeID: int, StatusType: struct<Title: string, "
              "IsOperational: boolean, IsUserSelectable: boolean, ID: int>, LevelID: int, Level: struct<Title: string, Comments: string, "
              "IsFastChargeCapable: boolean>, Amps: int, Voltage: int, PowerKW: double, CurrentTypeID: int, CurrentType: struct<Title: string, "
              "Description: string>, Quantity: int, Comments: string>>")
    df = spark.createDataFrame([(1, elems), (2, None), (3, [])], schema)
    conns = connections.explode_connections(df)
    assert conns.columns == CONNECTION_COLUMNS and conns.count() == len(powers)
    bands = {r.band_order: r.connection_count for r in connections.power_band_summary(conns).collect()}
    assert bands == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1}
    summary = connections.station_connection_summary(df).collect()
    assert len(summary) == 1 and summary[0].connection_types == "C, T" and summary[0].all_operational is False
