"""Declared schemas of the landed tables and the column lists of the produced layers.

Reading with a declared schema (instead of inferring it) makes a type change in the landing
zone fail the read instead of silently changing downstream results."""

from __future__ import annotations

CONNECTION_STRUCT_DDL = (
    "STRUCT<ID: BIGINT, ConnectionTypeID: INT, "
    "ConnectionType: STRUCT<ID: INT, Title: STRING, FormalName: STRING, IsDiscontinued: BOOLEAN, IsObsolete: BOOLEAN>, "
    "Reference: STRING, StatusTypeID: INT, "
    "StatusType: STRUCT<ID: INT, Title: STRING, IsOperational: BOOLEAN, IsUserSelectable: BOOLEAN>, "
    "LevelID: INT, Level: STRUCT<ID: INT, Title: STRING, Comments: STRING, IsFastChargeCapable: BOOLEAN>, "
    "Amps: INT, Voltage: INT, PowerKW: DOUBLE, CurrentTypeID: INT, "
    "CurrentType: STRUCT<ID: INT, Title: STRING, Description: STRING>, Quantity: INT, Comments: STRING>"
)

POI_LANDINGS_DDL = (
    "ID BIGINT, UUID STRING, fetch_id BIGINT, landed_at TIMESTAMP, "
    "DateCreated STRING, DateLastVerified STRING, DateLastStatusUpdate STRING, "
    "AddressInfo STRUCT<Title: STRING, AddressLine1: STRING, Town: STRING, StateOrProvince: STRING, "
    "Postcode: STRING, Country: STRUCT<ISOCode: STRING, Title: STRING>, Latitude: DOUBLE, Longitude: DOUBLE, "
    "AccessComments: STRING>, "
    f"Connections ARRAY<{CONNECTION_STRUCT_DDL}>, "
    "NumberOfPoints INT, StatusType STRUCT<ID: INT, Title: STRING, IsOperational: BOOLEAN>, UsageCost STRING, "
    "UsageType STRUCT<ID: INT, Title: STRING, IsPayAtLocation: BOOLEAN, IsMembershipRequired: BOOLEAN>, "
    "OperatorInfo STRUCT<ID: INT, Title: STRING>, GeneralComments STRING, DataQualityLevel INT"
)

#: Connector lists that were landed without the rest of the station's record.
CONNECTOR_LANDINGS_DDL = f"ID BIGINT, fetch_id BIGINT, landed_at TIMESTAMP, DateLastStatusUpdate STRING, Connections ARRAY<{CONNECTION_STRUCT_DDL}>"

GAZETTEER_DDL = (
    "place_id BIGINT, latitude DOUBLE, longitude DOUBLE, display_name STRING, place_rank INT, "
    "address STRUCT<county: STRING, state: STRING, state_district: STRING, `ISO3166-2-lvl6`: STRING, "
    "city: STRING, town: STRING, village: STRING, municipality: STRING, hamlet: STRING, postcode: STRING>"
)

FETCH_RUNS_DDL = (
    "fetch_id BIGINT, country_code STRING, max_results INT, requested_at TIMESTAMP, completed_at TIMESTAMP, "
    "http_status INT, declared_records INT, client_version STRING"
)

STATION_EXPORT_TEXT_COLUMNS = [
    "ID", "latitude", "longitude", "city", "postal_code", "country", "access_comments",
    "num_charging_points", "is_operational", "last_verified_date", "creation_date", "usage_cost",
    "is_pay_at_location", "is_membership_required", "operator", "county", "original_text", "is_free",
    "is_paid_unspecified", "is_inaccessible", "ac_price_huf_kwh", "dc_price_huf_kwh",
    "time_based_price_huf_min", "additional_fees", "notes", "tesla_type",
]

STATION_CSV_ROWS_DDL = ", ".join(f"`{c}` STRING" for c in STATION_EXPORT_TEXT_COLUMNS) + ", source_file STRING, line_no BIGINT"


# Flat raw layer: one row per landed record, fields taken by path and renamed.
RAW_COLUMNS = [
    "station_id", "uuid", "fetch_id", "landed_at", "latitude", "longitude", "city", "state",
    "postal_code", "country", "access_comments", "num_charging_points", "is_operational",
    "last_verified_date", "creation_date", "status_updated", "usage_cost", "is_pay_at_location",
    "is_membership_required", "operator",
]

# Fields compared between versions of one station (change log and history).
TRACKED_FIELDS = [
    "latitude", "longitude", "city", "state", "postal_code", "country", "access_comments",
    "num_charging_points", "is_operational", "last_verified_date", "creation_date", "usage_cost",
    "is_pay_at_location", "is_membership_required", "operator",
]

TARIFF_COLUMNS = [
    "original_text", "is_free", "is_paid_unspecified", "is_inaccessible", "ac_price_huf_kwh",
    "dc_price_huf_kwh", "time_based_price_huf_min", "additional_fees", "notes",
]

# Cleaned stations layer, in export order.
CLEAN_COLUMNS = [
    "station_id", "latitude", "longitude", "city", "postal_code", "country", "access_comments",
    "num_charging_points", "is_operational", "last_verified_date", "creation_date", "usage_cost",
    "is_pay_at_location", "is_membership_required", "operator", "county", *TARIFF_COLUMNS, "tesla_type",
]

# Stations table: the cleaned columns with storage types, plus the point and load time.
STATIONS_COLUMNS = [*CLEAN_COLUMNS, "location_point", "created_at"]

# Columns a later batch overwrites on a key match; everything else keeps the stored value.
UPSERT_OVERWRITE_COLUMNS = [
    "latitude", "longitude", "city", "county", "postal_code", "country", "operator",
    "is_operational", "num_charging_points", "last_verified_date",
]

CONNECTION_COLUMNS = [
    "station_id", "pos", "connection_id", "connection_type_id", "connection_type_title",
    "connection_formal_name", "is_discontinued", "is_obsolete", "reference", "status_type_id",
    "status_title", "is_operational", "is_user_selectable", "level_id", "level_title",
    "level_comments", "is_fast_charge_capable", "amps", "voltage", "power_kw", "current_type_id",
    "current_type_title", "current_type_description", "quantity", "comments",
]
