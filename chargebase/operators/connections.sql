-- Connector table: one row per non-NULL element of the connector list of each cleaned
-- station's current version. Reads views poi_landings, latest and clean.
WITH versions AS (
    SELECT DISTINCT ON (p.ID, p.fetch_id) p.ID AS station_id, p.Connections AS conns
    FROM poi_landings p
    JOIN latest l ON p.ID = l.station_id AND p.fetch_id = l.fetch_id
    WHERE p.ID IN (SELECT station_id FROM clean)
),
elems AS (
    SELECT station_id, unnest(conns) AS c, unnest(range(len(conns))) AS pos FROM versions WHERE conns IS NOT NULL
)
SELECT station_id, CAST(pos AS INTEGER) AS pos, c.ID AS connection_id, c.ConnectionTypeID AS connection_type_id,
    c.ConnectionType.Title AS connection_type_title, c.ConnectionType.FormalName AS connection_formal_name,
    c.ConnectionType.IsDiscontinued AS is_discontinued, c.ConnectionType.IsObsolete AS is_obsolete,
    c.Reference AS reference, c.StatusTypeID AS status_type_id, c.StatusType.Title AS status_title,
    c.StatusType.IsOperational AS is_operational, c.StatusType.IsUserSelectable AS is_user_selectable,
    c.LevelID AS level_id, c.Level.Title AS level_title, c.Level.Comments AS level_comments,
    c.Level.IsFastChargeCapable AS is_fast_charge_capable, c.Amps AS amps, c.Voltage AS voltage,
    c.PowerKW AS power_kw, c.CurrentTypeID AS current_type_id, c.CurrentType.Title AS current_type_title,
    c.CurrentType.Description AS current_type_description, c.Quantity AS quantity, c.Comments AS comments
FROM elems WHERE c IS NOT NULL
