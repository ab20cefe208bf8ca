"""Helpers to compare a Spark result with the result of reference SQL run in DuckDB."""

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("poi_landings", "connector_landings", "fetch_runs", "gazetteer", "station_csv_rows")
LIBRARY = Path(__file__).resolve().parent.parent / "chargebase"


def sql_file(relative: str) -> str:
    return (LIBRARY / relative).read_text()


def run_duckdb(sql: str, source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, sql: str, source_dir: str):
    cols, duck_rows = run_duckdb(sql, source_dir)
    spark_rows = spark_df.select(*cols).collect()
    got, want = normalise(spark_rows), normalise(duck_rows)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not mismatches, mismatches[:3]


def named_statements(relative: str) -> dict[str, str]:
    """Statements of a SQL file, keyed by their '-- name: <name>' line."""
    out, name, buf = {}, None, []
    for line in sql_file(relative).splitlines():
        if line.startswith("-- name:"):
            if name:
                out[name] = "\n".join(buf).strip().rstrip(";")
            name, buf = line.split(":", 1)[1].strip(), []
        elif name:
            buf.append(line)
    if name:
        out[name] = "\n".join(buf).strip().rstrip(";")
    return out


def stations_connection(source_dir: str, county_dictionary: dict, landings_filter: str = "true"):
    """DuckDB connection with the landed tables and the views latest, parsed_tariff,
    county_dictionary, clean and stations built from the library's reference SQL."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        where = f" WHERE {landings_filter}" if t == "poi_landings" else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet'){where}")
    con.execute("CREATE TABLE county_dictionary (state VARCHAR, county VARCHAR)")
    con.executemany("INSERT INTO county_dictionary VALUES (?, ?)", list(county_dictionary.items()))
    con.execute("CREATE TABLE latest AS " + sql_file("sources/latest_station_versions.sql"))
    con.execute("CREATE TABLE parsed_tariff AS " + sql_file("functions/parse_tariff.sql"))
    con.execute("CREATE TABLE clean AS " + sql_file("operators/clean_stations.sql"))
    con.execute("CREATE TABLE stations AS " + sql_file("operators/stations_table.sql"))
    con.execute("CREATE TABLE connections AS " + sql_file("operators/connections.sql"))
    return con


def assert_same_as_statement(spark_df, con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    got, want = normalise(spark_df.select(*cols).collect()), normalise(cur.fetchall())
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not mismatches, mismatches[:3]
