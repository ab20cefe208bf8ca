"""Give web-archive revisit records the page that they stand for.

A crawler that asks for a page again may be told "304 Not Modified" and archives a revisit record
without a body. It stands for the latest full response of the same page before it, provided that
their validators agree. The record then gets that response's body and headers, updated by those
headers that a 304 response may change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargebase.llm.running import with_latest_before

#: Headers that describe the stored body, or one connection, and so stay as they were.
NOT_UPDATED = [
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "etag",
    "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: without scheme, "www.", default port, fragment,
    tracking parameters and closing slash, host in lower case, parameters in order."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(plain, r"^(?i:https?)://(?:[^/?@]*@)?", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\d?\.", ""), r"(?::80|:443|\.)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")
    query = F.array_join(F.sort_array(F.filter(query, lambda p: (p != "") & ~p.rlike(r"^(?i:utm_\w+|gclid|fbclid)="))), "&")
    return F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _names_in_lower_case(headers: Column) -> Column:
    # of a header that occurs in two spellings, the last one counts
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def _same_validators(new: Column, old: Column) -> Column:
    """Entity tags decide if both have one, else modification dates; a 304 response without either
    confirms what is there."""
    tag = lambda h: F.regexp_replace(F.element_at(h, "etag"), r"^W/", "")
    date = lambda h: F.element_at(h, "last-modified")
    return F.coalesce(tag(new) == tag(old), date(new) == date(old), tag(new).isNull() & date(new).isNull())


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` (record_id, url, captured_at, status, headers, body) with revisits filled in.

    Adds ``refers_to``, the record whose body a revisit stands for, and ``resolution``: "response" for
    records with a status other than 304, and for revisits "resolved", "changed" (the latest
    response's validators differ) or "missing" (no earlier response). Resolved revisits get status
    200, the response's body and the merged headers, names in lower case; others stay as they are.
    A full response has status 200 and a body. Records of one page at the same moment are in order
    of record_id, which tells records apart; those without a URL or time have no earlier response.
    Other columns are dropped."""
    headers = _names_in_lower_case(F.col("headers"))
    page = F.when(F.col("captured_at").isNotNull(), canonical_url(F.col("url")))
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    known = records.select("record_id", "url", "captured_at", "status", headers.alias("headers"), page.alias("page"), full.alias("full"))
    response = F.struct(F.col("record_id").alias("id"), F.col("headers").alias("headers"))
    events = known.withColumn("response", F.when(F.col("full"), response)).drop("full")
    found = with_latest_before(events, ["page"], ["captured_at", "record_id"], "response", "latest").where("status = 304")
    resolution = (
        F.when(F.col("latest").isNull(), "missing").when(_same_validators(F.col("headers"), F.col("latest.headers")), "resolved").otherwise("changed")
    )
    found = found.withColumn("resolution", resolution)
    updates = F.map_filter("headers", lambda name, _: ~name.isin(NOT_UPDATED))
    kept = F.map_filter("latest.headers", lambda name, _: ~F.coalesce(F.map_contains_key(updates, name), F.lit(False)))
    done = F.col("resolution") == "resolved"
    revisits = found.select(
        "record_id", "url", "captured_at", F.when(done, 200).otherwise(F.col("status")).alias("status"),
        F.when(done, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"),
        F.when(done, F.col("latest.id")).alias("refers_to"), "resolution",
    )
    bodies = records.where(full).select(F.col("record_id").alias("refers_to"), "body")
    filled = revisits.where(F.col("refers_to").isNotNull()).join(bodies, "refers_to")
    unfilled = revisits.where(F.col("refers_to").isNull()).withColumn("body", F.lit(None).cast("string"))
    columns = ["record_id", "url", "captured_at", "status", "headers", "body", "refers_to", "resolution"]
    others = records.where(~F.coalesce(F.col("status") == 304, F.lit(False))).select(
        "record_id", "url", "captured_at", "status", headers.alias("headers"), "body",
        F.lit(None).cast(records.schema["record_id"].dataType).alias("refers_to"), F.lit("response").alias("resolution"),
    )
    return others.unionByName(filled.select(columns)).unionByName(unfilled.select(columns))
