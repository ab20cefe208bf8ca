"""County standardisation with the fixed dictionary of Hungarian counties."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargebase.functions.text import blank_to_null, first_non_empty, strip_unicode

# County dictionary: raw state or county text -> canonical county (None = too broad, geocode instead).
# Exact whole-value keys; case, accents and spaces are significant.
COUNTY_DICTIONARY: dict[str, str | None] = {
    # canonical names (19 counties and Budapest)
    "Budapest": "Budapest",
    "Pest": "Pest",
    "Fejér": "Fejér",
    "Komárom-Esztergom": "Komárom-Esztergom",
    "Veszprém": "Veszprém",
    "Győr-Moson-Sopron": "Győr-Moson-Sopron",
    "Vas": "Vas",
    "Zala": "Zala",
    "Baranya": "Baranya",
    "Somogy": "Somogy",
    "Tolna": "Tolna",
    "Bács-Kiskun": "Bács-Kiskun",
    "Csongrád-Csanád": "Csongrád-Csanád",
    "Jász-Nagykun-Szolnok": "Jász-Nagykun-Szolnok",
    "Hajdú-Bihar": "Hajdú-Bihar",
    "Szabolcs-Szatmár-Bereg": "Szabolcs-Szatmár-Bereg",
    "Borsod-Abaúj-Zemplén": "Borsod-Abaúj-Zemplén",
    "Heves": "Heves",
    "Nógrád": "Nógrád",
    "Békés": "Békés",
    # listed spellings
    "Pest megye": "Pest",
    "Pest megye ": "Pest",
    "Fejér megye": "Fejér",
    "Fejér Megye": "Fejér",
    "Komárom-Esztergom megye": "Komárom-Esztergom",
    "Veszprém megye": "Veszprém",
    "Győr-Moson-Sopron megye": "Győr-Moson-Sopron",
    "Vas megye": "Vas",
    "Zala megye": "Zala",
    "Zala-megye": "Zala",
    "Komitat Zala": "Zala",
    "Baranya megye": "Baranya",
    "Somogy megye": "Somogy",
    "Tolna megye": "Tolna",
    "Bács-Kiskun megye": "Bács-Kiskun",
    "Csongrád-Csanád megye": "Csongrád-Csanád",
    "Csongrád megye": "Csongrád-Csanád",
    "Jász-Nagykun-Szolnok megye": "Jász-Nagykun-Szolnok",
    "Jász-Nagykun Szolnok megye": "Jász-Nagykun-Szolnok",
    "Hajdú-Bihar megye": "Hajdú-Bihar",
    "Szabolcs-Szatmár-Bereg megye": "Szabolcs-Szatmár-Bereg",
    " Szabolcs-Szatmár-Bereg": "Szabolcs-Szatmár-Bereg",
    "Borsod-Abaúj-Zemplén megye": "Borsod-Abaúj-Zemplén",
    "Borsod": "Borsod-Abaúj-Zemplén",
    "Heves megye": "Heves",
    "Heves ": "Heves",
    "Heves vármegye": "Heves",
    "Heves-megye": "Heves",
    "Nógrád megye": "Nógrád",
    "Békés megye": "Békés",
    # ISO-style codes
    "HU-BU": "Budapest",
    "HU-PE": "Pest",
    "HU-FE": "Fejér",
    "HU-KE": "Komárom-Esztergom",
    "HU-VE": "Veszprém",
    "HU-GS": "Győr-Moson-Sopron",
    "HU-VA": "Vas",
    "HU-ZA": "Zala",
    "HU-BA": "Baranya",
    "HU-SO": "Somogy",
    "HU-TO": "Tolna",
    "HU-BK": "Bács-Kiskun",
    "HU-CS": "Csongrád-Csanád",
    "HU-JN": "Jász-Nagykun-Szolnok",
    "HU-HB": "Hajdú-Bihar",
    "HU-SZ": "Szabolcs-Szatmár-Bereg",
    "HU-BZ": "Borsod-Abaúj-Zemplén",
    "HU-HE": "Heves",
    "HU-NO": "Nógrád",
    "HU-BE": "Békés",
    # country and region names: too broad, resolved by geocoding
    "Magyarország": None,
    "Hungary": None,
    "Közép-Magyarország": None,
    "Transdanubia": None,
    "Great Plain and North": None,
    "Unknown": None,
    "Sormas": None,
}

# Suffixes removed, in this order, from a county name returned by the gazetteer.
GEOCODED_COUNTY_SUFFIXES = (" megye", " vármegye", " County", " Province")

# Address keys read from a gazetteer place, by priority.
ADDRESS_COUNTY_KEYS = ("county", "state", "state_district", "ISO3166-2-lvl6")
ADDRESS_CITY_KEYS = ("city", "town", "village", "municipality", "hamlet")


def _sql_string(value: str | None) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _dictionary_map(dictionary: dict[str, str | None]) -> Column:
    """The dictionary as one map literal, built as a single SQL expression."""
    pairs = ", ".join(f"{_sql_string(k)}, {_sql_string(v)}" for k, v in dictionary.items())
    return F.expr(f"map({pairs})")


def standardize_county(state: Column, dictionary: dict[str, str | None] | None = None) -> Column:
    """Canonical county for a raw state text by exact lookup; unknown text and NULL give NULL."""
    return F.try_element_at(_dictionary_map(dictionary or COUNTY_DICTIONARY), state)


def map_geocoded_county(county: Column, dictionary: dict[str, str | None] | None = None) -> Column:
    """A gazetteer county through the dictionary: listed names are replaced (the broad ones by
    NULL), any other name passes unchanged."""
    mapping = _dictionary_map(dictionary or COUNTY_DICTIONARY)
    return F.when(F.map_contains_key(mapping, county), F.try_element_at(mapping, county)).otherwise(county)


def strip_county_suffixes(name: Column) -> Column:
    """Remove each suffix from the end of an already trimmed name, in order, trimming again after
    every removal. Each step references its input once, so the expression stays linear."""
    for suffix in GEOCODED_COUNTY_SUFFIXES:
        name = strip_unicode(F.regexp_replace(name, re.escape(suffix) + r"\z", ""))
    return name


def address_county_raw(address: Column) -> Column:
    """County text picked from a gazetteer address before dictionary mapping: the first
    non-empty county-like key, trimmed, common suffixes removed; empty gives NULL."""
    raw = first_non_empty(*[address.getField(k) for k in ADDRESS_COUNTY_KEYS])
    return blank_to_null(strip_county_suffixes(strip_unicode(raw)))


def address_city(address: Column) -> Column:
    """City picked from a gazetteer address: the first non-empty city-like key, trimmed."""
    return blank_to_null(strip_unicode(first_non_empty(*[address.getField(k) for k in ADDRESS_CITY_KEYS])))


def address_postcode(address: Column) -> Column:
    """Trimmed postcode of a gazetteer address; empty gives NULL."""
    return blank_to_null(strip_unicode(address.getField("postcode")))
