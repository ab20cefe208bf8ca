from pyspark.sql import functions as F

from chargebase.functions import attributes as A
from chargebase.functions.county import COUNTY_DICTIONARY, address_county_raw, map_geocoded_county, standardize_county
from chargebase.functions.operator import normalize_operator, tesla_type

OPERATOR_CASES = [
    (None, "Unknown", None, "Unknown"),
    ("(Unknown Operator)", "Unknown", None, "Unknown"),
    ("(Business Owner at Location)", "Business Owner", None, "Business Owner"),
    ("(Private Residence/Individual)", "Private Individual", None, "Private Individual"),
    ("Tesla (including non-tesla)", "Tesla", "Multi-brand", "Tesla"),
    ("Tesla (Tesla-only charging)", "Tesla", "Tesla-only", "Tesla"),
    ("E.ON (HU)", "EON", None, "EON"),
    ("Volt (UK)", "Volt", None, "Volt"),
    ("Amper (Hungary)", "Amper", None, "Amper"),
    ("Grid (RWE eMobility)", "Grid", None, "Grid"),
    ("Plug.hu", "Plug", None, "Plughu"),
    ("TEA", "TEA", None, "TEA"),
    ("Amperium  (Hungary)", "Amperium ", None, "Amperium "),
    ("VOLTARIA (HU)", "VOLTARIA", None, "VOLTARIA"),
]


def test_operator_normalisation(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(OPERATOR_CASES)], "i int, t string")
    rows = df.select(
        "i",
        normalize_operator(F.col("t")).alias("op"),
        tesla_type(F.col("t")).alias("tt"),
        normalize_operator(F.col("t"), compat=True).alias("op_c"),
        tesla_type(F.col("t"), compat=True).alias("tt_c"),
    ).orderBy("i").collect()
    for (title, op, tt, op_c), r in zip(OPERATOR_CASES, rows):
        assert (r.op, r.tt, r.op_c, r.tt_c) == (op, tt, op_c, None), title


def test_county_dictionary(spark):
    assert len(COUNTY_DICTIONARY) == 77
    cases = [("Pest megye", "Pest"), ("HU-BU", "Budapest"), ("Csongrád megye", "Csongrád-Csanád"), ("Hungary", None),
             ("pest", None), (None, None), ("Budapest megye", None), ("Zala vármegye", None), ("Pest megye ", "Pest"),
             ("Heves vármegye", "Heves")]
    df = spark.createDataFrame(cases, "s string, want string")
    for r in df.select("want", standardize_county(F.col("s")).alias("got")).collect():
        assert r.got == r.want


def test_geocoded_county(spark):
    # made-up gazetteer addresses for the test
    cases = [
        ({"county": "Heves vármegye"}, "Heves"),
        ({"county": "Tirol"}, "Tirol"),
        ({"state": "Transdanubia"}, None),
        ({"county": "", "state": "Pest megye"}, "Pest"),
        ({"ISO3166-2-lvl6": "Somogy County"}, "Somogy"),
        ({"county": "  Baranya megye  "}, "Baranya"),
        ({}, None),
    ]
    keys = ["county", "state", "state_district", "ISO3166-2-lvl6", "city", "town", "village", "municipality", "hamlet", "postcode"]
    schema = "i int, address struct<" + ", ".join(f"`{k}`: string" for k in keys) + ">"
    rows = [(i, tuple(a.get(k) for k in keys)) for i, (a, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, schema)
    got = df.select("i", map_geocoded_county(address_county_raw(F.col("address"))).alias("c")).orderBy("i").collect()
    assert [r.c for r in got] == [w for _, w in cases]


def test_availability_and_scores(spark):
    rows = [(None,), ("",), ("Open 24/7",), ("Éjjel-nappal",), ("0 - 24h",), ("6:00-24:00",), ("Mon-Fri 8-17",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r.a for r in df.select(A.availability(F.col("c")).alias("a")).collect()]
    assert got == ["Unknown", "Unknown", "24/7 Available", "24/7 Available", "24/7 Available", "24/7 Available", "Time Restricted"]
    flags = spark.createDataFrame([(False, None, None), (True, True, True), (False, False, None), (False, True, True)], "f boolean, m boolean, p boolean")
    scores = [r.s for r in flags.select(A.accessibility_score(F.col("f"), F.col("m"), F.col("p")).alias("s")).collect()]
    assert scores == [2, 5, 4, 3]


def test_location_and_pricing_model(spark):
    df = spark.createDataFrame([("Budapest",), ("Érd",), (None,), ("Győr",), ("kisváros",)], "city string")
    assert [r.t for r in df.select(A.location_type(F.col("city")).alias("t")).collect()] == [
        "Major City", "Rural/Other", "Rural/Other", "Town/City", "Rural/Other"]
    prices = spark.createDataFrame([(1.0, None, False), (None, 2.0, False), (1.0, 2.0, False), (None, None, True), (None, None, False)],
                                   "ac double, m double, f boolean")
    assert [r.p for r in prices.select(A.pricing_model(F.col("ac"), F.col("m"), F.col("f")).alias("p")).collect()] == [
        "Per kWh Only", "Per Minute Only", "Hybrid Pricing", "Free", "Unknown/Other"]
