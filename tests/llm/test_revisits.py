from datetime import datetime

from pyspark.sql import functions as F

from chargebase.llm.revisits import canonical_url, resolve_revisits

KIND = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string, response int"


def test_canonical_urls(spark):
    same = ["http://www.Example.com/a/?b=2&a=1#x", "https://example.com:443/a?a=1&b=2&utm_source=m", " HTTP://user@example.com/a/?a=1&b=2 "]
    other = ["http://example.com/A?a=1&b=2", "http://example.com/a", "http://example.com", None]
    rows = spark.createDataFrame([(u,) for u in same + other], "url string").select(canonical_url(F.col("url"))).collect()
    keys = [r[0] for r in rows]
    assert keys[:4] == ["example.com/a?a=1&b=2"] * 3 + ["example.com/A?a=1&b=2"]
    assert keys[4:] == ["example.com/a", "example.com", None]


def test_latest_earlier_response_counts(spark):
    day = lambda n: datetime(2024, 1, n)
    tag = lambda t: {"ETag": t, "Content-Length": "5", "Date": "old", "X-Kept": "k"}
    rows = [
        (1, "http://a.example/x", day(1), 200, tag('"1"'), "first", 0),
        (2, "http://a.example/x#top", day(3), 200, tag('W/"2"'), "second", 0),
        (3, "http://a.example/x", day(2), 304, {"etag": '"1"', "date": "new", "content-length": "0"}, None, 0),
        (4, "https://www.a.example/x/", day(4), 304, {"etag": '"2"'}, None, 0),
        (5, "http://a.example/x", day(5), 304, {"etag": '"1"'}, None, 0),
        (6, "http://a.example/x", day(6), 304, None, None, 0),
        (7, "http://a.example/y", day(6), 304, {"ETag": "q", "etag": "r"}, None, 0),
        (8, None, None, 304, {}, None, 0),
        (9, "http://a.example/z", day(1), 404, {}, "gone", 0),
        (10, "http://a.example/x", None, 304, {"etag": '"1"'}, None, 0),
        (11, "http://a.example/x", day(1), None, None, None, 0),
    ]
    out = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, KIND)).collect()}
    assert {i: (r.resolution, r.refers_to, r.body) for i, r in out.items()} == {
        1: ("response", None, "first"), 2: ("response", None, "second"), 3: ("resolved", 1, "first"), 4: ("resolved", 2, "second"),
        5: ("changed", None, None), 6: ("resolved", 2, "second"), 7: ("missing", None, None), 8: ("missing", None, None),
        9: ("response", None, "gone"), 10: ("missing", None, None), 11: ("response", None, None),
    }
    assert out[3].headers == {"etag": '"1"', "content-length": "5", "date": "new", "x-kept": "k"} and out[3].status == 200
    assert out[7].headers == {"etag": "r"}


def test_a_page_with_most_of_the_records(spark):
    rows = [(i, f"http://a.example/{'hot' if i % 3 else i}", datetime(2024, 1, 1, i // 60 % 24, i % 60), 304 if i % 5 else 200, {}, None if i % 5 else f"b{i}", 0) for i in range(1200)]
    out = {r.record_id: r.refers_to for r in resolve_revisits(spark.createDataFrame(rows, KIND)).collect()}
    hot = sorted((r[2], r[0], r[5]) for r in rows if r[1].endswith("hot"))
    latest = None
    for _, i, body in hot:
        assert out[i] == (None if body else latest)
        latest = i if body else latest


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], KIND)).count() == 0
