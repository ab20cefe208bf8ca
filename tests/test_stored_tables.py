import datetime as dt

from pyspark.sql import functions as F

from chargebase.functions.numeric import ratio_half_up
from chargebase.operators import dashboards, history, profiling
from chargebase.operators.snapshots import network_snapshots
from chargebase.operators.sizing import broadcast_if_bounded
from chargebase.operators.statistics import exact_quantiles, value_slices
from chargebase.plans import jobs
from chargebase.plans.layers import StationLayers


def test_clean_load_append_and_report_on_the_stored_table(spark, small_dir):
    table = jobs.write_stations_table(spark, small_dir)
    before = {r.station_id for r in spark.read.parquet(table).select("station_id").collect()}
    added = {r.station_id for r in jobs.load_station_csv(spark, small_dir, stations_table=table).collect()}
    after = [r.station_id for r in spark.read.parquet(table).select("station_id").collect()]
    assert added and not added & before and sorted(after) == sorted(before | added)
    report = jobs.status_counts(spark, "/nowhere", stations_table=table)
    assert sum(r.asDict()["count"] if "count" in r.asDict() else r[1] for r in report.collect()) == len(after)
    files = report.inputFiles()
    assert files and all(f.removeprefix("file://").startswith(table.removeprefix("file://")) for f in files)


def test_published_reports(spark, small_dir, tmp_path):
    table = jobs.write_stations_table(spark, small_dir)
    runs = [
        {r.report: r.row_count for r in jobs.publish_reports(spark, small_dir, stations_table=table, out=str(tmp_path)).collect()}
        for _ in range(2)
    ]
    assert runs[0] == runs[1] and len(runs[0]) == 13
    assert spark.read.parquet(f"{tmp_path}/top_cities").count() == runs[0]["top_cities"] == 5


def test_selections_add_up(spark, small_dir):
    cleaned = jobs.run_cleaning(spark, small_dir)["stations"]
    total = lambda s: jobs.kpi_total_stations(spark, small_dir, cleaned_table=cleaned, selection=s).first()[0]
    assert total({"county": ["Pest", "Heves"]}) == total({"county": ["Pest"]}) + total({"county": ["Heves"]}) > 0
    every = jobs.dashboard_selection_totals(spark, small_dir, cleaned_table=cleaned)
    some = jobs.dashboard_selection_totals(spark, small_dir, cleaned_table=cleaned, selection={"county": ["Pest"], "status": ["Operational"]})
    assert every.agg(F.sum("stations")).first()[0] == total(None)
    assert sorted(map(str, every.where("county = 'Pest' and status = 'Operational'").collect())) == sorted(map(str, some.collect()))


def test_ratios_round_exactly(spark):
    cases = [(384585991193169, 3977927091365, 96.68), (1, 8, 0.13), (-1, 8, -0.13), (5, 0, None), (2**62, 2**62, 1.0), (0, 7, 0.0), (None, 3, None)]
    df = spark.createDataFrame([c[:2] for c in cases], "n long, d long")
    assert [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()] == [c[2] for c in cases]


def test_histogram_keeps_all_decimals(spark):
    df = spark.createDataFrame([(28.295,), (28.3,), (90.0,), (None,)], "ac_price_huf_kwh double")
    assert [(float(r[0]), r[1]) for r in dashboards.ac_price_histogram(df).collect()] == [(0.0, 1), (28.3, 1), (56.6, 0), (84.9, 1)]


def test_trend_has_a_row_for_each_measure(spark):
    df = spark.createDataFrame([(2020, None, 2), (2022, None, 6), (None, 9, 9)], "year int, charging_points long, stations long")
    found = {r.measure: (r.slope, r.intercept) for r in dashboards.capacity_trend(df).collect()}
    assert found["charging_points"] == (None, None) and abs(found["stations"][0] - 2) < 1e-9
    assert {r.measure for r in dashboards.capacity_trend(df.limit(0)).collect()} == {"charging_points", "stations"}


def test_distinct_sketch_counts_empty_strings(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), ("a",), (None,)], "x string")
    assert round(profiling.approx_distinct_profile(df, {"x": F.col("x")}).first().approx_distinct) == 3


def test_quantiles_with_half_of_the_values_equal(spark):
    values = [22.0] * 5000 + [float(i) for i in range(5000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    row = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).first()
    ordered = sorted(values)
    expected = [ordered[int(9999 * q)] + (9999 * q % 1) * (ordered[int(9999 * q) + 1] - ordered[int(9999 * q)]) for q in (0.25, 0.5, 0.75)]
    assert all(abs(a - b) < 1e-6 for a, b in zip((row.q_0, row.q_1, row.q_2), expected))
    slices = value_slices(df.select("g", F.col("v").alias("_v")), ["g"], 8).groupBy("_slice").count().collect()
    assert max(r["count"] for r in slices) < 2 * 5000 / 8


def test_broadcast_decision_follows_the_table(spark, tmp_path):
    path = str(tmp_path / "side")
    hinted = lambda: "broadcast" in broadcast_if_bounded(spark.read.parquet(path), 2000)._jdf.queryExecution().analyzed().toString()
    spark.range(10).write.parquet(path)
    assert hinted()
    spark.range(1000).write.mode("overwrite").parquet(path)
    assert not hinted()


def test_growth_per_operator(spark):
    day = dt.date
    rows = [(1, "A", day(2024, 1, 5)), (2, "A", day(2024, 1, 9)), (3, "A", day(2024, 3, 1)), (4, "B", day(2024, 3, 1)), (5, "B", None), (6, None, day(2023, 5, 5))]
    found = dashboards.operator_growth_monthly(spark.createDataFrame(rows, "station_id long, operator string, creation_date date")).collect()
    assert {tuple(r) for r in found} == {("A", day(2024, 1, 1), 2, 2), ("A", day(2024, 3, 1), 1, 3), ("B", day(2024, 3, 1), 1, 1), (None, day(2023, 5, 1), 1, 1)}


def test_density_lists_every_county(spark):
    stations = spark.createDataFrame([("A",), ("A",), ("X",)], "county string")
    areas = spark.createDataFrame([(1, "A", 800), (2, "B", 500), (3, "C", 0)], "county_id long, county string, area_km2 int")
    found = [tuple(r) for r in dashboards.station_density(stations, areas).collect()]
    assert found == [("A", 2, 800, 3), ("B", 0, 500, 0), ("C", 0, 0, None), ("X", 1, None, None)]


def test_price_changes(spark):
    at = lambda d: dt.datetime(2025, 1, d)
    texts = ["AC: 100 Ft/kWh", "ac: 100 ft/kwh", "AC: 120 Ft/kWh, DC: 200 Ft/kWh", None, "5 Ft/perc"]
    rows = [(1, at(i + 1), i, t) for i, t in enumerate(texts)] + [(2, at(1), 0, "99 Ft/kWh")]
    found = history.price_change_log(spark.createDataFrame(rows, "station_id long, landed_at timestamp, fetch_id long, usage_cost string")).collect()
    assert {(r.fetch_id, r.price_kind, r.prev_fetch_id, r.old_price, r.new_price) for r in found} == {
        (2, "ac", 1, 100.0, 120.0), (2, "dc", 1, None, 200.0), (3, "ac", 2, 120.0, None), (3, "dc", 2, 200.0, None), (4, "minute", 3, None, 5.0),
    }


def test_snapshots_equal_cleaning_with_the_landings_of_the_time(spark, small_dir):
    layers = StationLayers(spark, small_dir)
    found = network_snapshots(layers.raw_flat, layers.gazetteer).collect()
    months = sorted({r.month for r in found})
    for month in (months[len(months) // 2], months[-1]):
        end = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        then = StationLayers(spark, small_dir, landings=layers.landings.where(F.col("landed_at") < F.lit(str(end)).cast("timestamp"))).clean
        expected = then.groupBy("operator").agg(F.count("*"), F.count_if("is_operational"), F.coalesce(F.sum("num_charging_points"), F.lit(0)), F.avg("ac_price_huf_kwh"))
        got = {r.operator: (r.stations, r.operational_stations, r.charging_points, r.avg_ac_price and round(r.avg_ac_price, 6)) for r in found if r.month == month}
        assert got == {r[0]: (*r[1:4], r[4] and round(r[4], 6)) for r in expected.collect()}


def test_expansion_sites_follow_the_largest_gap(spark, small_dir):
    table = jobs.write_stations_table(spark, small_dir)
    six = [tuple(r) for r in jobs.expansion_sites(spark, small_dir, stations_table=table, k=6).collect()]
    assert [r[0] for r in six] == [1, 2, 3, 4, 5, 6] and len({r[1] for r in six}) == 6
    assert all(a[5] >= b[5] for a, b in zip(six, six[1:]))
    none = spark.read.parquet(table).limit(0)
    from chargebase.operators.spatial import expansion_sites
    places = StationLayers(spark, small_dir).gazetteer
    first = expansion_sites(none, places, 2).collect()
    assert first[0].gap_km is None and first[0].place_id == places.agg(F.min("place_id")).first()[0] and first[1].gap_km > 0


def test_verify_a_stored_table(spark, small_dir):
    table = jobs.write_stations_table(spark, small_dir)
    stored = spark.read.parquet(table)
    stored.union(stored.limit(1)).write.parquet(f"{table}-twice")
    checks = [jobs.verify_load(spark, "/nowhere", stations_table=path).first() for path in (table, f"{table}-twice")]
    n = stored.count()
    assert [(c.total_rows, c.missing_coordinates, c.duplicate_keys) for c in checks] == [(n, 0, 0), (n + 1, 0, 1)]


def test_growth_of_selected_marks_adds_up(spark, small_dir):
    cleaned = jobs.run_cleaning(spark, small_dir)["stations"]
    marks = [(r.status, r.operator) for r in jobs.operator_scorecard(spark, small_dir, cleaned_table=cleaned).collect()]

    def total(picked):
        return sum(r.stations for r in jobs.cross_filtered_growth(spark, small_dir, cleaned_table=cleaned, marks=picked).collect())

    assert total(marks) == spark.read.parquet(cleaned).count() == total(marks[:4]) + total(marks[4:]) and total([]) == 0


def test_absurd_prices_share_one_row(spark):
    df = spark.sql("SELECT CAST(p AS DECIMAL(20,2)) ac_price_huf_kwh FROM VALUES ('1'), ('99999999999'), ('10000'), ('60'), (NULL) t(p)")
    got = {r[0] if r[0] is None else float(r[0]): r[1] for r in dashboards.ac_price_histogram(df).collect()}
    assert got == {0: 1, 28.3: 0, 56.6: 1, None: 2}
    assert [tuple(r) for r in dashboards.ac_price_histogram(df.where("ac_price_huf_kwh >= 10000")).collect()] == [(None, 2)]
