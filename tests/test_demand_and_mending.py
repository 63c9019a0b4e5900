"""Demand from the request log, the mended directory, export changes and nearest airports,
each against a plain version of itself on small rows that are made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from tests.fixtures import edge_directory
from treeline.operators import changes, demand, hierarchy, nearest, search
from treeline.plans import mend
from treeline.plans.sizing import materialize
from treeline.sources.tables import Directory


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


REQUESTS = [
    (1, "Grece ", "byName"), (1, "Grece ", "byName"), (2, "grece ", None), (3, "barbado", "byName"), (4, "saint barthelemy", "byName"),
    (5, "twin", "byName"), (6, "xyz", "byCode"), (7, None, "byName"), (8, "%zz", "byName"),
]


def edits(a: str, b: str) -> int:
    """How many characters to insert, delete or replace to turn one text into the other."""
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def test_suggestions_are_all_closest_names(spark):
    d = edge_directory(spark)
    requests = spark.createDataFrame(REQUESTS, "request_id long, criteria string, search_by string")
    got = {(r.criteria, r.name, r.distance, r.request_count)
           for r in demand.search_suggestions(requests, d.countries, d.airports, d.runways).collect()}
    names = ["Greece", "Barbados", "Saint Barthélemy", "Namibia", "Twin", "Twin"]
    expected = set()
    for text, n in (("grece ", 2), ("saint barthelemy", 1), ("%zz", 1)):
        distances = {name: edits(text.strip(" "), name.lower()) for name in names}
        expected |= {(text, name, x, n) for name, x in distances.items() if x == min(distances.values())}
    assert got == expected


def test_demand_counts_the_utc_day_in_any_time_zone(spark):
    d = edge_directory(spark)
    requests = spark.sql(
        "SELECT 1L AS request_id, timestamp'2026-10-05 23:30:00Z' AS requested_at, 'gree' AS criteria, 'byName' AS search_by"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        rows = demand.daily_country_demand(requests.union(requests), d.countries).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [(date(2026, 10, 5), 1, "GR", "Greece", 1)]


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def test_no_search_fails_on_a_mended_directory(spark, folder, scratch):
    d = Directory.read(spark, folder)
    before = hierarchy.tree_counts(d.countries, d.airports, d.runways)
    assert search.failing_countries(before).count() > 0
    summary = mend.mend_directory(d, f"{scratch}/once")
    new = Directory.read(spark, f"{scratch}/once")
    counts = hierarchy.tree_counts(new.countries, new.airports, new.runways)
    assert search.failing_countries(counts).count() == 0
    assert summary.count() == d.countries.count()
    assert summary.agg(F.sum("airport_count")).first() == counts.agg(F.sum("airport_count")).first()
    mend.write_mended(new, f"{scratch}/twice")
    again = Directory.read(spark, f"{scratch}/twice")
    for name in ("countries", "airports", "runways"):
        assert _bag(getattr(again, name)) == _bag(getattr(new, name))
    assert spark.read.parquet(f"{scratch}/twice/{mend.MENDED_VALUES}.parquet").count() == 0


def test_mended_values_keep_their_old_text(spark, scratch):
    d = edge_directory(spark)
    length = F.when(F.col("id") == 100, " 8000 ").otherwise(F.col("length_ft"))
    mend.write_mended(Directory(d.countries, d.airports, d.runways.withColumn("length_ft", length)), scratch + "/new")
    values = _bag(spark.read.parquet(f"{scratch}/new/{mend.MENDED_VALUES}.parquet"))
    assert values == {(100, 10, "length_ft", " 8000 ", "8000"): 1, (700, 70, "length_ft", "12.5", None): 1}


def test_changes_by_comparing_value_sets(spark):
    draw = random.Random(3)
    make = lambda: [(draw.randrange(12), draw.choice(["a", "b", None]), draw.choice([1, 2, None])) for _ in range(25)]
    old, new = make(), make()
    schema = "id long, name string, size int"
    got = {}
    for r in changes.export_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect():
        got[r.id, r.field] = (r.change, r.old_values, r.new_values)
    expected = {}
    for i in {r[0] for r in old + new}:
        sides = [[r for r in rows if r[0] == i] for rows in (old, new)]
        if not all(sides):
            expected[i, None] = ("removed" if sides[0] else "added", None, None)
            continue
        for n, field in enumerate(("name", "size"), 1):
            a, b = (sorted({str(r[n]) for r in rows if r[n] is not None}) for rows in sides)
            if a != b:
                expected[i, field] = ("changed", a, b)
    assert got == expected


def _distance(a, b) -> float:
    (p, q), (r, s) = ((math.radians(x) for x in a), (math.radians(x) for x in b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * nearest.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_airports_equal_all_distances(spark):
    draw = random.Random(8)
    rows = [(n, draw.uniform(-90, 90), draw.uniform(-180, 180), draw.choice(["small_airport", "closed", None])) for n in range(60)]
    rows += [(100 + n, 47 + draw.random() / 50, 8 + draw.random() / 50, "heliport") for n in range(150)]
    rows += [(300 + n, 10.0, 20.0, "heliport") for n in range(9)]
    rows += [(5, 47.0, 8.0, "closed"), (6, 10.0, 20.0, "heliport"), (6, 10.0, 20.0, "heliport"), (7, 0.0, 180.0, None), (8, 0.0, -180.0, None),
             (9, 90.0, 5.0, None), (400, 90.0, 99.0, None), (401, 91.0, 0.0, None), (402, None, 0.0, None)]
    df = spark.createDataFrame(rows, "id long, lat double, lon double, type string").select(
        "id", F.col("lat").cast("decimal(18,6)").alias("latitude_deg"), F.col("lon").cast("decimal(18,6)").alias("longitude_deg"), "type"
    )
    places = collections.defaultdict(list)
    for r in df.collect():
        if r.latitude_deg is not None and -90 <= r.latitude_deg <= 90:
            places[r.id].append(((float(r.latitude_deg), float(r.longitude_deg)), r.type != "closed"))
    got = collections.defaultdict(list)
    for r in nearest.nearest_airports(df).orderBy("id", "pos").collect():
        got[r.id].append((r.nearest_id, r.distance_km))
    assert set(got) == set(places)
    for i, own in places.items():
        all_others = sorted(
            (min(_distance(p, q) for p, _ in own for q, is_open in held if is_open), j)
            for j, held in places.items() if j != i and any(is_open for _, is_open in held)
        )
        assert len(got[i]) == 3
        for (j, km), (expected, _) in zip(got[i], all_others):
            assert km == pytest.approx(expected, abs=1e-3)
    assert [j for j, _ in got[305]] == [6, 300, 301]


def test_nearest_airports_send_each_neighbour_to_few_cubes(spark):
    places = spark.range(4000).select(
        F.col("id").alias("nearest_id"),
        F.degrees(F.asin(F.col("id") / 2000 - 1)).alias("lat"),
        ((F.col("id") * 137.508) % 360 - 180).alias("lon"),
    )
    sent = nearest._for_cubes_near(places, nearest._first_reach(places))
    assert sent.select("nearest_id").distinct().count() == 4000
    assert sent.count() < 4 * 4000


def test_materialized_counts_serve_the_searches_in_vain(spark):
    d = edge_directory(spark)
    stats = materialize(hierarchy.tree_counts(d.countries, d.airports, d.runways))
    requests = spark.createDataFrame(REQUESTS, "request_id long, criteria string, search_by string")
    got = {tuple(r) for r in demand.unanswered_searches(requests, stats).collect()}
    assert got == {("grece ", "byName", "ok", 2), ("saint barthelemy", "byName", "ok", 1), ("twin", "byName", "error", 1),
                   ("xyz", "byCode", "ok", 1), ("", "byName", "skipped", 1), ("%zz", "byName", "ok", 1)}
