"""Search, report and tree behaviour on the hand-sized edge directory."""

from __future__ import annotations

import pytest

from tests.fixtures import edge_directory
from treeline.functions.like import SearchPatternError, is_valid_like
from treeline.operators import hierarchy, search, summaries
from treeline.operators.search import StrictSearchError
from treeline.plans.report import report


@pytest.fixture(scope="module")
def d(spark):
    return edge_directory(spark)


def _codes(df):
    return sorted(r.code for r in df.collect())


def test_name_search_nests_airports_and_runways(d):
    trees = search.search(d.countries, d.airports, d.runways, "GREECE", "byName", strict=False).collect()
    assert [t.code for t in trees] == ["GR"]
    airports = trees[0].airports
    assert [a.airport_id for a in airports] == [10, 11, 12]
    assert [len(a.runways) for a in airports] == [2, 1, 0]
    assert airports[1].runways[0].lighted is True  # 'false' is not '0'
    assert airports[0].runways[0].le_displaced_threshold_ft == 200


def test_match_is_a_contains_like(d):
    assert _codes(search.search(d.countries, d.airports, d.runways, "bar", "byName")) == ["BB", "BL"]
    assert _codes(search.search(d.countries, d.airports, d.runways, "b", "byCode")) == ["BB", "BL"]
    assert _codes(search.match_countries(d.countries, "b", "byCode")) == ["BB", "BL", "ZB"]
    assert _codes(search.search(d.countries, d.airports, d.runways, "barthelemy", "byName")) == []
    assert _codes(search.search(d.countries, d.airports, d.runways, "gr_ece", "byName")) == ["GR"]
    assert _codes(search.match_countries(d.countries, "", "byName")) == sorted(c for _, c, _ in
                                                                               [(0, r.code, 0) for r in d.countries.collect()])


def test_guard_gives_empty_result_with_schema(d):
    full = search.search(d.countries, d.airports, d.runways, "Greece", "byName", strict=False)
    for criteria, mode in [("", "byName"), ("Greece", "byIata"), ("Greece", "byname")]:
        empty = search.search(d.countries, d.airports, d.runways, criteria, mode)
        assert empty.count() == 0
        assert empty.schema == full.schema


def test_backslash_that_escapes_nothing_is_an_error(d):
    with pytest.raises(SearchPatternError):
        search.match_countries(d.countries, "gr\\eece", "byName")
    assert is_valid_like("%a\\%b%") and is_valid_like("%a\\\\%") and not is_valid_like("%\\q%")


def test_strict_search_fails_on_bad_length_lenient_gives_null(d):
    with pytest.raises(StrictSearchError, match="country XC"):
        search.search(d.countries, d.airports, d.runways, "Twin", "byName").collect()
    with pytest.raises(StrictSearchError, match="strict search failed"):
        search.search_counts(d.countries, d.airports, d.runways, "Twin", "byName").collect()
    with pytest.raises(StrictSearchError, match="strict search failed"):
        search.search_listing(d.countries, d.airports, d.runways, "Twin", "byName").collect()
    trees = search.search(d.countries, d.airports, d.runways, "Twin", "byName", strict=False).collect()
    lengths = {a.airport_id: a.runways[0].length_ft for t in trees for a in t.airports}
    assert lengths == {60: 1500, 70: None}
    # A bad value in an unmatched country does not fail a strict search.
    assert search.search_counts(d.countries, d.airports, d.runways, "Greece", "byName").count() == 1
    assert search.search_listing(d.countries, d.airports, d.runways, "Greece", "byName").count() == 4
    assert search.search(d.countries, d.airports, d.runways, "Greece", "byName").count() == 1


def test_strict_search_ignores_unmatched_bad_rows_on_tables(spark, data_root):
    import os

    from treeline.sources.tables import Directory

    t = Directory.read(spark, os.path.join(data_root, "sf0.001"))
    counts = search.search_counts(t.countries, t.airports, t.runways, "ro", "byName", strict=False).collect()
    listing = search.search_listing(t.countries, t.airports, t.runways, "ro", "byName")
    assert {r.country_code for r in listing.collect()} == {r.code for r in counts}


def test_search_counts_and_listing(d):
    counts = {r.code: (r.airport_count, r.runway_count) for r in
              search.search_counts(d.countries, d.airports, d.runways, "a", "byName").collect()}
    assert counts == {"BB": (1, 1), "BL": (1, 1), "NA": (1, 0)}
    listing = search.search_listing(d.countries, d.airports, d.runways, "Greece", "byName").collect()
    assert sorted((r.airport_id, r.runway_id) for r in listing) == [(10, 100), (10, 101), (11, 102), (12, None)]


def test_histogram_and_maps_round_trip(d):
    hist = {r.name: [(p.surface, p["count"]) for p in r.surface_with_count]
            for r in summaries.surface_histogram(d.countries, d.airports, d.runways).collect()}
    assert hist == {"Barbados": [("CON", 1)], "Greece": [("ASP", 2), ("asp", 1)], "Twin": [("GRS", 2)]}
    maps = summaries.surface_histogram_maps(d.countries, d.airports, d.runways)
    assert [list(m.items()) for m in [r for r in maps.collect() if r.name == "Greece"][0].surface_with_count] == [
        [("ASP", 2)], [("asp", 1)]]
    # Reverse each list first: flattening sorts, whatever order the maps come in.
    from pyspark.sql import functions as F
    back = summaries.flatten_surface_maps(maps.select("name", F.reverse("surface_with_count").alias("surface_with_count")))
    assert {r.name: [(p.surface, p["count"]) for p in r.surface_with_count] for r in back.collect()} == hist


def test_nesting_then_flattening_equals_listing(d):
    trees = hierarchy.country_trees(d.countries, d.airports, d.runways)
    flat = sorted(tuple(r) for r in hierarchy.flatten_trees(trees).collect())
    listing = sorted(tuple(r) for r in hierarchy.tree_listing(d.countries, d.airports, d.runways).drop("bad").collect())
    assert flat == listing
    nested = {r.code: (r.airport_count, r.runway_count) for r in hierarchy.nested_counts(trees).collect()}
    counted = {r.code: (r.airport_count, r.runway_count)
               for r in hierarchy.tree_counts(d.countries, d.airports, d.runways).collect()}
    assert nested == counted


def test_substring_index_lists_every_substring_once(spark):
    df = spark.createDataFrame([("a", "abca"), ("b", "é"), ("c", "")], "k string, t string")
    got = sorted(map(tuple, search.substring_index(df, "k", "t").collect()))
    expected = sorted({("a", "abca"[i:j]) for i in range(4) for j in range(i + 1, 5)} | {("b", "é")})
    assert got == expected


def test_probe_answers(spark, d):
    stats = hierarchy.tree_counts(d.countries, d.airports, d.runways)
    probes = spark.createDataFrame(
        [("bar", "byName"), ("gr_ece", "byName"), ("b", "byCode"), ("", "byName"), ("gr\\eece", "byName"),
         ("twin", "byName"), ("barthelemy", "byName"), ("Greece", "byIata"), ("%", "byCode")],
        "criteria string, search_by string",
    )
    got = {(r.criteria, r.search_by): (r.status, r.country_count, r.airport_count, r.runway_count)
           for r in search.answer_probes(probes, stats).collect()}
    assert got[("bar", "byName")] == ("ok", 2, 2, 2)
    assert got[("gr_ece", "byName")] == ("ok", 1, 3, 3)
    assert got[("b", "byCode")] == ("ok", 2, 2, 2)
    assert got[("", "byName")] == ("skipped", 0, 0, 0)
    assert got[("gr\\eece", "byName")] == ("error", 0, 0, 0)
    assert got[("twin", "byName")] == ("error", 0, 0, 0)
    assert got[("barthelemy", "byName")] == ("ok", 0, 0, 0)
    assert got[("Greece", "byIata")] == ("skipped", 0, 0, 0)
    assert got[("%", "byCode")] == ("error", 0, 0, 0)  # matches every country, Twin among them
