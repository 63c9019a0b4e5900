"""Properties that hold whatever the data: totals agree across forms, and the
partitioning of the input never changes a result."""

from __future__ import annotations

import collections
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from treeline.operators import audits, hierarchy, joins, search, summaries
from treeline.sources.tables import Directory


@pytest.fixture(scope="module")
def d(spark, data_root):
    return Directory.read(spark, os.path.join(data_root, "odd"))


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def test_histogram_totals_equal_joined_runways_with_surface(d):
    hist = summaries.surface_histogram(d.countries, d.airports, d.runways)
    total = hist.select(F.aggregate("surface_with_count", F.lit(0).cast("bigint"),
                                    lambda acc, p: acc + p["count"]).alias("n")).agg(F.sum("n")).first()[0]
    joined = joins.runways_with_country(d.countries, d.airports, d.runways).where(F.col("surface").isNotNull())
    assert total == joined.count()


def test_report_counts_equal_pairs(d):
    counts = summaries.airport_count_per_country(d.countries, d.airports)
    assert counts.agg(F.sum("airport_count")).first()[0] == joins.countries_with_airports(d.countries, d.airports).count()


@pytest.mark.parametrize("parts", [1, 7])
def test_repartitioning_changes_no_result(spark, d, parts):
    shuffled = Directory(
        d.countries.repartition(parts), d.airports.repartition(parts), d.runways.repartition(parts, "le_ident")
    )
    for build in (
        lambda x: summaries.surface_counts(x.countries, x.airports, x.runways),
        lambda x: summaries.ident_frequency(x.runways),
        lambda x: hierarchy.tree_counts(x.countries, x.airports, x.runways),
        lambda x: hierarchy.tree_listing(x.countries, x.airports, x.runways),
        lambda x: audits.duplicate_id_audit(x.airports, x.runways),
        lambda x: search.search_counts(x.countries, x.airports, x.runways, "a", "byName", strict=False),
    ):
        assert _bag(build(shuffled)) == _bag(build(d))


def test_results_do_not_depend_on_ansi_mode(spark, data_root, d):
    from treeline.plans import load
    from treeline.operators import conform

    lines = spark.read.parquet(os.path.join(data_root, "odd", "csv_lines.parquet"))
    builds = (
        lambda: conform.typed_runways(d.runways),
        lambda: conform.runway_conversion_audit(d.runways),
        lambda: load.load_table(lines, "airports"),
        lambda: load.malformed_records(lines),
        lambda: search.search_counts(d.countries, d.airports, d.runways, "a", "byName", strict=False),
    )
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        with_ansi = [_bag(b()) for b in builds]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        without_ansi = [_bag(b()) for b in builds]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert with_ansi == without_ansi


def test_a_table_that_grows_in_place_is_checked_again(spark, tmp_path):
    from treeline.plans.sizing import broadcast_if_small

    def is_broadcast(rows: int) -> bool:
        pd.DataFrame({"code": [str(i) for i in range(rows)]}).to_parquet(tmp_path / "countries.parquet")
        table = spark.read.parquet(str(tmp_path / "countries.parquet"))
        return "strategy=broadcast" in broadcast_if_small(table, 2)._jdf.queryExecution().analyzed().toString()

    assert is_broadcast(2)
    assert not is_broadcast(3)


def test_scale_settings():
    from treeline.session import scale_settings

    big = scale_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(scale_settings(10**6, 8)["spark.sql.shuffle.partitions"]) == 16
    with pytest.raises(ValueError):
        scale_settings(1, 0)
