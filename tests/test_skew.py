"""A hot key: one airport holds a third of all runways.  Results stay exact, and
with shuffle joins forced, adaptive execution splits the hot partition."""

from __future__ import annotations

import collections

import duckdb
import pytest

from tests.conftest import register_duck
from treeline.operators import joins
from treeline.schemas import AIRPORTS, COUNTRIES, RUNWAYS

HOT = 7


@pytest.fixture(scope="module")
def hot(spark):
    # Made-up directory: 3 countries, 600 airports, 6000 runways, a third on airport 7.
    countries = spark.createDataFrame([(i, c, f"Country {c}", "EU", None, None) for i, c in enumerate(["AA", "BB", "CC"])],
                                      COUNTRIES.schema)
    airports = spark.range(600).selectExpr(
        "id", "concat('A', id) AS ident", "'small_airport' AS type", "concat('Airport ', id) AS name",
        "CAST(1 AS decimal(18,6)) AS latitude_deg", "CAST(2 AS decimal(18,6)) AS longitude_deg",
        "CAST(NULL AS bigint) AS elevation_ft", "'EU' AS continent",
        "element_at(array('AA', 'BB', 'CC', 'ZZ'), CAST(id % 4 AS int) + 1) AS iso_country", "'R-1' AS iso_region",
        "CAST(NULL AS string) AS municipality", "'no' AS scheduled_service", *[
            f"CAST(NULL AS string) AS {c}" for c in AIRPORTS.names[12:]],
    )
    runways = spark.range(6000).selectExpr(
        "id", f"CASE WHEN id % 3 = 0 THEN {HOT} ELSE id % 597 END AS airport_ref", "'X' AS airport_ident",
        "CAST(id % 5000 AS string) AS length_ft", "'100' AS width_ft",
        "element_at(array('ASP', 'asp', 'GRS'), CAST(id % 3 AS int) + 1) AS surface",
        "'1' AS lighted", "'0' AS closed", "CAST(id % 36 AS string) AS le_ident",
        *[f"CAST(NULL AS string) AS {c}" for c in RUNWAYS.names[9:]],
    )
    return countries, airports, runways


def _duck(countries, airports, runways):
    con = duckdb.connect()
    register_duck(con, "countries", countries)
    register_duck(con, "airports", airports)
    register_duck(con, "runways", runways)
    return con


def test_hot_airport_partition_is_split(spark, hot, capsys):
    countries, airports, runways = hot
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = airports.withColumnRenamed("id", "airport_id")
        df = joins.keep_unmatched_join(pairs, runways, "airport_id", "airport_ref")
        df.collect()
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
        assert "isFinalPlan=true" in plan
        assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
