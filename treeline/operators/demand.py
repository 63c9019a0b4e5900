"""What users ask the search page for: demand by country and day, searches in vain, and suggestions.

All of it comes from the log of search requests.  Requests are counted once per id, and
texts are matched once per distinct (text, mode) pair, so the work on the countries does not
grow with the number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.functions.convert import utc_date
from treeline.operators import hierarchy, search
from treeline.plans.sizing import broadcast_if_small, materialize


def daily_country_demand(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """(day, id, code, name, request_count): distinct requests that asked for a country, by UTC day sent.

    A request asks for every country that its text matches, with or without airports.
    """
    sent = search.normalized_requests(requests, utc_date(F.col("requested_at")).alias("day"))
    per_text = (
        sent.dropDuplicates(["request_id"])
        .groupBy("day", "criteria", "search_by")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    asked = materialize(per_text)
    judged = search.judge_probes(asked.select("criteria", "search_by").distinct())
    hits = search.match_probes(judged, countries)
    counts = asked.join(hits, ["criteria", "search_by"]).groupBy("day", "_key").agg(F.sum("n").alias("request_count"))
    named = counts.join(countries.select("id", "code", "name"), F.col("_key") == F.col("id"))
    return named.select("day", "id", "code", "name", "request_count")


def unanswered_searches(requests: DataFrame, tree_stats: DataFrame) -> DataFrame:
    """(criteria, search_by, status, request_count) of the searches that showed no country.

    ``tree_stats`` is a written table of :func:`hierarchy.tree_counts`.  Texts that differ
    in case alone are one search; status tells why it showed nothing.
    """
    vain = search.answered_requests(requests, tree_stats).where(F.col("country_count") == 0)
    return vain.groupBy(F.lower("criteria").alias("criteria"), "search_by", "status").agg(
        F.count(F.lit(1)).alias("request_count")
    )


def search_suggestions(
    requests: DataFrame, countries: DataFrame, airports: DataFrame, runways: DataFrame
) -> DataFrame:
    """(criteria, id, name, distance, request_count): the closest country names for each name that found nothing.

    Distance is the number of characters to insert, delete or replace, in lower case and
    without the spaces at the ends; all countries at the least distance are listed.  Countries
    that no search can show are left out.
    """
    stats = materialize(hierarchy.tree_counts(countries, airports, runways))
    vain = unanswered_searches(requests, stats).where(
        (F.col("status") == "ok") & (F.col("search_by") == "byName")
    )
    vain = materialize(vain.select("criteria", "request_count", F.btrim("criteria", F.lit(" ")).alias("_typed")))
    names = stats.select("id", "name", F.btrim(F.lower("name"), F.lit(" ")).alias("_name"))
    # No name is closer than the difference in length, and the shortest is no farther than the longer
    # of it and the text; so much longer names need no comparison.
    shortest = names.agg(F.min(F.length("_name"))).first()[0] or 0
    typed = vain.select("_typed").distinct()
    farthest = F.greatest(F.length("_typed"), F.lit(shortest))
    pairs = typed.join(broadcast_if_small(names), F.length("_name") - F.length("_typed") <= farthest)
    measured = pairs.select("_typed", "id", "name", F.levenshtein("_name", "_typed").alias("distance"))
    closest = measured.withColumn("_least", F.min("distance").over(Window.partitionBy("_typed")))
    suggested = closest.where(F.col("distance") == F.col("_least"))
    return vain.join(suggested, "_typed").select("criteria", "id", "name", "distance", "request_count")
