"""Search countries by part of their name or code, and everything built on it.

``match_countries`` is the bare match.  ``search`` is the entry point a search page
calls: it answers only ``byName`` and ``byCode`` with non-empty text (anything
else gives no rows), and by default is strict: a matched country whose tree has
an airport or runway lacking a required field, or a runway integer that does not
convert, fails the search.  ``strict=False`` gives NULLs instead.

``batch_search_counts`` replays a log of requests.  Requests are deduplicated by
id; each distinct (text, mode) pair is answered once against per-country tree
counts (a small fixed dimension): plain text by an equi-join on a substring
index of the names and codes, wildcard patterns by LIKE against the broadcast
dimension; the answers are joined back to the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.functions import interchange
from treeline.functions.like import check_criteria, lower_like, pattern_column, pattern_is_valid
from treeline.operators import conform, hierarchy
from treeline.plans.sizing import broadcast_if_small, materialize
from treeline.schemas import AIRPORT_COLUMNS, AIRPORT_RENAMES, AIRPORTS, COUNTRY_COLUMNS, RUNWAYS

# Declared airport column behind each renamed airport field.
AIRPORT_COLUMNS_SOURCE = {AIRPORT_RENAMES.get(c, c): c for c in AIRPORTS.names}

SEARCH_COLUMNS = {"byName": "name", "byCode": "code"}

# Distinct (text, mode) answers broadcast to the request log when at most this many.
ANSWERS_BROADCAST_ROWS = 2_000_000
# Substring index rows (country names and codes) broadcast when at most this many.
SUBSTRING_INDEX_ROWS = 2_000_000


def search_column(search_by: str) -> str:
    try:
        return SEARCH_COLUMNS[search_by]
    except KeyError:
        raise ValueError(f"search_by must be one of {sorted(SEARCH_COLUMNS)}, not {search_by!r}") from None


def match_countries(countries: DataFrame, criteria: str, search_by: str = "byName") -> DataFrame:
    """Countries whose lower-cased name (or code) is LIKE '%' + lower-cased text + '%'.

    Countries match whether or not they have airports.  Returns all country columns.
    """
    column = search_column(search_by)
    pattern = check_criteria(criteria)
    return countries.where(lower_like(F.col(column), F.lit(pattern)))


def guard_passes(criteria: str | None, search_by: str | None) -> bool:
    """Whether the search page answers this request at all."""
    return search_by in SEARCH_COLUMNS and criteria is not None and criteria != ""


def _matched(countries: DataFrame, criteria: str, search_by: str) -> DataFrame:
    if not guard_passes(criteria, search_by):
        return countries.where(F.lit(False))
    return match_countries(countries, criteria, search_by)


class StrictSearchError(RuntimeError):
    """A matched country holds an airport or runway a strict search cannot return."""


def failing_countries(counts: DataFrame) -> DataFrame:
    """(id, code, name, airport_faults, runway_faults) of the countries on which a strict search fails.

    ``counts`` are :func:`hierarchy.tree_counts` rows.
    """
    failing = counts.where((F.col("airport_faults") > 0) | (F.col("runway_faults") > 0))
    return failing.select("id", "code", "name", "airport_faults", "runway_faults")


def failing_country(counts: DataFrame) -> str | None:
    """Code of one country on which a strict search fails, from :func:`hierarchy.tree_counts` rows."""
    rows = failing_countries(counts).select("code").limit(1).collect()
    return rows[0].code if rows else None


def _raise_for(code: str) -> None:
    raise StrictSearchError(
        f"strict search failed: country {code} has an airport or runway lacking a required field "
        "or holding a runway integer that does not convert"
    )


def ensure_clean(members: tuple[DataFrame, DataFrame, DataFrame]) -> None:
    """Raise :class:`StrictSearchError` when a matched country's tree has failures.

    ``members`` come from :func:`hierarchy.tree_members` and are shared with the
    result.  The check is its own small job (one row per matched country is
    computed, at most one is fetched).  Failures are data, not errors raised inside
    a query plan, so the optimizer cannot move the check onto rows outside the
    result.
    """
    code = failing_country(hierarchy.counts_of(members))
    if code is not None:
        _raise_for(code)


def search(
    countries: DataFrame,
    airports: DataFrame,
    runways: DataFrame,
    criteria: str,
    search_by: str = "byName",
    strict: bool = True,
) -> DataFrame:
    """Nested, typed country trees of the countries the request matches."""
    members = hierarchy.tree_members(_matched(countries, criteria, search_by), airports, runways, selective=True)
    if strict:
        ensure_clean(members)
    return hierarchy.trees_of(members)


def search_json(
    countries: DataFrame, airports: DataFrame, runways: DataFrame, criteria: str, search_by: str = "byName"
) -> DataFrame:
    """The search in interchange form: airports as JSON strings holding runway JSON strings.

    Lenient: fields are as scanned, so nothing can fail a conversion.
    """
    matched = _matched(countries, criteria, search_by)
    return hierarchy.country_trees(matched, airports, runways, as_json=True, selective=True)


def search_counts(
    countries: DataFrame,
    airports: DataFrame,
    runways: DataFrame,
    criteria: str,
    search_by: str = "byName",
    strict: bool = True,
) -> DataFrame:
    """(id, code, name, airport_count, runway_count) per country in the search result."""
    matched = _matched(countries, criteria, search_by)
    # One row per matched country: computed once, checked, then returned.
    counts = materialize(hierarchy.tree_counts(matched, airports, runways, selective=True))
    if strict:
        code = failing_country(counts)
        if code is not None:
            _raise_for(code)
    return counts.select("id", "code", "name", "airport_count", "runway_count")


def search_listing(
    countries: DataFrame,
    airports: DataFrame,
    runways: DataFrame,
    criteria: str,
    search_by: str = "byName",
    strict: bool = True,
) -> DataFrame:
    """One row per runway element of the search result, or per airport without runways."""
    members = hierarchy.tree_members(_matched(countries, criteria, search_by), airports, runways, selective=True)
    if strict:
        ensure_clean(members)
    return hierarchy.listing_of(members).select(*hierarchy.LISTING_COLUMNS)


def normalized_requests(requests: DataFrame, *more: str) -> DataFrame:
    """(request_id, criteria, search_by, ...) with NULL text as '' and a NULL mode as 'byName'."""
    return requests.select(
        "request_id",
        F.coalesce(F.col("criteria"), F.lit("")).alias("criteria"),
        F.coalesce(F.col("search_by"), F.lit("byName")).alias("search_by"),
        *more,
    )


def answered_requests(requests: DataFrame, tree_stats: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Each distinct request id with its criteria and search_by and the outcome of :func:`answer_requests`."""
    normalized = normalized_requests(requests)
    reqs = normalized.dropDuplicates(["request_id"])
    # Repeated request rows are copies, so the distinct (text, mode) pairs can be
    # taken from the log as it is, without waiting for the de-duplication shuffle.
    answers = answer_probes(normalized.select("criteria", "search_by").distinct(), tree_stats, index)
    answers = broadcast_if_small(answers, ANSWERS_BROADCAST_ROWS, derived=True)
    # Fresh names: the answers derive from the requests, so their columns would clash.
    answers = answers.withColumnsRenamed({"criteria": "_criteria", "search_by": "_search_by"})
    on = (reqs["criteria"] == answers["_criteria"]) & (reqs["search_by"] == answers["_search_by"])
    return reqs.join(answers, on, "inner").drop("_criteria", "_search_by")


def answer_requests(requests: DataFrame, tree_stats: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """(request_id, status, country_count, airport_count, runway_count) per distinct request id.

    ``requests`` has request_id, criteria and search_by; NULL text is '' and a
    NULL mode is 'byName'.  ``tree_stats`` is :func:`hierarchy.tree_counts` over all
    countries, already written (it is read several times), and ``index`` their
    :func:`country_index`.  status is 'skipped' when the page would not search, 'error' when the
    search fails (a backslash that escapes nothing, or a strict failure among the
    matched countries), else 'ok'; counts are 0 unless 'ok'.
    """
    answered = answered_requests(requests, tree_stats, index)
    return answered.select("request_id", "status", "country_count", "airport_count", "runway_count")


def substring_index(targets: DataFrame, key: str, text: str) -> DataFrame:
    """(key, _sub): every distinct substring of each row's ``text``.

    A string of n characters has n(n+1)/2 substrings, so the index of a short,
    fixed-size dimension (country names and codes) stays small; its size is still
    checked before it is broadcast.
    """
    n = F.length(text)
    starts = targets.select(key, text, F.explode(F.when(n > 0, F.sequence(F.lit(1), n))).alias("_i"))
    spans = starts.select(
        key, text, "_i", F.explode(F.sequence(F.lit(1), F.length(text) - F.col("_i") + 1)).alias("_l")
    )
    return spans.select(key, F.expr(f"substring({text}, _i, _l)").alias("_sub")).distinct()


def country_index(countries: DataFrame) -> DataFrame:
    """(_key, _sub, _by): the substrings of every lower-cased country name and code by country id, written once."""
    parts = [
        substring_index(countries.select(F.col("id").alias("_key"), F.lower(column).alias("_text")), "_key", "_text")
        .withColumn("_by", F.lit(search_by))
        for search_by, column in SEARCH_COLUMNS.items()
    ]
    return materialize(parts[0].unionByName(parts[1]))


def judge_probes(probes: DataFrame) -> DataFrame:
    """The (criteria, search_by) pairs with whether the page searches for them and whether the pattern is valid."""
    pattern = pattern_column(F.col("criteria"))
    return probes.select(
        "criteria",
        "search_by",
        (F.col("search_by").isin(*SEARCH_COLUMNS) & (F.col("criteria") != F.lit(""))).alias("guard_ok"),
        pattern_is_valid(pattern).alias("pattern_ok"),
        F.lower(pattern).alias("_pattern"),
        (~F.col("criteria").rlike(r"[%_\\]")).alias("_plain"),
        F.lower(F.col("criteria")).alias("_text"),
    )


def match_probes(judged: DataFrame, countries: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """(criteria, search_by, _key): the id of every country that each judged pair finds.

    Plain text (no %, _ or backslash) matches a country exactly when it equals a
    substring of the lower-cased name or code, so those pairs are answered by an
    equi-join against a substring index of the country dimension.  Only patterns
    with wildcards are matched with LIKE, against the broadcast dimension; a
    pattern with a backslash that escapes nothing is an error and matches nothing.
    ``countries`` is a written table; ``index`` is their :func:`country_index`, for callers that answer often.
    """
    searchable = judged.where(F.col("guard_ok") & F.col("pattern_ok"))

    # Plain text: equi-join on the substring index, per search mode.
    index = broadcast_if_small(country_index(countries) if index is None else index, SUBSTRING_INDEX_ROWS)
    plain = searchable.where(F.col("_plain"))
    plain_hits = plain.join(index, (plain["_text"] == index["_sub"]) & (plain["search_by"] == index["_by"]), "inner")

    # Wildcard patterns: LIKE against the broadcast dimension.
    wild = searchable.where(~F.col("_plain"))
    names = broadcast_if_small(
        countries.select(F.col("id").alias("_key"), F.lower("name").alias("_name"), F.lower("code").alias("_code"))
    )
    target = F.when(wild["search_by"] == F.lit("byName"), names["_name"]).otherwise(names["_code"])
    wild_hits = wild.join(names, F.like(target, wild["_pattern"]), "inner")
    columns = ("criteria", "search_by", "_key")
    return plain_hits.select(*columns).unionByName(wild_hits.select(*columns))


def answer_probes(probes: DataFrame, tree_stats: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Outcome and result sizes of each distinct (criteria, search_by) pair.

    ``tree_stats`` is a written table (see :func:`batch_search_counts`), so the
    several uses below re-read it rather than re-derive the trees.
    """
    judged = judge_probes(probes)
    facts = tree_stats.select(
        F.col("id").alias("_key"),
        F.col("airport_count").alias("_airports"),
        F.col("runway_count").alias("_runways"),
        (F.col("airport_faults") + F.col("runway_faults")).alias("_faults"),
    )
    hits = match_probes(judged, tree_stats, index).join(broadcast_if_small(facts), "_key")
    per_probe = hits.groupBy("criteria", "search_by").agg(
        F.count("_key").alias("countries"),
        F.sum("_airports").cast("bigint").alias("airports"),
        F.sum("_runways").cast("bigint").alias("runways"),
        F.sum("_faults").alias("faults"),
    )
    answered = judged.join(per_probe, ["criteria", "search_by"], "left")
    status = (
        F.when(~F.col("guard_ok"), F.lit("skipped"))
        .when(~F.col("pattern_ok"), F.lit("error"))
        .when(F.coalesce(F.col("faults"), F.lit(0)) > 0, F.lit("error"))
        .otherwise(F.lit("ok"))
    )
    ok = status == F.lit("ok")
    zero = F.lit(0).cast("bigint")
    return answered.select(
        "criteria",
        "search_by",
        status.alias("status"),
        F.when(ok, F.coalesce(F.col("countries"), zero)).otherwise(zero).cast("bigint").alias("country_count"),
        F.when(ok, F.coalesce(F.col("airports"), zero)).otherwise(zero).alias("airport_count"),
        F.when(ok, F.coalesce(F.col("runways"), zero)).otherwise(zero).alias("runway_count"),
    )


def batch_search_counts(
    requests: DataFrame, countries: DataFrame, airports: DataFrame, runways: DataFrame
) -> DataFrame:
    """Replay logged search requests: outcome and result sizes of every request id."""
    stats = materialize(hierarchy.tree_counts(countries, airports, runways))
    return answer_requests(requests, stats)


def decode_search_json(trees_json: DataFrame) -> DataFrame:
    """Typed nested trees from the interchange form of :func:`search_json`.

    The airport JSON strings and the runway JSON strings inside them are decoded
    with their schemas, the ``{}`` placeholders dropped, and the runway text
    converted as :func:`conform.typed_runways` does.
    """
    airport_fields = [T.StructField(n, AIRPORTS.schema[AIRPORT_COLUMNS_SOURCE[n]].dataType) for n in AIRPORT_COLUMNS]
    airport_schema = T.StructType(airport_fields + [T.StructField("runways", T.ArrayType(T.StringType()))])
    runway_schema = T.StructType(
        [T.StructField("runway_id", T.LongType())]
        + [T.StructField(n, RUNWAYS.schema[n].dataType) for n in RUNWAYS.names[1:]]
    )
    def typed(parsed):
        return F.struct(*conform.typed_runway_columns(source=parsed))

    airports = interchange.decode_airport_json(F.col("airports"), airport_schema, runway_schema, typed)
    return trees_json.select(*COUNTRY_COLUMNS, airports.alias("airports"))
