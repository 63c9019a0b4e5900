"""Streaming jobs: after any number of runs over growing input, the output equals
the batch job over all input; a batch that ran twice still counts once."""

from __future__ import annotations

import collections
import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from treeline.operators import search, summaries
from treeline.plans import load
from treeline.streaming import jobs as streams
from treeline.streaming.sinks import  stream_parquet

CHUNKS = 4


def _chunk_files(spark, df, key, scratch, name):
    """Write ``df`` as CHUNKS single-file Parquet parts split on ``key``; return their paths."""
    paths = []
    for i in range(CHUNKS):
        out = os.path.join(scratch, f"{name}-part{i}")
        df.where(F.abs(F.hash(key)) % CHUNKS == i).coalesce(1).write.parquet(out)
        paths.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    return paths


def _feed(paths, source):
    for p in paths:
        shutil.copy(p, os.path.join(source, os.path.basename(os.path.dirname(p)) + ".parquet"))


def _counter(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _two_runs(spark, scratch, df, key, name, run):
    source = os.path.join(scratch, f"{name}-source")
    os.makedirs(source)
    parts = _chunk_files(spark, df, key, scratch, name)
    folders = streams.StreamFolders(os.path.join(scratch, f"{name}-stream"))
    _feed(parts[:2], source)
    run(stream_parquet(spark, source, df.schema, max_files_per_trigger=1), folders)
    _feed(parts[2:], source)
    run(stream_parquet(spark, source, df.schema, max_files_per_trigger=1), folders)
    return folders


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_airport_counts_resume(spark, data_root, scratch, folder_name):
    folder = os.path.join(data_root, folder_name)
    airports = spark.read.parquet(os.path.join(folder, "airports.parquet"))
    countries = spark.read.parquet(os.path.join(folder, "countries.parquet"))
    folders = _two_runs(
        spark, scratch, airports, "id", "airports", lambda s, f: streams.run_airport_counts(s, countries, f)
    )
    got = streams.read_airport_counts(spark, folders)
    assert _counter(got) == _counter(summaries.airport_count_per_country(countries, airports))
    assert len(glob.glob(os.path.join(folders.output("airport_counts"), "batch=*"))) == CHUNKS


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_load_airports_stream(spark, data_root, scratch, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines = spark.read.parquet(os.path.join(folder, "csv_lines.parquet"))
    folders = _two_runs(spark, scratch, lines, "line_no", "lines", streams.run_load_airports)
    got = streams.read_loaded_airports(spark, folders)
    assert _counter(got) == _counter(load.load_table(lines, "airports"))
    quarantine = streams.read_quarantine(spark, folders)
    expected = load.malformed_records(lines).where("table_name = 'airports'").drop("table_name")
    assert _counter(quarantine.select("path", "line_no", "line", "reason")) == _counter(expected)


@pytest.mark.parametrize("newest_first", [False, True])
def test_search_requests_stream(spark, folder, scratch, newest_first):
    requests = spark.read.parquet(os.path.join(folder, "search_requests.parquet"))
    countries = spark.read.parquet(os.path.join(folder, "countries.parquet"))
    airports = spark.read.parquet(os.path.join(folder, "airports.parquet"))
    runways = spark.read.parquet(os.path.join(folder, "runways.parquet"))
    # Chunks by arrival, fed in either order; each also repeats the last rows of the one before
    # (client retries delivered in a later batch).
    ordered = requests.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("received_at", "request_id")))
    ranked = ordered.withColumn("_rank", F.row_number().over(Window.partitionBy("_chunk").orderBy(F.desc("received_at"))))
    retries = ranked.where("_rank <= 5").withColumn("_chunk", F.col("_chunk") + 1).where(f"_chunk <= {CHUNKS}")
    chunked = ordered.unionByName(retries.drop("_rank"))
    source = os.path.join(scratch, "requests-source")
    os.makedirs(source)
    parts = []
    for i in range(1, CHUNKS + 1):
        out = os.path.join(scratch, f"requests-part{i}")
        chunked.where(f"_chunk = {i}").drop("_chunk").coalesce(1).write.parquet(out)
        parts.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    if newest_first:
        parts.reverse()
    folders = streams.StreamFolders(os.path.join(scratch, "requests-stream"))
    for batch in (parts[:2], parts[2:]):
        _feed(batch, source)
        stream = stream_parquet(spark, source, requests.schema, max_files_per_trigger=1)
        streams.run_search_requests(spark, stream, countries, airports, runways, folders)
    got = streams.read_search_answers(spark, folders)
    expected = search.batch_search_counts(requests, countries, airports, runways)
    assert _counter(got) == _counter(expected)
    assert got.count() == requests.select("request_id").distinct().count()
