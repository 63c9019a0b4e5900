"""Plan shape: the jobs stay on the JVM, avoid Cartesian products, push filters
and column lists into the Parquet scan and plan top-k without a full sort."""

from __future__ import annotations

import os

import pytest
from treeline.plans import load
from treeline.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_export_path_filter_reaches_scan(spark, folder, capsys):
    lines = read_table(spark, folder, "csv_lines")
    text = plan_text(load.load_table(lines, "airports"), capsys)
    assert "StringStartsWith(path,airports/)" in text
