"""Loading export lines: the Spark parser agrees with a plain-Python scanner.

Hand-made lines cover each rule (some lines are deliberately broken, made up for
the test), and every line of the sf0.01 and odd exports is checked as well.
"""

from __future__ import annotations

import collections
import os

import pytest

from tests import csv_rules
from treeline.plans import load
from treeline.schemas import AIRPORTS, COUNTRIES, RUNWAYS, Descriptor, DescriptorError
from treeline.sources.export_lines import malformed_lines, parse_lines
from treeline.sources.files import load_or_empty

SMALL = Descriptor("small", "small.csv", (("id", "Long"), ("code", "String"), ("lat", "BigDecimal"), ("kw", "String")))

# Made-up lines: valid, broken and borderline records of a four-column table.
HAND_LINES = [
    '"id","code","lat","kw"',
    '1,"NA",1.23456789,',
    '2,"B",oops,"x"',
    '3,"C"',
    '4,"D",1,"x","extra"',
    '5,"",2,"a ""q"", b"',
    ',"F",3,"z"',
    "",
    " ",
    '6,"G,H",-0.0000005,""',
    '7,G"H,1,x',
    '8,"open,1,x',
    '9,"x"y,1,x',
    "10,abc,1.5,  spaced  ",
    "-11,z,-12.5,k",
    "+12,z,1,k",
    "13,z,1.,k",
    "14,z,.5,k",
    "9223372036854775807,z,999999999999.9999994,k",
    "9223372036854775808,z,1,k",
    "15,z,1000000000000,k",
    "16,z,0001,k",
    "17,z, 1,k",
    '18,"tab\there",1,"' + "long" * 3000 + '"',
    "19,z,1,k\r",
]


def _expected(lines, descriptor):
    kept, dropped = [], []
    for no, line in enumerate(lines, 1):
        reason, values = csv_rules.classify(line, descriptor.columns)
        if reason is None:
            kept.append(values)
        else:
            dropped.append((no, line, reason))
    return kept, dropped


def _lines_df(spark, lines):
    return spark.createDataFrame(
        [("small.csv", i, line) for i, line in enumerate(lines, 1)], "path string, line_no bigint, line string"
    )


def test_hand_made_lines(spark):
    df = _lines_df(spark, HAND_LINES)
    kept, dropped = _expected(HAND_LINES, SMALL)
    got_kept = [tuple(r) for r in parse_lines(df, SMALL).collect()]
    assert collections.Counter(got_kept) == collections.Counter(kept)
    got_dropped = [(r.line_no, r.line, r.reason) for r in malformed_lines(df, SMALL).collect()]
    assert sorted(got_dropped) == sorted(dropped)


def test_known_outcomes(spark):
    df = _lines_df(spark, HAND_LINES)
    reasons = {r.line_no: r.reason for r in malformed_lines(df, SMALL).collect()}
    assert reasons[1] == "type"  # header: "id" is not a number
    assert reasons[3] == "type"
    assert reasons[4] == "field_count"
    assert reasons[5] == "field_count"
    assert reasons[8] == "blank"
    assert reasons[9] == "field_count"
    assert reasons[11] == "quoting"
    assert reasons[12] == "quoting"
    assert reasons[13] == "quoting"
    assert reasons[16] == "type"  # a plus sign is not allowed
    assert reasons[17] == "type"  # no digits after the point
    assert reasons[18] == "type"  # no digits before the point
    assert reasons[20] == "type"  # out of bigint range
    assert reasons[21] == "type"  # thirteen integer digits
    assert reasons[23] == "type"  # space before a number
    assert set(reasons) == {1, 3, 4, 5, 8, 9, 11, 12, 13, 16, 17, 18, 20, 21, 23}
    rows = {r.id: r for r in parse_lines(df, SMALL).collect() if r.id is not None}
    assert str(rows[1].lat) == "1.234568"
    assert rows[5].code is None and rows[5].kw == 'a "q", b'
    assert rows[6].code == "G,H" and rows[6].kw is None and str(rows[6].lat) == "-0.000001"
    assert rows[10].kw == "  spaced  "
    assert len(rows[18].kw) == 12000
    assert rows[19].kw == "k\r"  # text is kept exactly
    assert str(rows[9223372036854775807].lat) == "999999999999.999999"
    assert any(r.id is None and r.code == "F" for r in parse_lines(df, SMALL).collect())


def _check_table(spark, folder, table, descriptor):
    lines_df = load.export_lines_of(spark.read.parquet(os.path.join(folder, "csv_lines.parquet")), table)
    rows = lines_df.orderBy("path", "line_no").collect()
    kept, dropped = [], []
    for r in rows:
        reason, values = csv_rules.classify(r.line, descriptor.columns)
        if reason is None:
            kept.append(values)
        else:
            dropped.append((r.path, r.line_no, reason))
    got = [tuple(x) for x in load.load_table(lines_df, table).collect()]
    assert collections.Counter(got) == collections.Counter(kept)
    bad = [(r.path, r.line_no, r.reason) for r in load.malformed_records(lines_df).where(f"table_name = '{table}'").collect()]
    assert sorted(bad) == sorted(dropped)
    return len(kept), len(dropped)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,descriptor", [("countries", COUNTRIES), ("airports", AIRPORTS), ("runways", RUNWAYS)])
def test_export_tables_match_scanner(spark, data_root, folder_name, table, descriptor):
    folder = os.path.join(data_root, folder_name)
    kept, dropped = _check_table(spark, folder, table, descriptor)
    assert kept > 0 and dropped > 0


def test_load_directory_summary(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(folder, "csv_lines.parquet"))
    out = os.path.join(scratch, "directory")
    summary = {r.table_name: (r.kept_rows, r.dropped_lines) for r in load.load_directory(spark, lines, out).collect()}
    for table in ("countries", "airports", "runways"):
        n_lines = load.export_lines_of(lines, table).count()
        assert sum(summary[table]) == n_lines
        written = spark.read.parquet(os.path.join(out, table))
        assert summary[table][0] == written.count()
        direct = load.load_table(lines, table)
        assert collections.Counter(map(tuple, written.collect())) == collections.Counter(map(tuple, direct.collect()))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).select("path", "line_no", "line", "reason")
    expected = load.malformed_records(lines).select("path", "line_no", "line", "reason")
    assert collections.Counter(map(tuple, quarantine.collect())) == collections.Counter(map(tuple, expected.collect()))


def test_load_directory_rejects_unknown_type(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "csv_lines.parquet"))
    bad = '{"path": "countries.csv", "columns": [{"name": "id", "type": "long"}]}'
    with pytest.raises(DescriptorError):
        load.load_directory(spark, lines, os.path.join(scratch, "x"), {"countries": bad})


def test_descriptor_types_are_case_sensitive():
    with pytest.raises(DescriptorError):
        Descriptor("t", "t.csv", (("id", "bigint"),))
    with pytest.raises(DescriptorError):
        Descriptor.from_json("not json")
    d = Descriptor.from_json(AIRPORTS.to_json(), "airports")
    assert d.schema == AIRPORTS.schema


def test_load_or_empty_missing_path(spark, scratch):
    missing = os.path.join(scratch, "no-such-folder")
    with pytest.warns(UserWarning, match="no-such-folder"):
        df = load_or_empty(spark, missing, AIRPORTS)
    assert df.count() == 0
    assert df.schema == AIRPORTS.schema


def test_load_or_empty_existing_path(spark, scratch):
    folder = os.path.join(scratch, "airports")
    os.makedirs(folder)
    # A made-up export file: a header, one airport record and a broken line.
    lines = ['"id","ident"', "1,A,small_airport,Name,1.5,2.5,,EU,GR,GR-1,,no,,,,,,", "broken"]
    with open(os.path.join(folder, "batch-00001.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    rows = load_or_empty(spark, folder, AIRPORTS).collect()
    assert len(rows) == 1 and rows[0].id == 1 and rows[0].iso_country == "GR"


def test_random_lines_agree_with_scanner(spark):
    import random

    # Random made-up lines over an alphabet heavy in quotes, commas and digits.
    rng = random.Random(20260101)
    alphabet = ['"', '"', ",", ",", ",", "1", "2", "0", "-", ".", "a", " ", "é", "x"]
    pieces = ["12", "-3", "4.5", "0.0000005", '""', '"a,b"', '"q""q"', "", "999999999999.9999999", "1e5"]
    lines = []
    for _ in range(3000):
        if rng.random() < 0.5:
            lines.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))))
        else:
            lines.append(",".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))))
    df = _lines_df(spark, lines)
    kept, dropped = _expected(lines, SMALL)
    got_kept = [tuple(r) for r in parse_lines(df, SMALL).collect()]
    assert collections.Counter(got_kept) == collections.Counter(kept)
    got_dropped = [(r.line_no, r.line, r.reason) for r in malformed_lines(df, SMALL).collect()]
    assert sorted(got_dropped) == sorted(dropped)
    assert len(kept) > 50 and {d[2] for d in dropped} == {"blank", "quoting", "field_count", "type"}


def test_load_directory_without_runway_lines(spark, scratch):
    # A made-up export holding only a countries file: the other tables count zero.
    lines = spark.createDataFrame(
        [("countries.csv", 1, '"id","code"'), ("countries.csv", 2, '1,"GR","Greece","EU",,')],
        "path string, line_no bigint, line string",
    )
    out = os.path.join(scratch, "directory")
    summary = {r.table_name: (r.kept_rows, r.dropped_lines) for r in load.load_directory(spark, lines, out).collect()}
    assert summary == {"countries": (1, 1), "airports": (0, 0), "runways": (0, 0)}


def test_all_seven_descriptor_types(spark):
    import datetime
    from decimal import Decimal

    every = Descriptor(
        "every",
        "every.csv",
        (("s", "String"), ("i", "Integer"), ("l", "Long"), ("d", "Double"), ("b", "Boolean"), ("t", "Date"),
         ("m", "BigDecimal")),
    )
    # Made-up lines: one valid record, then one bad value per typed column.
    lines = [
        '"x",7,9000000000,2.5e3,true,2026-10-01,-1.0000005',
        ",,,,,,",
        '"x",2147483648,1,1,true,2026-10-01,1',
        '"x",1,1.5,1,true,2026-10-01,1',
        '"x",1,1,abc,true,2026-10-01,1',
        '"x",1,1,1,yes,2026-10-01,1',
        '"x",1,1,1,true,01/10/2026,1',
        '"x",1,1,1,true,2026-10-01,1e3',
    ]
    df = _lines_df(spark, lines)
    rows = parse_lines(df, every).collect()
    assert len(rows) == 2
    full = [r for r in rows if r.s == "x"][0]
    assert (full.i, full.l, full.d, full.b) == (7, 9000000000, 2500.0, True)
    assert full.t == datetime.date(2026, 10, 1) and full.m == Decimal("-1.000001")
    assert all(v is None for v in [r for r in rows if r.s is None][0])
    reasons = [r.reason for r in malformed_lines(df, every).orderBy("line_no").collect()]
    assert reasons == ["type"] * 6
    assert parse_lines(df, every).schema == every.schema
