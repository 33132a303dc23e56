"""CSV export ingest against a line-by-line parser written with Python's csv module."""

from __future__ import annotations

import csv
import re

import pytest
from pyspark.sql import functions as F

from callscope.plans import ingest
from callscope.schema import CSV_HEADER
from callscope.sources import csv_lines, tables
from tests.compare import normalise

INT_TEXT = re.compile(r"-?[0-9]+")
DEC_TEXT = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def reference_parse(line: str):
    """(kind, ten typed fields or None) for one export line."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None
    if (text[1:] if text.startswith("\ufeff") else text) == CSV_HEADER:
        return "header", None
    fields = next(csv.reader([text], quotechar='"', doublequote=True, strict=False))
    if len(fields) != 10:
        return "malformed", None
    values = [f if f != "" else None for f in fields]
    for i in (4, 8):
        v = values[i]
        if v is not None:
            if not INT_TEXT.fullmatch(v) or not -2**31 <= int(v) < 2**31:
                return "malformed", None
            values[i] = int(v)
    if values[9] is not None:
        if not DEC_TEXT.fullmatch(values[9]):
            return "malformed", None
        values[9] = float(values[9])
    return "record", values


def reference_rows(lines):
    out = []
    for file_name, line_no, line in lines:
        kind, values = reference_parse(line)
        if kind == "record":
            out.append((file_name, line_no, *values))
    return out


# Made-up export lines covering each rule, for the test only.
ODD_LINES = [
    ("a.csv", 1, "\ufeff" + CSV_HEADER + "\r"),
    ("a.csv", 2, "6120000001,6130000002,2026-03-02 10:00:00,VOICE,10,ANSWERED,Aster Mobile,Aster Mobile,0,0.10"),
    ("a.csv", 3, ""),
    ("a.csv", 4, "\r"),
    ("a.csv", 5, CSV_HEADER),
    ("a.csv", 6, '6120000001,6130000002,2026-03-02,VOICE,-4,ANSWERED,"Aster Mobile, Ltd",,,'),
    ("a.csv", 7, "6120000001,6130000002,2026-03-02 10:00:00,VOICE,12s,ANSWERED,Aster Mobile,Aster Mobile,0,0.12"),
    ("a.csv", 8, "6120000001,6130000002,2026-03-02 10:00:00,VOICE,60.0,ANSWERED,Aster Mobile,Aster Mobile,0,0.60"),
    ("a.csv", 9, "6120000001,6130000002,2026-03-02 10:00:00,VOICE,1,ANSWERED,Aster Mobile,Aster Mobile,0"),
    ("a.csv", 10, "6120000001,6130000002,2026-03-02 10:00:00,VOICE,1,ANSWERED,Aster Mobile,Aster Mobile,0,0.01,x"),
    ("a.csv", 11, "6120000001,6130000002,x,VOICE,99999999999,ANSWERED,A,B,0,0.01"),
    ("a.csv", 12, " 6120000001 ,+16130000002, , voice ,7,answered,aster mobile ,B,,abc"),
    ("a.csv", 13, " 6120000001 ,+16130000002, , voice ,7,answered,aster mobile ,B,,"),
    ("b.csv", 1, "#" + "x;" * 1500),
    ("b.csv", 2, '"q""uote",2,3,4,5,6,7,8,9,10'),
]


def test_odd_lines_match_reference(spark):
    lines = spark.createDataFrame(ODD_LINES, "file_name string, line_no int, line string")
    got = [tuple(r) for r in csv_lines.parse_cdr_lines(lines).collect()]
    assert normalise(got, False) == normalise(reference_rows(ODD_LINES), False)
    kinds = {(r.file_name, r.line_no): r.kind for r in csv_lines.classify_lines(lines).collect()}
    assert kinds[("a.csv", 1)] == "header" and kinds[("a.csv", 5)] == "header"
    assert kinds[("a.csv", 3)] == "blank" and kinds[("a.csv", 4)] == "blank"
    assert kinds[("a.csv", 6)] == "record"
    assert kinds[("a.csv", 13)] == "record" and kinds[("a.csv", 12)] == "malformed"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_ingest_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = ingest.ingest_cdr_csv(spark, data_dir)
    assert got.columns[:2] == ["file_name", "line_no"]
    lines = [tuple(r) for r in tables.cdr_lines(spark, data_dir).collect()]
    expected = reference_rows(lines)
    assert normalise([tuple(r) for r in got.collect()], False) == normalise(expected, False)


def test_malformed_line_report_adds_up(spark, sf001):
    report = ingest.malformed_line_report(spark, sf001)
    lines = [tuple(r) for r in tables.cdr_lines(spark, sf001).collect()]
    expected: dict[str, list[int]] = {}
    for file_name, _, line in lines:
        kind, _ = reference_parse(line)
        counts = expected.setdefault(file_name, [0, 0, 0, 0, 0])
        counts[0] += 1
        counts[["header", "blank", "malformed", "record"].index(kind) + 1] += 1
    got = {r.file_name: [r.total_lines, r.header_lines, r.blank_lines, r.malformed_lines, r.parsed_rows]
           for r in report.collect()}
    assert got == expected
    assert report.where(
        F.col("total_lines") != F.col("header_lines") + F.col("blank_lines")
        + F.col("malformed_lines") + F.col("parsed_rows")).count() == 0


def test_broken_quotes_and_long_fields(spark):
    """Made-up lines: only an open quote or a wrong number of fields is malformed."""
    tail = ",2,3,4,5,6,7,8,9,10"
    lines = {'"open' + tail: "malformed", '1,"open' + tail[2:]: "malformed", 'a "b" c' + tail: "record",
             '"a,b"' + tail: "record", '"' + "x" * 100_000 + '"' + tail: "record", "1,2,3": "malformed",
             "1" + tail + ",11": "malformed", '"q""uote"' + tail: "record"}
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    found = {r.line_no: r.kind for r in csv_lines.classify_lines(rows).select("line_no", "kind").collect()}
    assert [found[i] for i in range(len(lines))] == list(lines.values())
