"""Cleaning expressions: numbers from text, loose timestamps, CSV cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from funnelworks.functions import decimal_from_text, loose_timestamp, whole_from_text
from funnelworks.sources.delimited import cell, explode_csv


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_whole_numbers_truncate_toward_zero(spark):
    got = _one_col(spark, [" 3.9 ", "-3.9", "1e3", "1,234", "", None, "x", "12", "1d", "Infinity"], whole_from_text)
    assert got == [3, -3, 1000, None, None, None, None, 12, None, None]


def test_decimals_round_half_up(spark):
    got = _one_col(spark, ["2.675", "0.125", " 1.005 ", "n/a"], lambda c: decimal_from_text(c, 10, 2))
    assert [None if g is None else str(g) for g in got] == ["2.68", "0.13", "1.01", None]


def test_loose_timestamps(spark):
    values = [
        "2026-01-29 (58d ago)",
        "2026-01-29 junk",
        "(never)",
        "2026",
        "",
        None,
        "2026-03-28T17:33:11+00:00",
        "2025-11-04T04:24:49.000Z",
        "2025-12-07T00:47:24",
        "2026-01-01T02:00:00+02:00",
    ]
    got = _one_col(spark, values, loose_timestamp)
    assert got == [
        dt.datetime(2026, 1, 29),
        dt.datetime(2026, 1, 29),
        None,
        None,
        None,
        None,
        dt.datetime(2026, 3, 28, 17, 33, 11),
        dt.datetime(2025, 11, 4, 4, 24, 49),
        dt.datetime(2025, 12, 7, 0, 47, 24),
        dt.datetime(2026, 1, 1, 0, 0, 0),
    ]


def test_csv_records_and_cells(spark):
    # A made-up export: BOM, CRLF, quoted cells with commas, doubled quotes and a line break, a blank line.
    content = '\ufeffDate,Content,Title\r\n2026-01-03,v1,"Hello, ""world""\nagain"\r\n\r\n,v2,plain\r\n2026-01-04,,x'
    files = spark.createDataFrame([("f1", content)], "path string, content string")
    rows = explode_csv(files, "content", ["path"]).select(
        "record_no", cell("Date").alias("d"), cell("Content").alias("c"), cell("Title").alias("t"), cell("Nope").alias("n")
    )
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        (1, "2026-01-03", "v1", 'Hello, "world"\nagain', None),
        (2, "", "v2", "plain", None),
        (3, "2026-01-04", "", "x", None),
    ]
