"""Store reports: alias resolution, app filter, newest-date downloads, engagement fallback."""

from __future__ import annotations

import datetime as dt

from funnelworks.plans import store_reports as S

APP = "1600000000"
P1 = dt.date(2026, 1, 2)


def _inputs(spark, segments):
    """segments: (path, report_name, instance, position, [lines]) of made-up store files."""
    manifest, lines = [], []
    for path, name, instance, position, seg_lines in segments:
        manifest.append((path, "r-" + name[:3], name, instance, "DAILY", P1, position))
        lines += [(path, i, line) for i, line in enumerate(seg_lines)]
    m = spark.createDataFrame(
        manifest,
        "segment_path string, report_id string, report_name string, instance_id string, granularity string, processing_date date, position int",
    )
    return m, spark.createDataFrame(lines, "segment_path string, line_no int, line string")


def test_first_time_downloads_newest_date_and_bad_cells(spark):
    m, l = _inputs(spark, [(
        "s1", "App Downloads Standard", "i1", 1,
        [
            "Date\tApp Apple ID\tDownload Type\tCounts",
            f"2026-01-01\t{APP}\tFirst-time download\t2.9",
            f"2026-01-01\t{APP}\tFirst-time download\tx",
            f"2026-01-01\t \tFirst-time download\t3",
            f"2026-01-01\t999\tFirst-time download\t100",
            f"2025-12-31\t{APP}\tFirst-time download\t50",
            "   ",
        ],
    )])
    got = S.first_time_downloads(m, l, APP).collect()
    assert [(r.data_date, r.downloads) for r in got] == [(dt.date(2026, 1, 1), 5)]


def test_newest_date_with_only_redownloads_gives_zero(spark):
    m, l = _inputs(spark, [(
        "s1", "App Downloads", "i1", 1,
        [
            "Date\tAppAppleId\tDownload Type\tCount",
            f"2026-01-02\t{APP}\tRedownload\t4",
            f"2026-01-01\t{APP}\tFirst-time download\t7",
        ],
    )])
    got = S.first_time_downloads(m, l, APP).collect()
    assert [(r.data_date, r.downloads) for r in got] == [(dt.date(2026, 1, 2), 0)]


def test_app_filter_keeps_matching_blank_and_idless_rows(spark):
    m, l = _inputs(spark, [
        ("s1", "App Downloads", "i1", 1, ["Date\tApple ID\tUnits", f"2026-01-01\t{APP}\t1", "2026-01-01\t\t2", "2026-01-01\t42\t4"]),
        ("s2", "App Downloads", "i1", 1, ["Date\tUnits", "2026-01-01\t8"]),
    ])
    got = S.first_time_downloads(m, l, APP).collect()
    assert [r.downloads for r in got] == [11]


def test_engagement_alias_with_bad_cell_is_passed_over(spark):
    m, l = _inputs(spark, [(
        "s1", "App Store Engagement", "e1", 1,
        ["Date\tImpressions\tTotal Impressions\tPage Views", "2026-01-01\t5\t1\t", "2026-01-01\tx\t2\t3"],
    )])
    r = S.store_engagement_totals(m, l, APP).collect()[0]
    assert (r.impressions, r.impressions_unique, r.page_views, r.page_views_unique) == (3, 0, 3, 0)


def test_quarantine_width_and_date(spark):
    _, l = _inputs(spark, [("s1", "App Downloads", "i1", 1, ["Date\tCounts", "2026-01-01\t1", "2026-01-01", "n/a\t3", " \t "])])
    got = sorted((r.line_no, r.reason) for r in S.store_lines_quarantine(l).collect())
    assert got == [(2, "width"), (3, "no_date")]
