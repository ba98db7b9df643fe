"""App-store report instances: layouts, downloads, engagement and the daily store table.

Store reports land as a manifest of report instances and their tab-separated
segment files, one table row per line. Headers drift between instances
(alias names, absent columns, padded cells), so segments are grouped by their
header layout first: column aliases are resolved once per layout, and every
data line then reads its cells by position. Nothing is parsed outside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks import tables
from funnelworks.functions.numbers import NUMBER_PATTERN, strip_text, whole_from_text
from funnelworks.functions.times import iso_date_prefix
from funnelworks.operators.store import store_for
from funnelworks.sources import read_landed

DEFAULT_APP_ID = "1600000000"

# Column aliases, in priority order: the first one present in a layout wins.
APP_ID_COLUMNS = (
    "App Apple ID",
    "AppAppleId",
    "Apple Identifier",
    "Apple ID",
    "app_apple_id",
    "appAppleId",
    "App Apple Identifier",
)
COUNT_COLUMNS = (
    "Counts",
    "Count",
    "First Time Downloads",
    "firstTimeDownloads",
    "App Units",
    "AppUnits",
    "Units",
    "Installs",
    "Installations",
)
# Download-type spellings that mean a first-time download.
FIRST_TIME_TYPES = (
    "First-time download",
    "firstTimeDownload",
    "First Time Download",
    "FIRST_TIME_DOWNLOAD",
    "first_time_download",
    "1",
)
# Engagement measures and their aliases, in priority order.
ENGAGEMENT_MEASURES = (
    ("impressions", ("Impressions", "App Impressions", "Total Impressions", "impressions", "Impression Count")),
    (
        "impressions_unique",
        ("Unique Impressions", "Impressions Unique Device", "unique_impressions", "Unique Device Impressions"),
    ),
    ("page_views", ("Page Views", "App Page Views", "page_views", "Product Page Views", "Store Page Views")),
    ("page_views_unique", ("Unique Page Views", "Page Views Unique Device", "unique_page_views")),
)
DATE_COLUMN = "Date"
TYPE_COLUMN = "Download Type"
DOWNLOADS_NAME = "app downloads"
ENGAGEMENT_NAMES = ("engagement", "discovery")
ENGAGEMENT_COLUMNS = [m for m, _ in ENGAGEMENT_MEASURES]


def _position(header: Column, name: str) -> Column:
    return F.array_position(header, F.lit(name)).cast("int")


def _first_alias(header: Column, aliases: Sequence[str]) -> Column:
    """1-based position of the first alias present in the header, NULL when none is."""
    return F.coalesce(*[F.when(_position(header, a) > 0, _position(header, a)) for a in aliases])


def segment_headers(lines: DataFrame) -> DataFrame:
    """Each segment's header cells (line 0, tab-split, trimmed)."""
    return lines.where(F.col("line_no") == 0).select(
        "segment_path", F.transform(F.split("line", "\t"), lambda c: strip_text(c)).alias("header")
    )


def layout_columns(headers: DataFrame) -> DataFrame:
    """Resolve the column aliases once per distinct header layout."""
    layouts = headers.select("header").distinct()
    h = F.col("header")
    return layouts.select(
        "header",
        _first_alias(h, APP_ID_COLUMNS).alias("id_pos"),
        _first_alias(h, COUNT_COLUMNS).alias("count_pos"),
        F.when(_position(h, TYPE_COLUMN) > 0, _position(h, TYPE_COLUMN)).alias("type_pos"),
        F.when(_position(h, DATE_COLUMN) > 0, _position(h, DATE_COLUMN)).alias("date_pos"),
        F.size(h).alias("width"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not blank, with their cells."""
    return lines.where((F.col("line_no") > 0) & (strip_text(F.col("line")) != "")).select(
        "segment_path", "line_no", F.split("line", "\t").alias("cells")
    )


def _cell(pos: str) -> Column:
    return F.when(F.col(pos).isNotNull(), F.get(F.col("cells"), F.col(pos) - 1))


def segments(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per segment: its manifest entry, header cells and resolved column positions.

    Aliases are resolved once per distinct header layout and joined back to the
    segments, so every data line of a layout reads the same positions.
    """
    headers = segment_headers(lines)
    return manifest.join(headers, "segment_path").join(layout_columns(headers), "header")


def parsed_lines(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data line with its segment's manifest entry, header and positions, parsed once."""
    return data_lines(lines).join(segments(manifest, lines), "segment_path")


def _name_matches(names: Sequence[str]) -> Column:
    name = F.lower(F.col("report_name"))
    match = F.lit(False)
    for n in names:
        match = match | name.contains(n)
    return match


def _daily(names: Sequence[str]) -> Column:
    return (F.col("granularity") == "DAILY") & _name_matches(names)


def _app_rows(rows: DataFrame, app_id: str) -> DataFrame:
    """Rows whose trimmed app id is ``app_id`` or empty, or whose layout has no app id column."""
    app = strip_text(_cell("id_pos"))
    return rows.where(F.col("id_pos").isNull() | app.isNull() | (app == app_id) | (app == ""))


def line_facts(parsed: DataFrame, app_id: str) -> DataFrame:
    """One pass over the parsed data lines, in long form, with one shared aggregation.

    Each line yields the facts the store figures are built from:

    * ``app``: its report carries the app id (``id`` is the report id);
    * ``dl``: first-time download count of a daily downloads row on its data
      date (``id`` the instance, ``day`` the data date);
    * ``eng``: one fact per engagement alias column of a daily engagement row
      (``id`` the instance, ``alias`` the column), with its value and whether
      the cell is bad.

    Facts are summed per (kind, id, alias, day, processing date), so each
    consumer reads the same aggregated exchange instead of re-reading the lines.
    """
    app = strip_text(_cell("id_pos"))
    app_row = F.col("id_pos").isNull() | app.isNull() | (app == app_id) | (app == "")
    hit = F.col("id_pos").isNotNull() & (app == app_id)
    data_date = iso_date_prefix(strip_text(_cell("date_pos")))
    first_time = F.when(
        F.col("type_pos").isNull() | strip_text(_cell("type_pos")).isin(list(FIRST_TIME_TYPES)),
        whole_from_text(_cell("count_pos")),
    )
    is_dl = _daily([DOWNLOADS_NAME]) & app_row & F.col("count_pos").isNotNull() & data_date.isNotNull()
    is_eng = _daily(ENGAGEMENT_NAMES) & app_row
    names = F.array(*[F.lit(a) for _, group in ENGAGEMENT_MEASURES for a in group])

    def fact(kind, ident, alias, day, n, bad):
        return F.struct(
            F.lit(kind).alias("kind"),
            ident.cast("string").alias("id"),
            alias.cast("string").alias("alias"),
            day.cast("date").alias("day"),
            F.col("processing_date").alias("pdate"),
            n.cast("bigint").alias("n"),
            bad.cast("bigint").alias("bad"),
        )

    none = F.lit(None)

    def bad_cell(c):
        t = strip_text(c)
        return (t.isNotNull() & (t != "") & ~t.rlike(NUMBER_PATTERN)).cast("bigint")

    eng_cells = F.filter(F.arrays_zip("header", "cells"), lambda c: F.array_contains(names, c["header"]))
    empty = F.array().cast(
        "array<struct<kind:string,id:string,alias:string,day:date,pdate:date,n:bigint,bad:bigint>>"
    )
    facts = F.concat(
        F.when(hit, F.array(fact("app", F.col("report_id"), none, none, none, F.lit(0)))).otherwise(empty),
        F.when(is_dl, F.array(fact("dl", F.col("instance_id"), none, data_date, first_time, F.lit(0)))).otherwise(
            empty
        ),
        F.when(
            is_eng,
            F.transform(
                eng_cells,
                lambda c: fact("eng", F.col("instance_id"), c["header"], none, whole_from_text(c["cells"]), bad_cell(c["cells"])),
            ),
        ).otherwise(empty),
    )
    return (
        parsed.select(F.explode(facts).alias("f"))
        .select("f.*")
        .groupBy("kind", "id", "alias", "day", "pdate")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    )


def first_time_downloads(
    manifest: DataFrame, lines: DataFrame, app_id: str = DEFAULT_APP_ID
) -> DataFrame:
    """First-time downloads on the newest data date of each daily downloads instance.

    Count cells are truncated one by one and bad or empty cells skipped. Rows
    count when their trimmed download type is a first-time spelling, or always
    when the layout has no type column. An instance with no count column gives
    no row.
    """
    return _first_time_downloads(line_facts(parsed_lines(manifest, lines), app_id))


def _first_time_downloads(facts: DataFrame) -> DataFrame:
    per_date = facts.where(F.col("kind") == "dl").select(
        F.col("id").alias("instance_id"),
        F.col("pdate").alias("processing_date"),
        F.col("day").alias("data_date"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("downloads"),
    )
    newest = per_date.groupBy("instance_id").agg(
        F.max_by(F.struct("processing_date", "data_date", "downloads"), F.col("data_date")).alias("_r")
    )
    return newest.select(
        "instance_id",
        F.col("_r.processing_date").alias("processing_date"),
        F.col("_r.data_date").alias("data_date"),
        F.col("_r.downloads").alias("downloads"),
    )


def store_engagement_totals(
    manifest: DataFrame, lines: DataFrame, app_id: str = DEFAULT_APP_ID
) -> DataFrame:
    """Impression and page-view totals of each daily engagement instance.

    For each measure the first alias present in the instance whose non-empty
    cells all read as numbers is summed (cells truncated toward zero); an alias
    with any bad cell is passed over, and no usable alias gives 0.
    """
    segs = segments(manifest, lines)
    facts = line_facts(data_lines(lines).join(segs, "segment_path"), app_id)
    return _engagement_totals(manifest, segs, facts)


def _alias_table(spark: SparkSession) -> DataFrame:
    """(measure, priority, alias) rows of the engagement aliases: a fixed 17-row parameter."""
    rows = [(m, i, a) for m, names in ENGAGEMENT_MEASURES for i, a in enumerate(names)]
    return spark.createDataFrame(rows, "measure string, priority int, alias string")


def _engagement_totals(manifest: DataFrame, segs: DataFrame, facts: DataFrame) -> DataFrame:
    """Engagement totals from the per-(instance, column) facts; presence from the instances' headers."""
    aliases = _alias_table(facts.sparkSession)
    names = [a for _, group in ENGAGEMENT_MEASURES for a in group]
    per_column = facts.where(F.col("kind") == "eng").select(
        F.col("id").alias("instance_id"), "alias", F.col("bad").alias("_bad"), F.col("n").alias("_sum")
    )
    # Presence comes from the instance's headers, so a column with no data rows still counts.
    present = (
        segs.where(_daily(ENGAGEMENT_NAMES))
        .select("instance_id", F.explode("header").alias("alias"))
        .where(F.col("alias").isin(names))
        .distinct()
    )
    usable = (
        present.join(per_column, ["instance_id", "alias"], "left")
        .where(F.coalesce(F.col("_bad"), F.lit(0)) == 0)
        .join(F.broadcast(aliases), "alias")
    )
    chosen = usable.groupBy("instance_id", "measure").agg(
        F.min_by(F.coalesce(F.col("_sum"), F.lit(0)), F.col("priority")).alias("_value")
    )
    wide = chosen.groupBy("instance_id").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("_value"))).alias(m) for m in ENGAGEMENT_COLUMNS]
    )
    instances = (
        manifest.where(_daily(ENGAGEMENT_NAMES))
        .groupBy("instance_id")
        .agg(F.min("processing_date").alias("processing_date"))
    )
    return instances.join(wide, "instance_id", "left").select(
        "instance_id",
        "processing_date",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ENGAGEMENT_COLUMNS],
    )


def _instance_positions(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("instance_id").agg(
        F.min("position").alias("position"), F.first("report_id").alias("report_id")
    )


def _first_listed_per_day(instances: DataFrame, positions: DataFrame, reports: DataFrame) -> DataFrame:
    """Per processing date, the instance listed first, among reports of the app."""
    x = instances.join(positions, "instance_id").join(reports, "report_id", "left_semi")
    return latest_by_min(x, ["processing_date"], ["position", "instance_id"])


def latest_by_min(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    payload = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_r"))
    return picked.select(*key, *[F.col(f"_r.{c}").alias(c) for c in payload])


def app_reports(manifest: DataFrame, lines: DataFrame, app_id: str) -> DataFrame:
    """Reports with some data row whose trimmed app id is ``app_id``."""
    return _app_reports(line_facts(parsed_lines(manifest, lines), app_id))


def _app_reports(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("kind") == "app").select(F.col("id").alias("report_id")).distinct()


def store_daily(manifest: DataFrame, lines: DataFrame, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """Daily store downloads and engagement per data date.

    Downloads of a date come from the latest processing date that reports it;
    engagement from the engagement instance of the latest such processing date
    that has one, and stays NULL (absent) when none has, so a merge keeps
    stored values.
    """
    segs = segments(manifest, lines)
    facts = line_facts(data_lines(lines).join(segs, "segment_path"), app_id)
    reports = _app_reports(facts)
    positions = _instance_positions(manifest)
    downloads = _first_listed_per_day(_first_time_downloads(facts), positions, reports)
    engagement = _first_listed_per_day(_engagement_totals(manifest, segs, facts), positions, reports)
    joined = downloads.select("processing_date", "data_date", "downloads").join(
        engagement.select("processing_date", *ENGAGEMENT_COLUMNS).withColumn("_has", F.lit(True)),
        "processing_date",
        "left",
    )
    per_date = joined.groupBy("data_date").agg(
        F.max_by("downloads", "processing_date").alias("downloads"),
        F.max_by(
            F.struct(*ENGAGEMENT_COLUMNS), F.when(F.col("_has"), F.col("processing_date"))
        ).alias("_e"),
    )
    return per_date.select(
        F.col("data_date").alias("date"),
        *[F.col(f"_e.{c}").alias(c) for c in ENGAGEMENT_COLUMNS],
        "downloads",
        F.lit(0).cast("bigint").alias("redownloads"),
    )


def store_rows(manifest: DataFrame, lines: DataFrame, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """The store table's rows as a fresh store holds them (absent engagement is 0)."""
    daily = store_daily(manifest, lines, app_id)
    return daily.select(
        "date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ENGAGEMENT_COLUMNS],
        "downloads",
        "redownloads",
    )


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, base_dir, "store_manifest"), read_landed(spark, base_dir, "store_lines")


def read_store_rows(spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """Store rows computed from the landed store reports below ``base_dir``."""
    return store_rows(*_inputs(spark, base_dir), app_id)


def store_daily_job(
    spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID, warehouse: str | None = None
) -> DataFrame:
    """Merge daily store figures into the stored store table with partial updates; returns it."""
    batch = store_daily(*_inputs(spark, base_dir), app_id)
    stored = store_for(spark, warehouse).upsert(tables.STORE_DAILY, batch, keep_when_null=ENGAGEMENT_COLUMNS)
    return stored.select(*tables.STORE_DAILY.data_columns)


def partial_upsert(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch carrying only some store columns into the store table below ``root``."""
    stored = store_for(spark, root).upsert(tables.STORE_DAILY, batch)
    return stored.select(*tables.STORE_DAILY.data_columns)


def first_time_downloads_job(spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """First-time downloads of each daily downloads instance."""
    return first_time_downloads(*_inputs(spark, base_dir), app_id)


def store_engagement_totals_job(spark: SparkSession, base_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """Engagement totals of each daily engagement instance."""
    return store_engagement_totals(*_inputs(spark, base_dir), app_id)


def store_header_layouts(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct header layouts per report over time, to catch column drift."""
    headers = segment_headers(lines).select("segment_path", F.array_join("header", "\t").alias("layout"))
    names = manifest.groupBy("report_id").agg(F.min_by("report_name", "position").alias("report_name"))
    seg = manifest.select("segment_path", "report_id", "processing_date").join(headers, "segment_path")
    per_layout = seg.groupBy("report_id", "layout").agg(
        F.count(F.lit(1)).alias("segments"),
        F.min("processing_date").alias("first_date"),
        F.max("processing_date").alias("last_date"),
    )
    return per_layout.join(names, "report_id", "left").select(
        "report_id", "layout", "report_name", "segments", "first_date", "last_date"
    )


def store_header_layouts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header layouts of every store report."""
    return store_header_layouts(*_inputs(spark, base_dir))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its header and what is wrong with it: another width, no date, or NULL."""
    headers = segment_headers(lines)
    resolved = headers.join(layout_columns(headers), "header")
    rows = data_lines(lines).join(resolved, "segment_path")
    date_ok = iso_date_prefix(strip_text(_cell("date_pos"))).isNotNull()
    reason = F.when(F.size("cells") != F.col("width"), "width").when(~date_ok, "no_date")
    return rows.select("segment_path", "line_no", "header", reason.alias("reason"))


def store_lines_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines whose width differs from their header (``width``) or that lack a date (``no_date``)."""
    return checked_lines(lines).where(F.col("reason").isNotNull()).select("segment_path", "line_no", "reason")


def store_lines_quarantine_summary(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Quarantined lines per processing date, report, header layout and reason, beside all data lines.

    Lines are counted per segment before anything is joined. Segments that the manifest doesn't
    list count under a NULL date and report.
    """
    counts = checked_lines(lines).groupBy("segment_path", "header", "reason").agg(F.count(F.lit(1)).alias("lines"))
    listed = manifest.groupBy("segment_path").agg(F.min(F.struct("processing_date", "report_id")).alias("m"))
    place = ["processing_date", "report_id", "layout"]
    rows = counts.join(listed, "segment_path", "left").select(
        "m.processing_date", "m.report_id", F.array_join("header", "\t").alias("layout"), "reason", "lines"
    )
    sums = rows.groupBy(*place, "reason").agg(F.sum("lines").alias("lines"))
    # Three rows at most per date, report and layout: one per reason, and one for the good lines.
    sums = sums.withColumn("data_lines", F.sum("lines").over(Window.partitionBy(*place)))
    return sums.where(F.col("reason").isNotNull())


def store_lines_quarantine_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined store lines counted for alerts on changed vendor files."""
    return store_lines_quarantine_summary(*_inputs(spark, base_dir))


def store_lines_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store data lines set aside as unreadable."""
    return store_lines_quarantine(read_landed(spark, base_dir, "store_lines"))


# -- reference SQL (DuckDB, landed tables as views) ---------------------------

_STRIP_SQL = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

STORE_HEADER_LAYOUTS_SQL = f"""
WITH h AS (
  SELECT segment_path,
         array_to_string(list_transform(string_split(line, chr(9)), lambda c: {_STRIP_SQL.format(x="c")}), chr(9))
           AS layout
  FROM store_lines WHERE line_no = 0
), names AS (
  SELECT report_id, arg_min(report_name, position) AS report_name FROM store_manifest GROUP BY 1
)
SELECT m.report_id, h.layout, n.report_name, COUNT(*)::BIGINT AS segments,
       MIN(m.processing_date) AS first_date, MAX(m.processing_date) AS last_date
FROM store_manifest m JOIN h USING (segment_path) JOIN names n USING (report_id)
GROUP BY 1, 2, 3
"""

STORE_LINES_QUARANTINE_SQL = f"""
WITH h AS (
  SELECT segment_path,
         list_transform(string_split(line, chr(9)), lambda c: {_STRIP_SQL.format(x="c")}) AS header
  FROM store_lines WHERE line_no = 0
), d AS (
  SELECT l.segment_path, l.line_no, string_split(l.line, chr(9)) AS cells, h.header
  FROM store_lines l JOIN h USING (segment_path)
  WHERE l.line_no > 0 AND {_STRIP_SQL.format(x="l.line")} <> ''
), r AS (
  SELECT segment_path, line_no,
         CASE WHEN len(cells) <> len(header) THEN 'width'
              WHEN NOT coalesce(regexp_matches(substr({_STRIP_SQL.format(x="cells[list_position(header, 'Date')]")}, 1, 10),
                                               '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'), false)
                   OR TRY_CAST(substr({_STRIP_SQL.format(x="cells[list_position(header, 'Date')]")}, 1, 10) AS DATE) IS NULL
                THEN 'no_date' END AS reason
  FROM d
)
SELECT segment_path, line_no, reason FROM r WHERE reason IS NOT NULL
"""

STORE_LINES_QUARANTINE_SUMMARY_SQL = f"""
WITH bad AS ({STORE_LINES_QUARANTINE_SQL}), headers AS (
  SELECT segment_path,
         array_to_string(list_transform(string_split(line, chr(9)), lambda c: {_STRIP_SQL.format(x="c")}), chr(9))
           AS layout
  FROM store_lines WHERE line_no = 0
), listed AS (
  SELECT segment_path, MIN((processing_date, report_id)) AS m FROM store_manifest GROUP BY 1
), data AS (
  SELECT m[1] AS processing_date, m[2] AS report_id, layout, l.segment_path, l.line_no
  FROM store_lines l JOIN headers USING (segment_path) LEFT JOIN listed USING (segment_path)
  WHERE l.line_no > 0 AND {_STRIP_SQL.format(x="l.line")} <> ''
), totals AS (
  SELECT processing_date, report_id, layout, COUNT(*) AS data_lines FROM data GROUP BY ALL
), wrong AS (
  SELECT m[1] AS processing_date, m[2] AS report_id, layout, reason, COUNT(*) AS lines
  FROM bad JOIN headers USING (segment_path) LEFT JOIN listed USING (segment_path) GROUP BY ALL
)
SELECT w.processing_date, w.report_id, w.layout, w.reason, w.lines, t.data_lines
FROM wrong w JOIN totals t ON w.processing_date IS NOT DISTINCT FROM t.processing_date
  AND w.report_id IS NOT DISTINCT FROM t.report_id AND w.layout = t.layout
"""
