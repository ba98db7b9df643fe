"""Delimited text held in a column: CSV exports and tab-separated report segments.

CSV exports land whole, one file per row. They are split into records and
cells with Java regular expressions inside the JVM (linear scans with
possessive quantifiers), so a file never leaves its row: no Python, no
shuffle. Quoted cells may hold commas, doubled quotes and line breaks; a
leading byte-order mark is dropped and blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV cell: a quoted cell (doubled quotes inside) or a run without comma or line break.
_CELL = r'(?:"(?:[^"]++|"")*+"|[^,\r\n]*+)'
# One record and its line break (or the end of the text).
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r\n|\n|\r|$)"
# One cell followed by its comma; records are matched with a comma appended.
_CELL_WITH_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def csv_cells(record: Column) -> Column:
    """The cells of one CSV record, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL_WITH_COMMA), 1)
    return F.transform(
        raw,
        lambda c: F.when(
            c.startswith('"') & c.endswith('"') & (F.length(c) >= 2),
            F.replace(F.substring(c, 2, F.length(c) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(c),
    )


def csv_records(content: Column) -> Column:
    """The non-blank records of a CSV text, byte-order mark removed."""
    text = F.regexp_replace(content, "^\\x{FEFF}", "")
    records = F.regexp_extract_all(text, F.lit(_RECORD), 1)
    return F.filter(records, lambda r: r != "")


def explode_csv(files: DataFrame, content: str, keep: list[str]) -> DataFrame:
    """One row per data record of each CSV file.

    Returns ``keep`` columns, ``record_no`` (1-based, the header is record 0),
    ``header`` (trimmed header cells) and ``cells``.
    """
    with_records = files.select(*keep, csv_records(F.col(content)).alias("_records"))
    with_header = with_records.select(
        *keep,
        F.transform(csv_cells(F.get(F.col("_records"), 0)), lambda h: F.trim(h)).alias("header"),
        F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(1))).alias("_data"),
        F.size("_records").alias("_n"),
    ).where(F.col("_n") > 1)
    return with_header.select(
        *keep, "header", F.posexplode("_data").alias("_pos", "_record")
    ).select(*keep, (F.col("_pos") + 1).alias("record_no"), "header", csv_cells(F.col("_record")).alias("cells"))


def cell(name: str) -> Column:
    """The cell under header ``name`` of an exploded record; NULL when the file lacks it."""
    idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(idx > 0, F.get(F.col("cells"), idx - 1))
