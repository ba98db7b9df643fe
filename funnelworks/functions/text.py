"""Text helpers: blanks, cuts and first-present fallbacks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.functions.numbers import strip_text


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    s = strip_text(F.col(c) if isinstance(c, str) else c)
    return F.when(s != "", s)


def cut(c: Column, n: int) -> Column:
    """The first ``n`` characters (code points) of a text."""
    return F.substring(c, 1, n)


def first_present(*cols: Column) -> Column:
    """The first value that is neither NULL nor empty text."""
    return F.coalesce(*[F.when(c != "", c) for c in cols])
