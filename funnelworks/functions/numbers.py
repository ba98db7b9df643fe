"""Numbers read from vendor text.

Vendor files carry counts and money as text: ``' 3.9 '``, ``'1e3'``, ``'n/a'``,
``'1,234'``. Spark's own casts are more lenient than we want (``'1d'`` casts to
1.0, ``'Infinity'`` to a double), so a plain decimal-number pattern guards every
cast, and ``try_cast`` keeps ANSI mode from raising on the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent: 3, -3.9, .5, 1e3, 2.0E-2.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Trim all leading and trailing whitespace (tabs and line breaks too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _numeric_text(c: Column | str) -> Column:
    s = strip_text(_col(c))
    return F.when(s.rlike(NUMBER_PATTERN), s)


def whole_from_text(c: Column | str) -> Column:
    """Read text as a number and truncate toward zero: ' 3.9 ' is 3, '1e3' is 1000.

    Empty or unparsable text (``'1,234'``, ``'x'``) gives NULL.
    """
    return _whole(_numeric_text(c))


def _whole(s: Column) -> Column:
    # Plain integers cast exactly; '12.0', '3.9' and '1e3' go through double and
    # truncate toward zero.
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint")).otherwise(
        s.try_cast("double").try_cast("bigint")
    )


def decimal_from_text(c: Column | str, precision: int, scale: int) -> Column:
    """Read text as a decimal rounded half-up to ``scale``; bad text gives NULL."""
    return _numeric_text(c).try_cast("decimal(38,18)").try_cast(
        f"decimal({precision},{scale})"
    )


def round_half_up(c: Column, precision: int, scale: int) -> Column:
    """Round a decimal or integer expression half-up to ``decimal(precision, scale)``."""
    return c.try_cast(f"decimal({precision},{scale})")
