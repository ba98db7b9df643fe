"""Column expressions shared by the jobs.

Every helper returns a ``pyspark.sql.Column`` built only from Spark's built-in
functions, so the expressions stay inside whole-stage code generation and never
leave the JVM.
"""

from funnelworks.functions.numbers import (
    decimal_from_text,
    round_half_up,
    strip_text,
    whole_from_text,
)
from funnelworks.functions.text import blank_to_null, cut, first_present
from funnelworks.functions.times import (
    days_between,
    loose_timestamp,
    micros_to_utc_date,
    yyyymmdd_to_date,
)

__all__ = [
    "blank_to_null",
    "cut",
    "days_between",
    "decimal_from_text",
    "first_present",
    "loose_timestamp",
    "micros_to_utc_date",
    "round_half_up",
    "strip_text",
    "whole_from_text",
    "yyyymmdd_to_date",
]
