"""Counting and ratio expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true; unknown (null) conditions do not count.

    Always returns a bigint, 0 for no match.
    """
    return F.coalesce(F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double"))


def round_half_even(value: Column, places: int = 3) -> Column:
    """Round to ``places`` decimals, ties to even."""
    return F.bround(value, places)


def as_percent(value: Column, places: int = 2) -> Column:
    """Format a rate as a percentage string (``0.4567`` -> ``45.67%``), halves up; null stays null.

    Decimal arithmetic: 1/160 is shown as 0.63%, which a product of doubles can miss.
    """
    percent = F.round(value.cast("decimal(28,18)") * 100, places).cast(f"decimal(28,{places})")
    return F.concat(percent.cast("string"), F.lit("%"))

