"""Scalar expressions on cycle counts: durations, seconds, shares of a span."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = 100000  # shares are whole parts per 100,000 of the capture span


def duration(start: str = "start_tsc", end: str = "end_tsc") -> Column:
    """Cycles between entry and exit; NULL while the zone is open, or if they do not fit a BIGINT."""
    return F.try_subtract(F.col(end), F.col(start))


def total(cycles: str | Column) -> Column:
    """The sum of cycle counts over a group; NULL if it does not fit a BIGINT.

    One damaged end time thus leaves its own group without a total and every
    other result as it is.
    """
    return F.try_sum(cycles)


def start_seconds(start: Column, rate: Column) -> Column:
    """Start time in seconds, not rebased: ``start_tsc / rate``."""
    return F.try_divide(start.cast("double"), rate)


def duration_millis(dur: Column, rate: Column) -> Column:
    """Duration in milliseconds: ``(end_tsc - start_tsc) * 1000 / rate``."""
    return F.try_divide(dur.cast("double") * F.lit(1000.0), rate)


def integral_divide(num: Column, den: Column) -> Column:
    """SQL ``num div den``: integral quotient truncated toward zero."""
    return F.call_function("div", num, den)


def share_of_span(cycles: Column, span: Column) -> Column:
    """Exact ``cycles * 100000 / span`` truncated toward zero; NULL for a zero span or a share beyond BIGINT.

    The product is taken in DECIMAL(38,0) so that it cannot overflow a BIGINT.
    """
    num = cycles.cast("decimal(38,0)") * F.lit(PARTS).cast("decimal(38,0)")
    den = F.when(span != 0, span).cast("decimal(38,0)")
    return integral_divide(num, den).try_cast("long")
