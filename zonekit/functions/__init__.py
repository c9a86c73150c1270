"""Column expressions used by the operators."""

from zonekit.functions.timing import (
    duration,
    duration_millis,
    integral_divide,
    share_of_span,
    start_seconds,
    total,
)

__all__ = ["duration", "duration_millis", "integral_divide", "share_of_span", "start_seconds", "total"]
