"""zonekit: Spark analytics for profiler traces.

A trace is a set of captures; each capture holds timed, nested zones per
thread, a string dictionary naming them, and clock samples relating cycle
counts to wall time.  The library recovers the call tree by interval
containment and reports totals, self time, timelines, audits and CSV exports
as composable DataFrame operations.
"""

__version__ = "0.1.0"
