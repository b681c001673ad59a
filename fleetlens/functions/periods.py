"""Report periods: nested look-back windows counted from midnight.

A period of ``d`` days holds every time at or after 00:00 of ``as_of - d``
days, with no upper bound: future-dated rows (clock skew) count, and null times
fall in no period.  The cutoffs are literals, so Catalyst folds them and pushes
the widest one into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored period labels and their look-back in days, narrowest first.
PERIODS: tuple[tuple[str, int], ...] = (("1day", 1), ("7day", 7), ("30day", 30))

DEFAULT_AS_OF = "2026-03-01"


def as_date(as_of: str | dt.date) -> dt.date:
    """Parse an ``as_of`` given as ISO text or a date."""
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def cutoff(as_of: str | dt.date, days: int) -> Column:
    """00:00 of ``as_of - days`` as a TIMESTAMP_NTZ literal."""
    day = as_date(as_of) - dt.timedelta(days=days)
    return F.lit(day).cast("timestamp_ntz")


def midnight(as_of: str | dt.date) -> Column:
    """00:00 of ``as_of`` itself."""
    return cutoff(as_of, 0)


def active_since(ts: Column | str, as_of: str | dt.date, days: int) -> Column:
    """True when ``ts`` lies in the ``days``-day period (null stays false in filters)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts >= cutoff(as_of, days)


def widest_days() -> int:
    return max(d for _, d in PERIODS)
