"""Counting one table over the three nested report periods in a single pass.

Instead of one filtered aggregate per period joined by ``UNION ALL`` (three
scans), each row is tested against the three cutoffs inside one aggregate
(``count_if``), and the wide result is unpivoted to one row per period.  The
widest cutoff is applied as a filter first, so it reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.periods import PERIODS, cutoff, widest_days


def _period_col(label: str) -> str:
    return f"n_{label}"


def period_counts(df: DataFrame, ts: str, keys: list[str], as_of: str | dt.date) -> DataFrame:
    """Rows per key in each period, wide: ``keys + [n_1day, n_7day, n_30day]``.

    Only rows inside the widest period are read; partial aggregation runs
    before the shuffle, so a hot key costs one row per task.
    """
    widest = df.filter(F.col(ts) >= cutoff(as_of, widest_days()))
    aggs = [F.count_if(F.col(ts) >= cutoff(as_of, d)).alias(_period_col(label))
            for label, d in PERIODS]
    return widest.groupBy(*keys).agg(*aggs)


def sum_period_counts(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate wide period counts to coarser ``keys``."""
    return wide.groupBy(*keys).agg(*[F.sum(_period_col(label)).alias(_period_col(label))
                                     for label, _ in PERIODS])


def distinct_period_counts(df: DataFrame, ts: str, keys: list[str], entity: str,
                           as_of: str | dt.date) -> DataFrame:
    """Distinct ``entity`` per key in each period, wide.

    An entity is in a period when any of its rows is, i.e. when its latest
    time is.  So the latest time per (key, entity) is taken first - this
    shuffle is keyed by the entity too, which spreads a hot key over all
    tasks - and then counted against each cutoff.  This gives the three exact
    distinct counts without the row expansion of three ``count(DISTINCT)``.
    """
    widest = df.filter(F.col(ts) >= cutoff(as_of, widest_days()))
    latest = widest.groupBy(*keys, entity).agg(F.max(ts).alias("_latest"))
    aggs = [F.count_if(F.col("_latest") >= cutoff(as_of, d)).alias(_period_col(label))
            for label, d in PERIODS]
    return latest.groupBy(*keys).agg(*aggs)


def unpivot_periods(wide: DataFrame, keys: list[str], value: str,
                    keep_zero: bool = False) -> DataFrame:
    """Long form ``type + keys + [value]``; zero counts dropped unless ``keep_zero``."""
    pieces = ", ".join(f"'{label}', `{_period_col(label)}`" for label, _ in PERIODS)
    stacked = wide.select(
        *[F.col(k) for k in keys],
        F.expr(f"stack({len(PERIODS)}, {pieces}) as (type, {value})"),
    )
    stacked = stacked.select("type", *keys, F.col(value).cast("bigint").alias(value))
    if not keep_zero:
        stacked = stacked.filter(F.col(value) > 0)
    return stacked


def period_labels() -> Column:
    """Array literal of the period labels, for zero-filling a catalog."""
    return F.array(*[F.lit(label) for label, _ in PERIODS])
