"""How many different contacts a campaign reached over any range of days, from daily sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revflow.config import DEFAULT, FunnelConfig

# Registers of a sketch as a power of two: a standard error of about 0.8 per cent.
REGISTERS = 14


def daily_reach(events: DataFrame) -> DataFrame:
    """``campaign``, ``day`` and ``contacts``, a HyperLogLog sketch of who was touched.

    A contact is in a day's sketch once, however often a touch or a copy of it
    is repeated, and sketches of several days can be merged.
    """
    touches = events.filter("event_at_utc is not null").select(
        F.lower(F.trim("campaign")).alias("campaign"), F.to_date("event_at_utc").alias("day"), "hs_contact_id"
    )
    return touches.groupBy("campaign", "day").agg(F.hll_sketch_agg("hs_contact_id", REGISTERS).alias("contacts"))


def reach_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated contacts per campaign from ``first`` to ``last``, both included."""
    merged = daily.filter(F.col("day").between(first, last)).groupBy("campaign").agg(F.hll_union_agg("contacts").alias("contacts"))
    return merged.select("campaign", F.hll_sketch_estimate("contacts").cast("double").alias("reach_estimate"))


def _longer(windows: DataFrame, delays: tuple[int, ...]) -> DataFrame:
    """Windows made of shorter ones that end on a day and ``delays`` days before it; these may overlap."""
    ends = F.explode(F.array(*[F.date_add("day", delay) for delay in delays]))
    return windows.select("campaign", ends.alias("day"), "contacts").groupBy("campaign", "day").agg(F.hll_union_agg("contacts").alias("contacts"))


def rolling_reach(daily: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Estimated contacts per campaign in the 7, 28 and 90 days up to every day of the period.

    Each window is merged from a few shorter ones instead of from all its days.
    """
    week = _longer(daily, tuple(range(7)))
    month = _longer(week, (0, 7, 14, 21))
    quarter = _longer(month, (0, 28, 56, 62))
    parts = [w.select("*", F.lit(days).alias("window_days")) for w, days in ((week, 7), (month, 28), (quarter, 90))]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("day").between(cfg.period_start, cfg.period_end))
    return every.select("campaign", "day", "window_days", F.hll_sketch_estimate("contacts").cast("double").alias("reach_estimate"))
