"""How much each sales rep has in hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revflow.config import DEFAULT, FunnelConfig


def rep_peak_open_deals(staged_opps: DataFrame, users: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """The most deals each owner had open on one day, since when, and on how many days.

    Each deal counts one up on the day it was created and one down on the day
    after its last.  These steps are summed per owner and day, so the running
    count of an owner has at most one row per calendar day, however many deals
    there are.
    """
    ended = F.coalesce("is_won", F.lit(False)) | F.coalesce("is_closed", F.lit(False))
    last = F.when(ended, F.col("close_date")).otherwise(F.lit(cfg.period_end))
    deals = staged_opps.filter(~F.col("is_test") & F.col("owner_id").isNotNull()).select("owner_id", "created_date", last.alias("last"))
    step = lambda day, change: F.struct(day.alias("day"), F.lit(change).alias("change"))
    steps = deals.filter("last >= created_date").select(
        "owner_id", F.inline(F.array(step(F.col("created_date"), 1), step(F.date_add("last", 1), -1)))
    ).groupBy("owner_id", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("owner_id").orderBy("day")
    open_ = steps.select("owner_id", "day", F.sum("change").over(by_day).alias("open"), F.lead("day").over(by_day).alias("until"))
    levels = open_.groupBy("owner_id", "open").agg(F.min("day").alias("first"), F.sum(F.datediff("until", "day")).alias("days"))
    peaks = levels.groupBy("owner_id").agg(F.max(F.struct("open", "first", "days")).alias("peak"))
    names = users.select(F.col("user_id").alias("owner_id"), "full_name")
    return peaks.join(names, "owner_id", "left").select(
        "owner_id", "full_name", F.col("peak.open").alias("peak_deals"), F.col("peak.first").alias("first_peak_day"),
        F.col("peak.days").alias("days_at_peak"),
    )
