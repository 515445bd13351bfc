"""Daily row volume of each source, and days that fall out of line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revflow.config import DEFAULT, FunnelConfig

# The column that dates a source's rows.
DATED_BY = {
    "mkt_contacts": "created_at",
    "lead_score_history": "changed_at",
    "lifecycle_history": "entered_at",
    "crm_opportunities": "created_date",
    "opp_stage_history": "changed_at",
    "crm_activities": "activity_at",
    "marketing_events": "event_at_utc",
}


def source_volume_anomalies(
    tables: dict[str, DataFrame], cfg: FunnelConfig = DEFAULT, days: int = 14, deviations: int = 3
) -> DataFrame:
    """Rows per source and calendar day of the period, against the ``days`` days before.

    Every row counts, so a delivery that arrives twice shows.  A day is an
    anomaly if it is more than ``deviations`` standard deviations off the mean;
    that is decided on whole numbers, without rounding.  Days without a full
    history before them have no expectation.
    """
    start, end = F.lit(cfg.period_start), F.lit(cfg.period_end)

    def daily(name: str, table: DataFrame) -> DataFrame:
        dated = table.select(F.to_date(DATED_BY[name]).alias("day")).filter(F.col("day").between(start, end))
        calendar = table.sparkSession.range(1).select(F.explode(F.sequence(start, end)).alias("day"), F.lit(0).alias("n"))
        counts = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n")).unionByName(calendar)
        return counts.select(F.lit(name).alias("source_name"), "day", "n")

    every = reduce(DataFrame.unionByName, [daily(name, table) for name, table in tables.items()])
    volume = every.groupBy("source_name", "day").agg(F.sum("n").alias("row_count"))
    before = Window.partitionBy("source_name").orderBy("day").rowsBetween(-days, -1)
    n = F.col("row_count").cast("decimal(18,0)")
    known = volume.withColumns({
        "_days": F.count("row_count").over(before),
        "_sum": F.sum(n).over(before).cast("decimal(18,0)"),
        "_squares": F.sum((n * n).cast("decimal(34,0)")).over(before).cast("decimal(34,0)"),
    })
    off = (n * days - F.col("_sum")).cast("decimal(19,0)")
    spread = F.col("_squares") * days - F.col("_sum") * F.col("_sum")
    full = F.col("_days") == days
    return known.select(
        "source_name", "day", "row_count",
        F.when(full, F.col("_sum").cast("double") / days).alias("expected_rows"),
        F.coalesce(full & (off * off > spread * deviations**2), F.lit(False)).alias("is_anomaly"),
    )
