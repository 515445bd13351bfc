"""Open deals over time, and what they are likely to bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revflow.config import DEFAULT, SPELL_STAGES, FunnelConfig
from revflow.functions.dates import midnight
from revflow.functions.frames import with_overall
from revflow.functions.rounding import money_scaled, ratio_half_up


def open_deals_by_month_end(enriched: DataFrame, spells: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Net-new deals, and their present amounts, in each open stage at every month end.

    A deal stands where its spell covers the midnight that ends the month.  A
    deal closed by then counts nowhere, even if its last change was recorded
    late.  Each spell meets only the month ends of the period that it covers.
    """
    deals = enriched.filter("is_net_new_pipeline").select(
        "opp_id", "segment", "opp_amount", F.when(F.col("is_closed"), F.col("close_date")).alias("_closed_on")
    )
    months = F.sequence(
        F.trunc(F.lit(cfg.period_start), "month"), F.trunc(F.lit(cfg.period_end), "month"), F.expr("interval 1 month")
    )
    after = midnight(F.date_add("month_end", 1))
    standing = (
        spells.select("opp_id", "stage_num", "stage_entered_at", "stage_exited_at")
        .join(deals, "opp_id")
        .withColumn("month_end", F.explode(F.transform(months, F.last_day)))
        .filter((F.col("stage_entered_at") < after) & (F.col("stage_exited_at") >= after))
        .filter(F.col("_closed_on").isNull() | (F.col("_closed_on") > F.col("month_end")))
    )
    counted = with_overall(
        standing, ["month_end", "stage_num"], "segment", [F.count(F.lit(1)).alias("deals"), F.sum("opp_amount").alias("amount")]
    )
    return counted.select("month_end", "segment", "stage_num", "deals", F.col("amount").cast("decimal(28,2)").alias("amount"))


def open_deal_forecast(enriched: DataFrame, spells: DataFrame) -> DataFrame:
    """Open net-new amount per segment and stage, weighted by the share of past deals won from there.

    A closed deal counts once in every stage it has been in; an open deal
    counts in its present stage.
    """
    deals = enriched.filter("is_net_new_pipeline")
    closed = deals.filter("is_closed").select("opp_id", "segment", F.col("is_won").cast("long").alias("won"))
    visited = spells.select("opp_id", "stage_num").distinct()
    past = visited.join(closed, "opp_id").select("segment", "stage_num", F.lit(1).alias("closed"), "won")
    present = deals.filter(~F.col("is_closed") & F.col("opp_stage_num").isin(*SPELL_STAGES)).select(
        "segment", F.col("opp_stage_num").alias("stage_num"), F.lit(1).alias("open"), "opp_amount"
    )
    total = past.unionByName(present, allowMissingColumns=True).groupBy("segment", "stage_num").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for c, name in (("closed", "closed_deals"), ("won", "won_deals"), ("open", "open_deals"))],
        F.coalesce(F.sum("opp_amount"), F.lit(0)).cast("decimal(28,2)").alias("open_amount"),
    )
    return total.select(
        "segment", "stage_num", "closed_deals", "won_deals",
        ratio_half_up("won_deals", "closed_deals", 4).alias("win_share"),
        "open_deals", "open_amount",
        money_scaled("open_amount", "won_deals", "closed_deals").alias("expected_amount"),
    )


def time_to_win_curve(opp_fact: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Share of deals still open, won and lost by their age in days, per segment and overall.

    A deal that is still open counts among those at risk up to its present age
    and then drops out of the reckoning, so young deals don't look like deals
    that are never won (the Kaplan-Meier and Aalen-Johansen estimates).  Deals
    are counted per day of age first; what runs along a segment's days is no
    longer than the calendar.
    """
    ended = F.coalesce("is_won", F.lit(False)) | F.coalesce("is_closed", F.lit(False))
    last = F.when(ended, F.col("close_date")).otherwise(F.lit(cfg.anchor))
    won = F.coalesce("is_won", F.lit(False))
    aged = opp_fact.filter(last.isNotNull()).select(
        "segment", F.greatest(F.datediff(last, "created_date"), F.lit(0)).alias("day"), ended.alias("_ended"), won.alias("_won")
    )
    days = with_overall(aged, ["day"], "segment", [
        F.count(F.lit(1)).alias("deals"), F.count_if("_won").alias("won"), F.count_if(F.col("_ended") & ~F.col("_won")).alias("lost"),
    ])
    by_day = Window.partitionBy("segment").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = days.withColumn("at_risk", F.sum("deals").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    staying = risk.withColumn("_open", F.product(1 - (F.col("won") + F.col("lost")) / F.col("at_risk")).over(so_far))
    before = staying.withColumn("_before", F.coalesce(F.lag("_open").over(by_day), F.lit(1.0)))
    share = lambda count: F.round(F.sum(F.col(count) / F.col("at_risk") * F.col("_before")).over(so_far), 6)
    return before.select(
        "segment", "day", "at_risk", "won", "lost", F.round("_open", 6).alias("share_open"),
        share("won").alias("share_won"), share("lost").alias("share_lost"),
    ).filter("won + lost > 0")


def open_amount_changes(enriched: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """What the open net-new amount was at each month's start, what was created, won and lost, and what remained.

    Every deal adds its amount in the month it was created and takes it off in
    the month it closed.  These movements are summed per month, and running
    totals over the months give the balances.
    """
    ended = F.coalesce("is_won", F.lit(False)) | F.coalesce("is_closed", F.lit(False))
    deals = enriched.filter(F.col("is_net_new_pipeline") & (~ended | F.col("close_date").isNotNull())).select(
        "segment", "opp_amount", F.trunc("created_date", "month").alias("created"), F.coalesce("is_won", F.lit(False)).alias("_won"),
        F.when(ended, F.trunc(F.greatest("close_date", "created_date"), "month")).alias("closed"),
    )
    move = lambda month, kind: F.struct(month.alias("month_start"), kind.alias("kind"))
    moves = deals.select("segment", "opp_amount", F.explode(F.array(
        move(F.col("created"), F.lit("created")), move(F.col("closed"), F.when(F.col("_won"), "won").otherwise("lost"))
    )).alias("m")).select("segment", "opp_amount", "m.*").filter("month_start is not null")
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("opp_amount"))), F.lit(0)).cast("decimal(28,2)").alias(kind)
    monthly = with_overall(moves, ["month_start"], "segment", [total("created"), total("won"), total("lost")])
    first, last = F.trunc(F.lit(cfg.period_start), "month"), F.trunc(F.lit(cfg.period_end), "month")
    months = monthly.select("segment").distinct().withColumn("month_start", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    zero = [F.lit(0).cast("decimal(28,2)").alias(kind) for kind in ("created", "won", "lost")]
    every = monthly.unionByName(months.select("month_start", "segment", *zero)).groupBy("segment", "month_start").agg(
        *[F.sum(kind).alias(kind) for kind in ("created", "won", "lost")]
    )
    so_far = Window.partitionBy("segment").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("created") - F.col("won") - F.col("lost")
    closing = every.withColumn("closing", F.sum(net).over(so_far)).filter(F.col("month_start").between(first, last))
    money = lambda amount, name: amount.cast("decimal(28,2)").alias(name)
    return closing.select(
        "month_start", "segment", money(F.col("closing") - net, "opening_amount"),
        *[money(F.col(kind), f"{kind}_amount") for kind in ("created", "won", "lost")], money(F.col("closing"), "closing_amount"),
    )
