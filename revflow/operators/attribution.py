"""Multi-touch attribution of net-new pipeline to marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revflow.functions.dates import hour_index, midnight
from revflow.functions.frames import bucket_counts, rank_in_group, with_overall
from revflow.functions.rounding import money_share

MODELS = ("first_touch", "last_touch", "linear")


def unique_touches(events: DataFrame) -> DataFrame:
    """Marketing touches with a time, each event id once (re-deliveries are copies)."""
    return (
        events.filter(F.col("event_at_utc").isNotNull())
        .select("event_id", "hs_contact_id", "campaign", "event_at_utc")
        .dropDuplicates(["event_id"])
    )


def attributed_deals(opp_fact: DataFrame) -> DataFrame:
    """The net-new deals that have a source contact, with midnight of their created date."""
    return opp_fact.filter(
        F.col("is_net_new_pipeline") & F.col("source_hs_contact_id").isNotNull()
    ).select(
        "opp_id", "segment", "opp_amount",
        F.col("source_hs_contact_id").alias("hs_contact_id"),
        midnight("created_date").alias("_cutoff"),
    )


def touches_before_deals(opp_fact: DataFrame, events: DataFrame) -> DataFrame:
    """The unique touches of each contact before its last net-new deal was created.

    No other touch can earn credit, and few do, so the rest go before copies
    are looked for and touches are ranked: both deal out a small part of the events.
    """
    last = attributed_deals(opp_fact).groupBy("hs_contact_id").agg(F.max("_cutoff").alias("_last_cutoff"))
    return unique_touches(events.join(last, "hs_contact_id").filter(F.col("event_at_utc") < F.col("_last_cutoff")))


def attribution_touches(opp_fact: DataFrame, touches: DataFrame) -> DataFrame:
    """Each net-new deal paired with its contact's touches before creation day.

    ``touches`` are those of :func:`touches_before_deals`; they are read
    several times, so a caller that can write them first saves work.

    A deal's touches are the contact's touches strictly before midnight of
    its created date, so they are a prefix of the contact's touch sequence:
    ``touch_rank`` is the touch's position in that sequence and
    ``touch_count`` the prefix length.  Both are computed per contact with a
    bucketed rank (hour cells), so a contact holding a large share of all
    touches is spread over many tasks; the count comes from per-hour cell
    counts (midnight is an hour mark, so cells never straddle the cut).
    """
    deals = attributed_deals(opp_fact)
    bucket = hour_index("event_at_utc")
    ranked = rank_in_group(
        touches, ["hs_contact_id"], [F.col("event_at_utc").asc(), F.col("event_id").asc()], bucket, "touch_rank"
    )
    cells = bucket_counts(touches, ["hs_contact_id"], bucket)
    counted = (
        deals.join(cells, "hs_contact_id", "inner")
        .filter(F.col("_bucket") < hour_index("_cutoff"))
        .groupBy("opp_id")
        .agg(F.sum("_cell_rows").alias("touch_count"))
    )
    return (
        deals.join(counted, "opp_id", "inner")
        .join(ranked.drop("_bucket"), "hs_contact_id", "inner")
        .filter(F.col("event_at_utc") < F.col("_cutoff"))
        .select(
            "opp_id", "segment", "opp_amount", "event_id", "campaign", "event_at_utc",
            F.col("touch_rank").cast("int").alias("touch_rank"),
            F.col("touch_count").cast("int").alias("touch_count"),
        )
    )


def first_touch_credit(touches: DataFrame) -> DataFrame:
    """The whole amount to the earliest touch, zero to the rest."""
    credit = F.when(F.col("touch_rank") == 1, F.col("opp_amount")).otherwise(F.lit(0))
    return touches.select("opp_id", "event_id", "campaign", credit.cast("decimal(18,2)").alias("credit"))


def last_touch_credit(touches: DataFrame) -> DataFrame:
    """The whole amount to the latest touch before creation, zero to the rest."""
    credit = F.when(F.col("touch_rank") == F.col("touch_count"), F.col("opp_amount")).otherwise(F.lit(0))
    return touches.select("opp_id", "event_id", "campaign", credit.cast("decimal(18,2)").alias("credit"))


def linear_credit(touches: DataFrame) -> DataFrame:
    """The amount split equally over the deal's touches (unrounded)."""
    credit = F.col("opp_amount").cast("double") / F.col("touch_count")
    return touches.select("opp_id", "event_id", "campaign", credit.alias("credit"))


def attribution_fact(touches: DataFrame) -> DataFrame:
    """Credit per deal, model and campaign, rounded half-up to cents after summing.

    One aggregate per (deal, campaign) yields all three models; the linear
    share ``amount * k / n`` is rounded exactly from whole cents.
    """
    per_campaign = touches.groupBy("opp_id", "segment", "campaign", "opp_amount", "touch_count").agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum(F.when(F.col("touch_rank") == 1, F.col("opp_amount")).otherwise(F.lit(0))).alias("_first"),
        F.sum(F.when(F.col("touch_rank") == F.col("touch_count"), F.col("opp_amount")).otherwise(F.lit(0))).alias("_last"),
    )
    models = F.array(
        F.struct(F.lit("first_touch").alias("attribution_model"), F.col("_first").cast("decimal(18,2)").alias("attributed_amount")),
        F.struct(F.lit("last_touch").alias("attribution_model"), F.col("_last").cast("decimal(18,2)").alias("attributed_amount")),
        F.struct(
            F.lit("linear").alias("attribution_model"),
            money_share("opp_amount", "_k", "touch_count").alias("attributed_amount"),
        ),
    )
    return per_campaign.select("opp_id", "segment", "campaign", F.inline(models)).select(
        "opp_id", "segment", "attribution_model", "campaign", "attributed_amount"
    )


def attribution_by_campaign(fact: DataFrame) -> DataFrame:
    """Attributed pipeline and touched deals per model, segment (and All), campaign."""
    agg = with_overall(
        fact,
        ["attribution_model", "campaign"],
        "segment",
        [
            F.sum("attributed_amount").alias("_pipeline"),
            F.count_distinct("opp_id").alias("opps"),
        ],
    )
    return agg.select(
        "attribution_model", "segment", "campaign",
        F.col("_pipeline").cast("decimal(18,2)").alias("attributed_pipeline"),
        F.col("opps").cast("long").alias("opps"),
    )


def position_based_credit(touches: DataFrame, ends: float = 0.4) -> DataFrame:
    """``ends`` of the amount to the first and to the last touch each, the rest
    split equally over those between (unrounded).  Two touches share equally;
    a single touch gets everything."""
    n = F.col("touch_count")
    is_end = (F.col("touch_rank") == 1) | (F.col("touch_rank") == n)
    share = F.when(n <= 2, 1 / n).when(is_end, F.lit(ends)).otherwise((1 - 2 * ends) / (n - 2))
    return touches.select("opp_id", "event_id", "campaign", (F.col("opp_amount").cast("double") * share).alias("credit"))
