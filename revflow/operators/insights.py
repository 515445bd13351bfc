"""Operational views over the facts: rep leaderboard, SLA follow-ups, contact
journeys and approximate marts for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revflow.config import DEFAULT, FunnelConfig
from revflow.functions.dates import hour_index, month_start
from revflow.functions.frames import carry_forward, rank_in_group, with_overall
from revflow.functions.rounding import ratio_half_up, round_half_up_double
from revflow.operators.leads import sla_limit


def rep_response_leaderboard(lead_fact_wide: DataFrame, users: DataFrame) -> DataFrame:
    """Per rep who touched leads first: leads, median response minutes, SLA share.

    ``lead_fact_wide`` must carry ``first_activity_owner_id``.  Leads without
    an SLA outcome are out; a null owner is its own row.
    """
    leads = lead_fact_wide.filter(F.col("met_sla").isNotNull()).select(
        F.col("first_activity_owner_id").alias("owner_id"), "response_minutes", "met_sla"
    )
    per_rep = leads.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("leads"),
        F.percentile("response_minutes", 0.5).alias("_median"),
        F.count_if(F.col("met_sla")).alias("_ok"),
    )
    names = users.select(F.col("user_id").alias("owner_id"), "full_name")
    return per_rep.join(names, "owner_id", "left").select(
        "owner_id", "full_name", F.col("leads").cast("long").alias("leads"),
        round_half_up_double("_median", 1).alias("median_response_minutes"),
        ratio_half_up("_ok", "leads", 4).alias("sla_compliance"),
    )


def sla_breach_alerts(lead_fact: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """MQL leads to follow up: first touch too late, or no touch although the
    response limit ran out before the anchor."""
    limit = sla_limit(F.col("segment"), cfg)
    mqls = lead_fact.filter(F.col("is_mql")).withColumn("limit_minutes", limit)
    deadline = F.timestamp_add("MINUTE", F.col("limit_minutes"), F.col("mql_at"))
    breach = F.when(F.col("met_sla") == F.lit(False), F.lit("late")).when(
        F.col("first_activity_at_utc").isNull() & (deadline < F.lit(cfg.anchor_ts).cast("timestamp_ntz")),
        F.lit("untouched"),
    )
    return (
        mqls.withColumn("breach", breach)
        .filter(F.col("breach").isNotNull())
        .select("lead_id", "segment", "mql_at", "breach", "limit_minutes", "response_minutes")
    )


def contact_touch_timeline(
    events: DataFrame, scores: DataFrame, lifecycle: DataFrame, activity_utc: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """One ordered journey per contact across both systems, in UTC.

    Repeated deliveries count once.  Rep activities reach a contact through
    the crosswalk's CRM lead id.  ``seq`` is a bucketed rank, so a contact
    with a huge share of all touches is numbered by many tasks.
    """
    touches = (
        events.filter(F.col("event_at_utc").isNotNull())
        .select("hs_contact_id", F.col("event_at_utc").alias("at"), F.col("event_type").alias("kind"),
                F.col("event_id").alias("source_id"))
        .dropDuplicates(["source_id"])
    )
    score_rows = (
        scores.filter(F.col("changed_at").isNotNull())
        .select("hs_contact_id", F.col("changed_at").alias("at"), F.lit("score").alias("kind"),
                F.col("score_event_id").alias("source_id"))
        .dropDuplicates(["source_id"])
    )
    stages = (
        lifecycle.filter(F.col("entered_at").isNotNull())
        .select("hs_contact_id", F.col("entered_at").alias("at"), F.col("lifecycle_stage").alias("kind"),
                F.lit(None).cast("string").alias("source_id"))
        .dropDuplicates(["hs_contact_id", "at", "kind"])
    )
    mapped = crosswalk.filter(F.col("sf_lead_id").isNotNull()).select("hs_contact_id", F.col("sf_lead_id").alias("lead_id"))
    acts = (
        activity_utc.filter(F.col("activity_at_utc").isNotNull() & F.col("lead_id").isNotNull())
        .join(mapped, "lead_id", "inner")
        .select("hs_contact_id", F.col("activity_at_utc").alias("at"), F.col("activity_type").alias("kind"),
                F.col("activity_id").alias("source_id"))
    )
    rows = touches.unionByName(score_rows).unionByName(stages).unionByName(acts)
    ranked = rank_in_group(
        rows, ["hs_contact_id"],
        [F.col("at").asc(), F.col("kind").asc_nulls_first(), F.col("source_id").asc_nulls_first()],
        hour_index("at"), "seq",
    )
    return ranked.select("hs_contact_id", F.col("seq").cast("long").alias("seq"), "at", "kind", "source_id")


# Contacts per group below which the reach is counted exactly instead of estimated.
EXACT_REACH_BELOW = 1000


def approx_campaign_reach(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct contacts per (campaign, month), estimated with HyperLogLog++.

    The estimate (relative standard deviation ``rsd``) comes from one pass
    of mergeable sketches.  Groups whose estimate is small are recounted
    exactly from their own rows only, so small counts are exact while large
    groups never need an exact distinct.  ``touches_exact`` counts distinct
    event ids exactly.
    """
    rows = events.filter(F.col("event_at_utc").isNotNull()).select(
        "campaign", month_start("event_at_utc").alias("month_start"), "hs_contact_id", "event_id"
    )
    keys = ["campaign", "month_start"]
    # Apart from the sketches: Spark would otherwise keep a sketch for every single event id.
    touches = rows.groupBy(*keys).agg(F.count_distinct("event_id").alias("touches_exact"))
    sketch = rows.groupBy(*keys).agg(F.approx_count_distinct("hs_contact_id", rsd).alias("_estimate"))
    small = sketch.filter(F.col("_estimate") < EXACT_REACH_BELOW).select(*keys)
    exact_small = (
        rows.join(F.broadcast(small), [rows[k].eqNullSafe(small[k]) for k in keys], "left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct("hs_contact_id").alias("_exact"))
    )

    def with_group(df: DataFrame, other: DataFrame) -> DataFrame:
        other = other.withColumnsRenamed({"campaign": "_c", "month_start": "_m"})
        same = F.col("campaign").eqNullSafe(F.col("_c")) & (F.col("month_start") == F.col("_m"))
        return df.join(other, same, "left").drop("_c", "_m")

    return with_group(with_group(touches, sketch), exact_small).select(
        "campaign", "month_start",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("long").alias("reach_estimate"),
        F.col("touches_exact").cast("long").alias("touches_exact"),
    )


def approx_stage_velocity(stage_fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 days in stage (Greenwald-Khanna sketches,
    rank error about 1/accuracy), with exact spell counts."""
    agg = with_overall(
        stage_fact,
        ["stage_num"],
        "segment",
        [
            F.count(F.lit(1)).alias("spell_count"),
            F.percentile_approx("days_in_stage", [0.5, 0.9], accuracy).alias("_q"),
        ],
    )
    return agg.select(
        "segment", "stage_num", F.col("spell_count").cast("long").alias("spell_count"),
        F.col("_q")[0].cast("long").alias("approx_median_days"),
        F.col("_q")[1].cast("long").alias("approx_p90_days"),
    )


def mql_threshold_curve(lead_fact_wide: DataFrame, score_changes: DataFrame, step: int = 5, top: int = 100) -> DataFrame:
    """Leads that ever reached each score threshold ``step``, 2 ``step``, ... ``top``, and how far they got.

    Leads are counted by the highest threshold they reached; those few counts
    are then added up for every threshold below.
    """
    outcomes = ("reached_sql", "reached_opp", "is_won")
    peaks = score_changes.groupBy("hs_contact_id").agg(F.max("new_score").alias("peak"))
    reached = (F.least("peak", F.lit(top)) / step).cast("int").alias("step")
    by_peak = (
        lead_fact_wide.join(peaks, "hs_contact_id")
        .groupBy(reached)
        .agg(F.count(F.lit(1)).alias("mqls"), *[F.count_if(F.col(c)).alias(c) for c in outcomes])
        .filter("step >= 1")
        .withColumn("step", F.explode(F.sequence(F.lit(1), "step")))
    )
    every = lead_fact_wide.sparkSession.range(1, top // step + 1).select(
        F.col("id").cast("int").alias("step"), *[F.lit(0).cast("long").alias(c) for c in ("mqls", *outcomes)]
    )
    total = by_peak.unionByName(every).groupBy("step").agg(*[F.sum(c).alias(c) for c in ("mqls", *outcomes)])
    return total.select(
        (F.col("step") * step).alias("threshold"), "mqls", "reached_sql", "reached_opp", F.col("is_won").alias("won"),
        ratio_half_up("is_won", "mqls", 4).alias("won_share"),
    )


def state_at_touch(events: DataFrame, scores: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Every marketing touch with the lead score and lifecycle stage in force at that moment.

    ``lifecycle`` has the lifecycle events, with their stage order.  Score
    changes, stage entries and touches go into one ordered frame per contact, in
    which the latest state is carried forward; of changes at one time the one
    with the largest id counts, of stages the furthest.  Changes at the time of
    a touch are in force.  Touches without a time have no state.
    """
    touches = events.select("event_id", "hs_contact_id", "event_at_utc").dropDuplicates(["event_id"])
    row = lambda at, tie, **values: [
        "hs_contact_id", F.col(at).alias("at"), F.lit(tie[0]).alias("turn"), tie[1].cast("string").alias("tie"),
        *[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in
          (("event_id", "string"), ("score", "struct<value:int>"), ("stage", "string"))],
    ]
    merged = (
        scores.select(*row("changed_at", (0, F.col("score_event_id")), score=F.struct(F.col("new_score").alias("value"))))
        .unionByName(lifecycle.select(*row("entered_at", (0, F.col("stage_order")), stage=F.col("lifecycle_stage"))))
        .unionByName(touches.select(*row("event_at_utc", (1, F.col("event_id")), event_id=F.col("event_id"))))
        .filter("at is not null")
    )
    known = carry_forward(merged, ["hs_contact_id"], ["at", "turn", "tie"], hour_index("at"), ["score", "stage"])
    timed = known.filter("turn = 1").select(
        "event_id", "hs_contact_id", F.col("at").alias("event_at_utc"), F.col("last_score.value").alias("lead_score"),
        F.col("last_stage").alias("lifecycle_stage"),
    )
    return timed.unionByName(touches.filter("event_at_utc is null"), allowMissingColumns=True)
