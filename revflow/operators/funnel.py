"""Funnel marts: stage conversion, time in stage, and MQL cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revflow.config import BASE_CURRENCY, DEFAULT, FunnelConfig
from revflow.functions.dates import month_boundaries
from revflow.functions.frames import with_overall
from revflow.functions.rounding import mean_half_up, money_scaled, ratio_half_up, round_half_up_double

# Funnel stages: (stage, stage_order, lead-fact flag counted).
FUNNEL_STAGES = (
    ("MQL", 1, "is_mql"),
    ("SAL", 2, "reached_sal"),
    ("SQL", 3, "reached_sql"),
    ("Opportunity", 4, "reached_opp"),
    ("Closed Won", 5, "is_won"),
)


def funnel_conversion(lead_fact: DataFrame, by: str = "segment") -> DataFrame:
    """Leads reaching each stage per ``by`` value and overall, with step rates.

    One aggregate with five conditional counts (grouping sets add the 'All'
    rows in the same pass), then five rows per group from the counts.  The
    rate is rounded half-up to 4 decimals and is null for MQL or a zero prior.
    """
    counts = with_overall(
        lead_fact,
        [],
        by,
        [F.count_if(F.col(flag)).alias(f"_n{order}") for _, order, flag in FUNNEL_STAGES],
        always_overall=True,
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(order).cast("int").alias("stage_order"),
                F.col(f"_n{order}").cast("long").alias("leads_reaching"),
                (F.col(f"_n{order - 1}") if order > 1 else F.lit(None)).cast("long").alias("prior_stage_count"),
            )
            for stage, order, _ in FUNNEL_STAGES
        ]
    )
    return (
        counts.select(by, F.inline(rows))
        .withColumn("conversion_rate", ratio_half_up("leads_reaching", "prior_stage_count", 4))
    )


def stage_velocity(stage_fact: DataFrame) -> DataFrame:
    """Spell count, exact median / p90 (interpolated) and mean days per stage,
    per segment and overall, to 1 decimal."""
    days = F.col("days_in_stage")
    agg = with_overall(
        stage_fact,
        ["stage_num", "stage_name"],
        "segment",
        [
            F.count(F.lit(1)).alias("spell_count"),
            F.percentile(days, 0.5).alias("_median"),
            F.percentile(days, 0.9).alias("_p90"),
            F.sum(days).alias("_sum"),
        ],
    )
    return agg.select(
        "segment", "stage_num", "stage_name", F.col("spell_count").cast("long").alias("spell_count"),
        round_half_up_double("_median", 1).alias("median_days_in_stage"),
        mean_half_up("_sum", "spell_count", 1).alias("avg_days_in_stage"),
        round_half_up_double("_p90", 1).alias("p90_days_in_stage"),
    )


def cohort_progression(lead_fact: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Cumulative stage counts of each MQL month cohort, n = 0..horizon months on.

    ``lead_fact`` must carry ``sal_at``, ``sql_at``, ``opp_at`` and the deal's
    ``close_date``.  A lead counts at month n when the month marks crossed from
    its MQL time to the stage are at most n (stages before the MQL count at
    0); the won time is the won deal's close date.  All counts for every n
    come from one aggregate over the leads, so rows are never multiplied
    before aggregation; the months are unrolled after.  A cell is kept once
    its month has started by the anchor date.
    """
    h = cfg.cohort_horizon_months
    mqls = lead_fact.filter(F.col("is_mql")).select(
        F.trunc(F.to_date("mql_at"), "month").alias("cohort_month"),
        "segment",
        month_boundaries("mql_at", "sal_at").alias("_m_sal"),
        month_boundaries("mql_at", "sql_at").alias("_m_sql"),
        month_boundaries("mql_at", "opp_at").alias("_m_opp"),
        F.when(F.col("is_won"), month_boundaries("mql_at", "close_date")).alias("_m_won"),
    )
    aggs = [F.count(F.lit(1)).alias("cohort_size")]
    for stage in ("sal", "sql", "opp", "won"):
        for n in range(h + 1):
            aggs.append(F.count_if(F.col(f"_m_{stage}") <= n).alias(f"_{stage}_{n}"))
    counts = with_overall(mqls, ["cohort_month"], "segment", aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(n).cast("int").alias("months_since"),
                F.col(f"_sal_{n}").alias("reached_sal"),
                F.col(f"_sql_{n}").alias("reached_sql"),
                F.col(f"_opp_{n}").alias("reached_opportunity"),
                F.col(f"_won_{n}").alias("reached_won"),
            )
            for n in range(h + 1)
        ]
    )
    out = counts.select("cohort_month", "segment", "cohort_size", F.inline(cells)).filter(
        F.add_months("cohort_month", F.col("months_since")) <= F.lit(cfg.anchor)
    )
    return out.select(
        "cohort_month", "segment", "months_since",
        *[F.col(c).cast("long").alias(c) for c in ("cohort_size", "reached_sal", "reached_sql", "reached_opportunity", "reached_won")],
        ratio_half_up("reached_opportunity", "cohort_size", 4).alias("pct_reached_opportunity"),
        ratio_half_up("reached_won", "cohort_size", 4).alias("pct_reached_won"),
    )


def stage_velocity_by_owner(spells: DataFrame, opp_fact: DataFrame, users: DataFrame) -> DataFrame:
    """Spell count, exact median / p90 and mean days per deal owner and stage, to 1 decimal.

    The owner is the deal's present one.  Deals without an owner are one group.
    """
    owned = spells.join(opp_fact.select("opp_id", "owner_id"), "opp_id")
    days = F.col("days_in_stage")
    agg = owned.groupBy("owner_id", "stage_num", "stage_name").agg(
        F.count(F.lit(1)).alias("spell_count"),
        F.percentile(days, 0.5).alias("_median"),
        F.percentile(days, 0.9).alias("_p90"),
        F.sum(days).alias("_sum"),
    )
    names = users.select(F.col("user_id").alias("owner_id"), "full_name")
    return agg.join(names, "owner_id", "left").select(
        "owner_id", "full_name", "stage_num", "stage_name", "spell_count",
        round_half_up_double("_median", 1).alias("median_days_in_stage"),
        mean_half_up("_sum", "spell_count", 1).alias("avg_days_in_stage"),
        round_half_up_double("_p90", 1).alias("p90_days_in_stage"),
    )


def cohort_revenue(lead_fact: DataFrame, opp_fact: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Cumulative amount won from each MQL month cohort, n = 0..horizon months on.

    All won USD deals of a lead count, from the month their close date falls in
    (before the MQL: month 0).  Leads and deals are rows of one aggregate, so a
    lead with several deals is still one lead.
    """
    mqls = lead_fact.filter("is_mql").select(
        "hs_contact_id", "segment", "mql_at", F.trunc(F.to_date("mql_at"), "month").alias("cohort_month")
    )
    won = opp_fact.filter(F.col("is_won") & (F.col("currency") == BASE_CURRENCY) & F.col("close_date").isNotNull())
    won = won.select(F.col("source_hs_contact_id").alias("hs_contact_id"), "opp_amount", "close_date")
    sums = mqls.join(won, "hs_contact_id").select(
        "cohort_month", "segment", "opp_amount", month_boundaries("mql_at", "close_date").alias("_after")
    )
    rows = mqls.select("cohort_month", "segment", F.lit(1).alias("_lead")).unionByName(sums, allowMissingColumns=True)
    horizon = range(cfg.cohort_horizon_months + 1)
    totals = with_overall(
        rows, ["cohort_month"], "segment",
        [F.sum("_lead").alias("cohort_size"), *[F.sum(F.when(F.col("_after") <= n, F.col("opp_amount"))).alias(f"_won_{n}") for n in horizon]],
    )
    cells = F.array(*[
        F.struct(F.lit(n).alias("months_since"), F.coalesce(f"_won_{n}", F.lit(0)).cast("decimal(28,2)").alias("won_amount"))
        for n in horizon
    ])
    return (
        totals.select("cohort_month", "segment", "cohort_size", F.inline(cells))
        .filter(F.add_months("cohort_month", F.col("months_since")) <= F.lit(cfg.anchor))
        .select(
            "cohort_month", "segment", "months_since", "cohort_size", "won_amount",
            money_scaled("won_amount", F.lit(1), "cohort_size").alias("amount_per_lead"),
        )
    )
