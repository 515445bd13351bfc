"""The data behind each dashboard page, as small queries over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revflow.config import ALL

HEADLINE_METRICS = ("pipeline_created", "mql_volume", "win_rate", "sla_compliance")


def report_headline_kpis(values: DataFrame) -> DataFrame:
    """One row: window-level overall pipeline, MQLs, win rate and SLA compliance."""
    head = values.filter(
        (F.col("grain") == "window") & (F.col("segment") == ALL) & F.col("metric_name").isin(*HEADLINE_METRICS)
    )
    wide = head.groupBy().pivot("metric_name", list(HEADLINE_METRICS)).agg(F.max("value"))
    return wide.select(*[F.col(m).cast("double").alias(m) for m in HEADLINE_METRICS])


def report_funnel(funnel: DataFrame, segment: str = ALL) -> DataFrame:
    """One segment's funnel, stages in order."""
    return (
        funnel.filter(F.col("segment") == segment)
        .select("stage", "stage_order", "leads_reaching", "prior_stage_count", "conversion_rate")
        .orderBy("stage_order")
    )


def report_velocity(velocity: DataFrame) -> DataFrame:
    """Velocity of the real segments (null segment kept), by stage then segment."""
    return (
        velocity.filter(F.col("segment").isNull() | (F.col("segment") != ALL))
        .select(
            "stage_num", "stage_name", "segment", "spell_count", "median_days_in_stage",
            "avg_days_in_stage", "p90_days_in_stage",
        )
        .orderBy(F.col("stage_num").asc(), F.col("segment").asc_nulls_last())
    )


def report_cohort_triangle(cohorts: DataFrame) -> DataFrame:
    """The overall triangle: 'YYYY-MM' cohort by months since MQL."""
    return (
        cohorts.filter(F.col("segment") == ALL)
        .select(
            F.date_format("cohort_month", "yyyy-MM").alias("cohort"), "months_since", "cohort_size",
            "pct_reached_opportunity",
        )
        .orderBy("cohort", "months_since")
    )


def report_cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Size of each overall cohort."""
    return (
        cohorts.filter(F.col("segment") == ALL)
        .groupBy(F.date_format("cohort_month", "yyyy-MM").alias("cohort"))
        .agg(F.max("cohort_size").alias("cohort_size"))
        .orderBy("cohort")
    )


def report_attribution_compare(rollup: DataFrame, segment: str = ALL) -> DataFrame:
    """Each campaign's attributed pipeline under the three models, side by side."""
    rows = rollup.filter(F.col("segment") == segment)
    wide = rows.groupBy("campaign").pivot("attribution_model", ["first_touch", "last_touch", "linear"]).agg(
        F.max("attributed_pipeline")
    )
    return wide.select(
        "campaign",
        *[F.col(m).cast("decimal(18,2)").alias(m) for m in ("first_touch", "last_touch", "linear")],
    ).orderBy(F.col("campaign").asc_nulls_last())


def report_campaign_ranking(rollup: DataFrame, fact: DataFrame, model: str = "linear", segment: str = ALL) -> DataFrame:
    """Campaigns by attributed pipeline (descending) for one model and segment,
    then a total row with the sum and the distinct deals behind it."""
    rows = rollup.filter((F.col("attribution_model") == model) & (F.col("segment") == segment))
    facts = fact.filter(F.col("attribution_model") == model)
    if segment != ALL:
        facts = facts.filter(F.col("segment") == segment)
    campaigns = rows.select(
        "campaign", F.lit(False).alias("is_total"), "attributed_pipeline", "opps"
    )
    # The campaign rows sum the same rounded credits, so the total comes from
    # one aggregate over the fact rows.
    total = facts.agg(
        F.sum("attributed_amount").cast("decimal(18,2)").alias("attributed_pipeline"),
        F.count_distinct("opp_id").cast("long").alias("opps"),
    ).select(F.lit(None).cast("string").alias("campaign"), F.lit(True).alias("is_total"), "attributed_pipeline", "opps")
    return campaigns.unionByName(total).orderBy(
        F.col("is_total").asc(), F.col("attributed_pipeline").desc_nulls_last(), F.col("campaign").asc_nulls_last()
    )


def report_reconciliation(recon: DataFrame, metric: str = "pipeline_created") -> DataFrame:
    """One metric's variants, largest first, beside the governed value."""
    return (
        recon.filter(F.col("metric_name") == metric)
        .select("variant_key", "variant_value", "canonical_value", "abs_delta", "pct_delta")
        .orderBy(F.col("variant_value").desc_nulls_last(), F.col("variant_key").asc())
    )


def report_metric_catalog(catalog: DataFrame) -> DataFrame:
    """Governed definitions ordered by KPI reference."""
    return catalog.select(
        "kpi_ref", "metric_name", "metric_label", "definition", "grain", "owner", "source_systems",
        "freshness_sla", "expected_value", "current_value",
    ).orderBy("kpi_ref", "metric_name")


def report_freshness(freshness: DataFrame) -> DataFrame:
    """Sources with their freshness, oldest first."""
    return freshness.select("source_name", "last_synced_at", "age_hours", "freshness_status").orderBy(
        F.col("age_hours").desc_nulls_first(), F.col("source_name").asc()
    )
