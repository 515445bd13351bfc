"""Data-quality checks.  Each returns the rows that violate it; empty means pass.

The generic checks take a list of targets and report all of them in one
long table, so a whole suite runs as one Spark job; ``quality_gate`` folds
every check into one row per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revflow.config import ALL, BASE_CURRENCY, DEFAULT, FunnelConfig
from revflow.operators.metrics import METRIC_CATALOG, MetricSpec


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(targets: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Non-null values that repeat, per (table, column).  Targets: (table, column, frame)."""
    parts = [
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "n_rows")
        for table, col, df in targets
    ]
    return _union(parts)


def check_not_null(targets: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Required columns holding nulls, with the null count; one fused aggregate per table."""
    parts = []
    for table, df, cols in targets:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in cols])
        parts.append(
            counts.select(F.inline(rows))
            .filter(F.col("null_rows") > 0)
            .select(F.lit(table).alias("table_name"), "column_name", "null_rows")
        )
    return _union(parts)


def check_accepted_values(targets: Sequence[tuple[str, str, DataFrame, Sequence[object]]]) -> DataFrame:
    """Non-null values outside an allowed set.  Targets: (table, column, frame, allowed)."""
    parts = [
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "n_rows")
        for table, col, df, allowed in targets
    ]
    return _union(parts)


def check_relationships(pairs: Sequence[tuple[str, str, DataFrame, DataFrame, str]]) -> DataFrame:
    """Non-null child keys without a parent row.  Pairs: (child table, child column,
    child frame, parent frame, parent column)."""
    parts = []
    for child_table, child_col, child, parent, parent_col in pairs:
        keys = parent.select(F.col(parent_col).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
        orphans = child.filter(F.col(child_col).isNotNull()).join(
            keys, F.col(child_col) == F.col("_parent_key"), "left_anti"
        )
        parts.append(
            orphans.groupBy(F.col(child_col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"), "value", "n_rows")
        )
    return _union(parts)


def key_text(cols: Sequence[str]) -> Column:
    """Key values as text joined by '|', a null as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def check_unique_combination(targets: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Composite keys (the declared grain) occurring more than once; nulls group together."""
    parts = [
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(F.lit(table).alias("table_name"), key_text(cols).alias("key_text"), "n_rows")
        for table, df, cols in targets
    ]
    return _union(parts)


def check_accepted_range(targets: Sequence[tuple[str, str, DataFrame, float | None, float | None]]) -> DataFrame:
    """Values outside an inclusive range (either bound may be open); nulls pass."""
    parts = []
    for table, col, df, lo, hi in targets:
        c = F.col(col)
        out = F.lit(False)
        if lo is not None:
            out = out | (c < lo)
        if hi is not None:
            out = out | (c > hi)
        parts.append(
            df.filter(c.isNotNull() & out)
            .groupBy(c.cast("double").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "n_rows")
        )
    return _union(parts)


def check_expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is false (a null result passes)."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~F.coalesce(cond, F.lit(True)))


def check_funnel_narrows(funnel: DataFrame) -> DataFrame:
    """Funnel rows where more leads reach a stage than reached the one before."""
    return check_expression(funnel, "leads_reaching <= prior_stage_count").select(
        "segment", "stage", "leads_reaching", "prior_stage_count"
    )


def check_golden_values(values: DataFrame, specs: Sequence[MetricSpec] = METRIC_CATALOG) -> DataFrame:
    """Window-level overall KPIs further than their tolerance from the expected
    value.  A KPI with an expected value but no computed value fails too."""
    spark = values.sparkSession
    expected = spark.createDataFrame(
        [(s.name, s.expected, s.tolerance) for s in specs if s.expected is not None],
        "metric_name string, expected_value double, tolerance double",
    )
    actual = values.filter((F.col("grain") == "window") & (F.col("segment") == ALL)).select(
        "metric_name", F.col("value").alias("actual_value")
    )
    joined = expected.join(actual, "metric_name", "left")
    deviation = F.abs(F.col("actual_value") - F.col("expected_value"))
    return joined.filter(F.col("actual_value").isNull() | (deviation > F.col("tolerance"))).select(
        "metric_name", "expected_value", "actual_value", "tolerance", deviation.alias("deviation")
    )


def check_credit_conserved(fact: DataFrame, opp_fact: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Deals whose credit under a model does not sum to the amount within tolerance."""
    credited = fact.groupBy("opp_id", "attribution_model").agg(
        F.sum("attributed_amount").cast("decimal(18,2)").alias("credited")
    )
    amounts = opp_fact.select("opp_id", "opp_amount")
    return (
        credited.join(amounts, "opp_id", "left")
        .filter(
            F.col("opp_amount").isNull()
            | (F.abs(F.col("credited") - F.col("opp_amount")) > F.lit(cfg.credit_tolerance))
        )
        .select("opp_id", "attribution_model", "credited", "opp_amount")
    )


def check_net_new_exclusions(opp_fact: DataFrame) -> DataFrame:
    """Net-new deals that break the definition's exclusions."""
    bad = (
        F.col("is_renewal_or_expansion")
        | F.col("is_partner_sourced")
        | (F.col("opp_amount") <= 0)
        | (F.col("currency") != BASE_CURRENCY)
        | (F.col("opp_stage_num") < 1)
    )
    return opp_fact.filter(F.col("is_net_new_pipeline") & F.coalesce(bad, F.lit(False))).select(
        "opp_id", "opp_type", "is_partner_sourced", "opp_amount", "currency", "opp_stage_num"
    )


def check_cohort_monotonic(cohorts: DataFrame) -> DataFrame:
    """Cohort cells whose Opportunity count falls below the previous month's."""
    w = Window.partitionBy("cohort_month", "segment").orderBy("months_since")
    return (
        cohorts.withColumn("prev_reached_opportunity", F.lag("reached_opportunity").over(w))
        .filter(F.col("reached_opportunity") < F.col("prev_reached_opportunity"))
        .select("cohort_month", "segment", "months_since", "reached_opportunity", "prev_reached_opportunity")
    )


def check_mql_threshold(mql_fact: DataFrame, lead_fact: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """MQLs whose current score is below the canonical threshold."""
    scores = lead_fact.select("lead_id", "hs_lead_score")
    return (
        mql_fact.select("lead_id", "mql_at")
        .join(scores, "lead_id", "inner")
        .filter(F.col("hs_lead_score") < cfg.mql_threshold)
        .select("lead_id", "hs_lead_score", "mql_at")
    )


def check_no_test_records(
    opp_fact: DataFrame, staged_opps: DataFrame, lead_fact: DataFrame, deduped_contacts: DataFrame
) -> DataFrame:
    """Test deals or internal contacts that reached the deal or lead fact."""
    tests = staged_opps.filter(F.col("is_test")).select("opp_id")
    internal = deduped_contacts.filter(F.col("is_internal")).select(F.col("hs_contact_id").alias("lead_id"))
    bad_opps = opp_fact.join(tests, "opp_id", "left_semi").select(
        F.lit("opportunity_fact").alias("model"), F.col("opp_id").alias("id")
    )
    bad_leads = lead_fact.join(internal, "lead_id", "left_semi").select(
        F.lit("lead_fact").alias("model"), F.col("lead_id").alias("id")
    )
    return bad_opps.unionByName(bad_leads)


def check_gaps_explained(recon: DataFrame) -> DataFrame:
    """Non-canonical reconciliation rows missing a gap, base, reason or owner."""
    missing = (
        F.col("abs_delta").isNull()
        | F.col("canonical_value").isNull()
        | F.col("divergence_reason").isNull()
        | F.col("fix_owner").isNull()
    )
    return recon.filter((F.col("variant_key") != "canonical") & missing).select("metric_name", "variant_key")


def check_source_recency(freshness: DataFrame) -> DataFrame:
    """Stale sources (Warn passes)."""
    return freshness.filter(F.col("freshness_status") == "Stale").select("source_name", "age_hours")


def quality_gate(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its failure count and pass/fail status.

    All counts are one union of aggregates, evaluated by a single action.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(F.lit(name).alias("check_name"), "failures")
        for name, df in checks.items()
    ]
    return _union(parts).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )
