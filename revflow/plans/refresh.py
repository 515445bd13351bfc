"""Full warehouse refresh and dashboard refresh.

The full refresh writes every staging table, fact and mart of one run into a
fresh run folder, in dependency order; models that do not depend on one another
are written at the same time.  Each written model replaces its lazy definition in
the ``Warehouse``, so later models start from the written table (short lineage,
and an executor lost late in the run costs only the current models).  The quality
gate then runs over the written marts.  Only when every check passes is
the run's folder committed as the current one; otherwise the previously published
marts stay untouched.  A restarted run simply rebuilds into a new folder, so the
published result never depends on where an earlier run stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.config import ALL, DEFAULT, FunnelConfig
from revflow.operators import checks as ck
from revflow.operators import reports as rp
from revflow.plans.warehouse import Warehouse
from revflow.sources import progress
from revflow.sources.raw import RawTables
from revflow.sources.sinks import COMMITS

T, R = TypeVar("T"), TypeVar("R")

# Every model of a run, in steps.  A model builds only on those of earlier steps
# (and on the raw extracts), so the models of one step are written at the same time.
STAGING_STEPS = (
    ("deduped_contacts", "staged_opps", "touch_events", "accounts", "users", "crosswalk", "history", "activities",
     "score_changes", "lifecycle_entries"),
    ("contacts",),
)
FACT_STEPS = (
    ("spells", "enriched_opps"),
    ("opp_fact",),
    ("lead_fact_wide", "stage_fact"),
    ("lead_fact", "mql_fact"),
)
MART_STEPS = (
    ("touches_before_deals", "funnel", "velocity", "cohorts", "freshness"),
    ("touches", "metric_values"),
    ("attribution", "reconciliation"),
    ("attribution_rollup",),
)
# Published name of each model that readers use.
PUBLISHED = {
    "lead_fact": "lead_fact", "mql_fact": "mql_fact", "opp_fact": "opportunity_fact",
    "stage_fact": "opportunity_stage_fact", "funnel": "funnel_conversion", "velocity": "stage_velocity",
    "cohorts": "cohort_progression", "attribution": "attribution_fact",
    "attribution_rollup": "attribution_by_campaign", "metric_values": "metric_values",
    "reconciliation": "metric_reconciliation", "freshness": "source_freshness",
}


@dataclass
class RefreshResult:
    run_dir: str
    published: bool
    gate: list[tuple[str, int, str]]
    metric_values: DataFrame


def materialize(wh: Warehouse, model: str, run_dir: str) -> DataFrame:
    """Write one model of ``wh`` and make later models read the written table."""
    path = f"{run_dir}/{model}"
    getattr(wh, model).write.mode("overwrite").parquet(path)
    written = wh.spark.read.parquet(path)
    wh.__dict__[model] = written
    return written


def at_once(spark: SparkSession, work: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """``work`` done for each item, a few at the same time, so that the cores one
    job leaves idle (short jobs, last tasks) work on the others."""
    with ThreadPoolExecutor(4) as pool:
        # Wrapped one by one: each thread needs its own copy of the caller's job properties.
        jobs = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
    return [job.result() for job in jobs]


def gate_result(check: tuple[str, DataFrame]) -> tuple[str, int, str]:
    """One check's row of the quality gate: its name, failure count and status."""
    row = ck.quality_gate(dict([check])).first()
    return row["check_name"], int(row["failures"]), row["status"]


def full_refresh(raw: RawTables, base: str, cfg: FunnelConfig = DEFAULT) -> RefreshResult:
    """Rebuild everything from ``raw`` into ``base/runs/<id>``; publish on a clean gate."""
    spark = raw.spark
    run_dir = f"{base}/runs/{uuid.uuid4().hex}"
    wh = Warehouse(raw, cfg)
    for models in (*STAGING_STEPS, *FACT_STEPS, *MART_STEPS):
        at_once(spark, lambda model: materialize(wh, model, run_dir), models)
    # A job per check: the plan of all checks in one takes the driver program much memory.
    gate = at_once(spark, gate_result, wh.checks().items())
    passed = all(status == "pass" for _, _, status in gate)
    if passed:
        progress.commit(spark, f"{base}/{COMMITS}", run_dir.rsplit("/", 1)[1])
    return RefreshResult(run_dir, passed, gate, spark.read.parquet(f"{run_dir}/metric_values"))


def published_mart(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a published mart by its published name."""
    run = progress.committed(spark, f"{base}/{COMMITS}")
    if run is None:
        raise FileNotFoundError(f"no published warehouse under {base}")
    model = {v: k for k, v in PUBLISHED.items()}[name]
    return spark.read.parquet(f"{base}/runs/{run}/{model}")


# ---- dashboard ---------------------------------------------------------------------------

DASHBOARD_MARTS = (
    "funnel", "velocity", "cohorts", "attribution", "attribution_rollup", "metric_values", "reconciliation",
    "freshness", "catalog",
)


def _page(df: DataFrame, page: str, query: str) -> DataFrame:
    """Rows of one page query; a ``_params`` column, when present, holds the
    dropdown choice the row belongs to."""
    payload_cols = [c for c in df.columns if c != "_params"]
    params = F.col("_params").cast("string") if "_params" in df.columns else F.lit(None).cast("string")
    return df.select(
        F.lit(page).alias("page"),
        F.lit(query).alias("query"),
        params.alias("params"),
        F.to_json(F.struct(*payload_cols)).alias("payload"),
    )


def dashboard_refresh(wh: Warehouse, snapshot_dir: str) -> DataFrame:
    """Snapshot the dashboard's marts and the metric catalog (after the facts
    they share), then evaluate every page query for every dropdown choice at once.

    Each parameterised page query is computed for all its choices in one
    pass by keeping the choice as a column (segment, model, metric) instead
    of looping over choices.  Output: one row per result row, with the page,
    the query, its parameters and the row as JSON.
    """
    for model in ("opp_fact", "stage_fact", "lead_fact_wide", "mql_fact", *DASHBOARD_MARTS):
        materialize(wh, model, snapshot_dir)
    funnel, velocity, cohorts = wh.funnel, wh.velocity, wh.cohorts
    fact, rollup, values, recon, fresh = wh.attribution, wh.attribution_rollup, wh.metric_values, wh.reconciliation, wh.freshness

    pages = [
        _page(rp.report_headline_kpis(values), "index", "headline_kpis"),
        _page(rp.report_funnel(funnel), "index", "funnel"),
        _page(funnel.select("stage", "stage_order", "leads_reaching", "prior_stage_count", "conversion_rate", F.col("segment").alias("_params")),
              "conversion", "funnel"),
        _page(rp.report_velocity(velocity), "velocity", "velocity"),
        _page(rp.report_cohort_triangle(cohorts), "cohorts", "cohort_triangle"),
        _page(rp.report_cohort_sizes(cohorts), "cohorts", "cohort_sizes"),
    ]
    compare = rollup.groupBy("segment", "campaign").pivot("attribution_model", ["first_touch", "last_touch", "linear"]).agg(
        F.max("attributed_pipeline")
    )
    pages.append(_page(compare.withColumn("_params", F.col("segment")).drop("segment"), "attribution", "attribution_compare"))
    campaigns = rollup.select(
        "attribution_model", "segment", "campaign", F.lit(False).alias("is_total"), "attributed_pipeline", "opps"
    )
    by_segment = fact.groupBy("attribution_model", "segment").agg(
        F.sum("attributed_amount").cast("decimal(18,2)").alias("attributed_pipeline"), F.count_distinct("opp_id").alias("opps")
    )
    overall = fact.groupBy("attribution_model").agg(
        F.sum("attributed_amount").cast("decimal(18,2)").alias("attributed_pipeline"), F.count_distinct("opp_id").alias("opps")
    ).withColumn("segment", F.lit(ALL))
    totals = by_segment.unionByName(overall).select(
        "attribution_model", "segment", F.lit(None).cast("string").alias("campaign"), F.lit(True).alias("is_total"),
        "attributed_pipeline", F.col("opps").cast("long").alias("opps"),
    )
    ranking = campaigns.unionByName(totals)
    pages.append(
        _page(
            ranking.withColumn("_params", F.to_json(F.struct("attribution_model", "segment"))).drop("attribution_model", "segment"),
            "attribution", "campaign_ranking",
        )
    )
    variants = ("variant_label", "source_team", "variant_value", "canonical_value", "pct_delta", "divergence_reason", "fix_owner")
    for metric, query in (("pipeline_created", "pipeline_reconciliation"), ("mql_volume", "mql_reconciliation")):
        pages.append(_page(recon.filter(F.col("metric_name") == metric).select(*variants), "which-number-is-right", query))
    governed = recon.filter("metric_name = 'pipeline_created' and variant_key = 'canonical'")
    pages.append(_page(governed.select("canonical_value"), "which-number-is-right", "canonical_value"))
    pages.append(_page(rp.report_metric_catalog(wh.catalog), "metric-catalog", "metric_catalog"))
    pages.append(_page(rp.report_freshness(fresh), "data-quality", "freshness"))
    out = pages[0]
    for p in pages[1:]:
        out = out.unionByName(p)
    return out
