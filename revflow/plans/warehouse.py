"""The revenue-funnel warehouse as one lazily built graph of DataFrames.

Each property is one model; Spark's lazy plan is the dependency graph.  A
model used by several marts (the deal and lead facts) is built once per
``Warehouse`` and, in a full refresh, written out and read back so later
marts start from a short lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.config import (
    CANONICAL_LEAD_SOURCES, CURRENCIES, DEFAULT, LEAD_STAGES, OPP_TYPES, SEGMENTS, FunnelConfig,
)
from revflow.functions.lookup import bounded_broadcast
from revflow.operators import attribution as attr
from revflow.operators import checks as ck
from revflow.operators import cleaning as cl
from revflow.operators import funnel as fn
from revflow.operators import leads as ld
from revflow.operators import metrics as mt
from revflow.operators import opportunities as op
from revflow.operators import reconcile as rc
from revflow.sources.raw import RawTables


def _is_materialized(df: DataFrame | None) -> bool:
    """Whether a model was replaced by a written or checkpointed table."""
    if df is None:
        return False
    plan = df._jdf.queryExecution().analyzed().toString()
    return plan.lstrip().startswith(("Relation", "LogicalRDD"))


class Warehouse:
    def __init__(self, raw: RawTables, cfg: FunnelConfig = DEFAULT):
        self.raw = raw
        self.cfg = cfg
        self.spark: SparkSession = raw.spark

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> "Warehouse":
        return cls(RawTables.from_path(spark, root), cfg)

    # ---- lookups (size-checked before broadcast) -------------------------
    @cached_property
    def segment_map(self) -> DataFrame:
        return bounded_broadcast(self.raw.segment_map)

    @cached_property
    def users(self) -> DataFrame:
        """Cleaned rep roster, broadcast when its size allows."""
        return bounded_broadcast(cl.clean_users(self.raw.crm_users, self.segment_map, self.cfg))

    # ---- staging ----------------------------------------------------------
    @cached_property
    def accounts(self) -> DataFrame:
        return cl.clean_accounts(self.raw.crm_accounts, self.segment_map, self.cfg)

    @cached_property
    def deduped_opps(self) -> DataFrame:
        return cl.dedupe_opportunities(self.raw.crm_opportunities)

    @cached_property
    def staged_opps(self) -> DataFrame:
        return cl.flag_opportunities(self.deduped_opps)

    @cached_property
    def deduped_contacts(self) -> DataFrame:
        return cl.dedupe_contacts(self.raw.mkt_contacts)

    @cached_property
    def contacts(self) -> DataFrame:
        """Deduplicated contacts with resolved segment and lead source."""
        seg = cl.contact_segments(self.deduped_contacts, self.segment_map, self.cfg)
        return cl.normalize_lead_source(seg)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return cl.clean_crosswalk(self.raw.id_crosswalk)

    @cached_property
    def history(self) -> DataFrame:
        return cl.flag_late_arriving(self.raw.opp_stage_history)

    @cached_property
    def activities(self) -> DataFrame:
        return cl.staged_activities(self.raw.crm_activities)

    @cached_property
    def touch_events(self) -> DataFrame:
        return cl.staged_marketing_events(self.raw.marketing_events)

    @cached_property
    def score_changes(self) -> DataFrame:
        return cl.staged_score_history(self.raw.lead_score_history)

    @cached_property
    def lifecycle_entries(self) -> DataFrame:
        return cl.staged_lifecycle_history(self.raw.lifecycle_history)

    # ---- deals --------------------------------------------------------------
    @cached_property
    def enriched_opps(self) -> DataFrame:
        return op.enrich_opportunities(self.staged_opps, self.accounts, self.users)

    @cached_property
    def opp_fact(self) -> DataFrame:
        return op.opportunity_fact(self.enriched_opps)

    @cached_property
    def spells(self) -> DataFrame:
        return op.stage_spells(self.raw.opp_stage_history, self.staged_opps, self.cfg)

    @cached_property
    def stage_fact(self) -> DataFrame:
        return op.opportunity_stage_fact(self.spells, self.opp_fact)

    # ---- leads --------------------------------------------------------------
    @cached_property
    def leads(self) -> DataFrame:
        return ld.unify_leads(self.contacts, self.crosswalk)

    @cached_property
    def crossings(self) -> DataFrame:
        return ld.first_threshold_crossing(self.raw.lead_score_history, self.cfg.mql_threshold)

    @cached_property
    def lifecycle(self) -> DataFrame:
        return ld.lifecycle_events(self.raw.lifecycle_history, self.crossings)

    @cached_property
    def milestones(self) -> DataFrame:
        return ld.lead_milestones(self.lifecycle)

    @cached_property
    def activity_utc(self) -> DataFrame:
        return ld.activity_times_utc(self.raw.crm_activities, self.users)

    @cached_property
    def first_touches(self) -> DataFrame:
        return ld.first_touch(self.activity_utc)

    @cached_property
    def lead_fact_wide(self) -> DataFrame:
        """The lead fact plus stage times and deal close date for cohorts."""
        return ld.lead_fact(
            self.leads, self.milestones, self.first_touches, self.opp_fact, self.cfg,
            extra=("hs_contact_id", "sal_at", "sql_at", "opp_at", "close_date", "first_activity_owner_id"),
        )

    @property
    def lead_fact(self) -> DataFrame:
        return self.lead_fact_wide.select(*ld.LEAD_FACT_COLUMNS)

    @cached_property
    def mql_fact(self) -> DataFrame:
        return ld.mql_fact(self.lead_fact_wide)

    # ---- funnel -------------------------------------------------------------
    @cached_property
    def funnel(self) -> DataFrame:
        return fn.funnel_conversion(self.lead_fact_wide)

    @cached_property
    def velocity(self) -> DataFrame:
        return fn.stage_velocity(self.stage_fact)

    @cached_property
    def cohorts(self) -> DataFrame:
        return fn.cohort_progression(self.lead_fact_wide, self.cfg)

    # ---- attribution --------------------------------------------------------
    @cached_property
    def touches_before_deals(self) -> DataFrame:
        return attr.touches_before_deals(self.opp_fact, self.raw.marketing_events)

    @cached_property
    def touches(self) -> DataFrame:
        return attr.attribution_touches(self.opp_fact, self.touches_before_deals)

    @cached_property
    def attribution(self) -> DataFrame:
        return attr.attribution_fact(self.touches)

    @cached_property
    def attribution_rollup(self) -> DataFrame:
        return attr.attribution_by_campaign(self.attribution)

    # ---- metrics ------------------------------------------------------------
    @cached_property
    def metric_values(self) -> DataFrame:
        return mt.metric_values(self.mql_fact, self.opp_fact, self.lead_fact_wide, self.funnel, self.cfg)

    def window_value(self, metric: str) -> DataFrame:
        """One-row frame with the window-level overall value of ``metric``."""
        return self.metric_values.filter(
            (F.col("metric_name") == metric) & (F.col("grain") == "window") & (F.col("segment") == "All")
        ).select(F.col("value"))

    # ---- reconciliation and monitoring --------------------------------------
    @cached_property
    def pipeline_variants(self) -> DataFrame:
        return (
            rc.amount_variant_sales(self.raw.crm_opportunities, self.cfg)
            .unionByName(rc.amount_variant_marketing(self.staged_opps, self.raw.mkt_contacts, self.cfg))
            .unionByName(rc.amount_variant_finance(self.staged_opps, self.cfg))
            .unionByName(rc.amount_variant_data_team(self.enriched_opps, self.crosswalk, self.cfg))
        )

    @cached_property
    def mql_variant(self) -> DataFrame:
        return rc.mql_variant_threshold(self.deduped_contacts, self.cfg)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return rc.metric_reconciliation(
            self.pipeline_variants, self.mql_variant,
            self.window_value("pipeline_created"), self.window_value("mql_volume"),
        )

    @cached_property
    def freshness(self) -> DataFrame:
        tables = {name: self.raw.table(name).select("_synced_at") for name in rc.FRESHNESS_SOURCES}
        return rc.source_freshness(tables, self.cfg)

    @cached_property
    def catalog(self) -> DataFrame:
        return mt.metric_catalog(self.metric_values)

    # ---- data-quality checks --------------------------------------------------
    def check_builders(self) -> dict[str, Callable[[], DataFrame]]:
        """Every data check by name, as a builder of its violating rows."""
        raw = self.raw
        return {
            "check_unique": lambda: ck.check_unique([
                ("clean_accounts", "account_id", self.accounts),
                ("clean_users", "user_id", self.users),
                ("flag_opportunities", "opp_id", self.staged_opps),
                ("dedupe_contacts", "hs_contact_id", self.deduped_contacts),
                ("clean_crosswalk", "hs_contact_id", self.crosswalk),
                ("flag_late_arriving_history", "history_id", self.history),
                ("crm_activities", "activity_id", raw.crm_activities),
                ("marketing_events", "event_id", raw.marketing_events),
                ("lead_score_history", "score_event_id", raw.lead_score_history),
                ("segment_map", "segment_raw", raw.segment_map),
                ("lead_fact", "lead_id", self.lead_fact),
                ("opportunity_fact", "opp_id", self.opp_fact),
            ]),
            "check_not_null": lambda: ck.check_not_null([
                ("lead_fact", self.lead_fact_wide,
                 ("lead_id", "hs_contact_id", "segment", "lead_source", "lifecycle_stage", "is_mql")),
                ("mql_fact", self.mql_fact, ("mql_at", "cohort_month")),
                ("opportunity_fact", self.opp_fact,
                 ("opp_id", "account_id", "segment", "owner_id", "opp_amount", "created_date")),
                ("opportunity_stage_fact", self.stage_fact,
                 ("opp_id", "stage_num", "stage_entered_at", "stage_exited_at")),
            ]),
            "check_accepted_values": lambda: ck.check_accepted_values([
                ("lead_fact", "lifecycle_stage", self.lead_fact, LEAD_STAGES),
                ("lead_fact", "segment", self.lead_fact, SEGMENTS),
                ("lead_fact", "lead_source", self.lead_fact, CANONICAL_LEAD_SOURCES),
                ("opportunity_fact", "segment", self.opp_fact, SEGMENTS),
                ("opportunity_fact", "currency", self.opp_fact, CURRENCIES),
                ("opportunity_fact", "opp_type", self.opp_fact, OPP_TYPES),
                ("opportunity_fact", "opp_stage_num", self.opp_fact, tuple(range(7))),
            ]),
            "check_relationships": lambda: ck.check_relationships([
                ("opportunity_fact", "account_id", self.opp_fact, self.accounts, "account_id"),
                ("opportunity_fact", "owner_id", self.opp_fact, self.users, "user_id"),
                ("opportunity_stage_fact", "opp_id", self.stage_fact, self.opp_fact, "opp_id"),
                ("clean_crosswalk", "hs_contact_id", self.crosswalk, raw.mkt_contacts, "hs_contact_id"),
            ]),
            "check_unique_combination": lambda: ck.check_unique_combination([
                ("lifecycle_history", raw.lifecycle_history, ("hs_contact_id", "lifecycle_stage")),
                ("opportunity_stage_fact", self.stage_fact, ("opp_id", "stage_num")),
                ("attribution_fact", self.attribution, ("opp_id", "attribution_model", "campaign")),
                ("funnel_conversion", self.funnel, ("segment", "stage")),
                ("cohort_progression", self.cohorts, ("cohort_month", "segment", "months_since")),
                ("metric_values", self.metric_values, ("metric_name", "grain", "period_start", "segment")),
            ]),
            "check_accepted_range": lambda: ck.check_accepted_range([
                ("funnel_conversion", "conversion_rate", self.funnel, 0, 1),
                ("cohort_progression", "pct_reached_opportunity", self.cohorts, 0, 1),
                ("cohort_progression", "pct_reached_won", self.cohorts, 0, 1),
                ("opportunity_stage_fact", "days_in_stage", self.stage_fact, 0, None),
                ("lead_fact", "hs_lead_score", self.lead_fact, 0, 100),
            ]),
            "check_funnel_narrows": lambda: ck.check_funnel_narrows(self.funnel),
            "check_credit_conserved": lambda: ck.check_credit_conserved(self.attribution, self.opp_fact, self.cfg),
            "check_net_new_exclusions": lambda: ck.check_net_new_exclusions(self.opp_fact),
            "check_cohort_monotonic": lambda: ck.check_cohort_monotonic(self.cohorts),
            "check_mql_threshold": lambda: ck.check_mql_threshold(self.mql_fact, self.lead_fact, self.cfg),
            "check_no_test_records": lambda: ck.check_no_test_records(
                self.opp_fact, self.staged_opps, self.lead_fact, self.deduped_contacts
            ),
            "check_gaps_explained": lambda: ck.check_gaps_explained(self.reconciliation),
            "check_source_recency": lambda: ck.check_source_recency(self.freshness),
        }

    def check(self, name: str) -> DataFrame:
        return self.check_builders()[name]()

    def checks(self) -> dict[str, DataFrame]:
        return {name: build() for name, build in self.check_builders().items()}

    def pin(self, models: tuple[str, ...]) -> None:
        """Compute the given models once, written to the shared folder, and
        build later models from the written tables (cuts lineage too)."""
        from revflow.session import written_copy

        for model in models:
            self.__dict__[model] = written_copy(getattr(self, model), model)

    def quality_gate(self, pin_shared: bool = True) -> DataFrame:
        """All checks summarised in one frame.  The facts and marts several
        checks read are computed once first (``pin``) unless already written."""
        if pin_shared:
            shared = ("staged_opps", "deduped_contacts", "opp_fact", "stage_fact", "lead_fact_wide",
                      "funnel", "cohorts", "attribution", "metric_values")
            self.pin(tuple(m for m in shared if not _is_materialized(self.__dict__.get(m))))
        return ck.quality_gate(self.checks())
