"""One job per published output.

Each job takes a Spark session and the folder holding the raw extracts
(``<root>/<table>.parquet``) and returns the output DataFrame, lazily, with
the governed column names and types.  Jobs with fixed report parameters use
their defaults; the operators in ``revflow.operators`` take any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.config import DEFAULT
from revflow.operators import attribution as attr
from revflow.operators import cleaning as cl
from revflow.operators import funnel as fn
from revflow.operators import identity as idn
from revflow.operators import insights as ins
from revflow.operators import journeys as jn
from revflow.operators import leads as ld
from revflow.operators import matching as mc
from revflow.operators import metrics as mt
from revflow.operators import opportunities as op
from revflow.operators import outlook as ol
from revflow.operators import reconcile as rc
from revflow.operators import reports as rp
from revflow.operators import scoring as sc
from revflow.operators import volumes as vl
from revflow.operators import workload as wl
from revflow.plans.warehouse import Warehouse
from revflow.sources.raw import read_raw


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_path(spark, root, DEFAULT)


# Facts read by several branches of the KPI table; computed once per job.
KPI_FACTS = ("opp_fact", "lead_fact_wide")
# Where the approved values of the KPIs are published, below the shared work folder.
APPROVED_KPIS = "revflow/approved_kpis"


def _wh_kpis(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse whose deal and lead facts are computed once (written to the
    shared folder), for jobs whose plans read them through many branches."""
    wh = _wh(spark, root)
    wh.pin(KPI_FACTS)
    return wh


# ---- staging -------------------------------------------------------------------

def dedupe_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).deduped_opps.select(
        "opp_id", "account_id", "owner_id", "opp_name", "opp_stage_num", "opp_amount", "currency",
        "opp_type", "created_date", "close_date", "is_won", "is_closed", "is_test",
    )


def dedupe_contacts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).deduped_contacts.select(
        "hs_contact_id", "email", "account_name_freetext", "lifecycle_stage_hs", "hs_lead_score",
        "created_at", "is_internal",
    )


def resolve_contact_segment(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return cl.contact_segments(wh.raw.mkt_contacts, wh.segment_map).select("hs_contact_id", "segment_raw_hs", "segment")


def clean_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).accounts.drop("_synced_at")


def normalize_lead_source(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root, "mkt_contacts")
    return cl.normalize_lead_source(raw).select("hs_contact_id", "lead_source_hs", "lead_source")


def flag_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).staged_opps.select(
        "opp_id", "owner_id", "lead_source", "source_hs_contact_id", "source_sf_lead_id",
        "is_partner_sourced", "is_won", "is_closed", "is_test", "is_renewal_or_expansion",
        "is_orphaned", "has_null_amount", "has_zero_or_null_amount", "is_non_usd", "synced_at",
    )


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).users.drop("_synced_at")


def clean_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).crosswalk


def flag_late_arriving_history(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).history


def conform_event_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = _wh(spark, root).raw
    return cl.conform_event_tables(raw.crm_activities, raw.marketing_events, raw.lead_score_history, raw.lifecycle_history)


def conformed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return cl.conformed_dimensions(wh.accounts, wh.users)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Day dimension spanning the deals' created and close dates, whole years."""
    opps = read_raw(spark, root, "crm_opportunities")
    bounds = opps.agg(
        F.trunc(F.least(F.min("created_date"), F.min("close_date")), "year").alias("first_day"),
        F.add_months(F.trunc(F.greatest(F.max("created_date"), F.max("close_date")), "year"), 12).alias("end_day"),
    )
    return cl.date_spine(F.col("first_day"), F.col("end_day"), bounds)


# ---- deals ---------------------------------------------------------------------

def enrich_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).enriched_opps.select(
        "opp_id", "account_id", "segment", "owner_id", "owner_role", "owner_is_active",
        "created_month", "close_month", "is_net_new_pipeline",
    )


def net_new_deal_flag(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).staged_opps.select("opp_id", op.net_new_pipeline_flag().alias("is_net_new_pipeline"))


def opportunity_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).opp_fact


def stage_spells(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).spells


def opportunity_stage_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stage_fact


# ---- leads -----------------------------------------------------------------------

def unify_leads(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).leads


def first_threshold_crossing(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).crossings


def lifecycle_events(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).lifecycle


def activity_times_utc(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).activity_utc.select(
        "activity_id", "lead_id", "owner_id", "timezone", "activity_at", "activity_at_utc"
    )


def first_touch(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).first_touches


def lead_milestones(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).milestones


def speed_to_lead(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ld.speed_to_lead(wh.leads, wh.milestones, wh.first_touches, wh.cfg)


def lead_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).lead_fact


def mql_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).mql_fact


# ---- funnel ------------------------------------------------------------------------

def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).funnel


def funnel_by_lead_source(spark: SparkSession, root: str) -> DataFrame:
    return fn.funnel_conversion(_wh(spark, root).lead_fact_wide, by="lead_source")


def stage_velocity(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).velocity


def cohort_progression(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).cohorts


# ---- attribution -----------------------------------------------------------------------

def attribution_touches(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).touches


def attribution_first_touch(spark: SparkSession, root: str) -> DataFrame:
    return attr.first_touch_credit(_wh(spark, root).touches)


def attribution_last_touch(spark: SparkSession, root: str) -> DataFrame:
    return attr.last_touch_credit(_wh(spark, root).touches)


def attribution_linear(spark: SparkSession, root: str) -> DataFrame:
    return attr.linear_credit(_wh(spark, root).touches)


def attribution_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).attribution


def attribution_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).attribution_rollup


# ---- metrics -----------------------------------------------------------------------------

def mql_volume(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return mt.mql_volume(wh.mql_fact, wh.cfg)


def net_new_amount_created(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return mt.pipeline_created(wh.opp_fact, wh.cfg)


def win_rate(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return mt.win_rate(wh.opp_fact, wh.cfg)


def avg_sales_cycle_days(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return mt.avg_sales_cycle_days(wh.opp_fact, wh.cfg)


def sla_compliance(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return mt.sla_compliance(wh.lead_fact_wide, wh.cfg)


def speed_to_lead_median_min(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return mt.speed_to_lead_median_min(wh.lead_fact_wide, wh.cfg)


def step_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return mt.step_conversion_rates(wh.funnel, wh.cfg)


def metric_values(spark: SparkSession, root: str) -> DataFrame:
    return _wh_kpis(spark, root).metric_values


def _approved_specs(spark: SparkSession):
    """The KPIs with the values of the run approved last in the shared folder, if any."""
    from revflow.plans.approval import approved_specs
    from revflow.session import work_root

    return approved_specs(spark, f"{work_root(spark)}/{APPROVED_KPIS}")


def metric_catalog(spark: SparkSession, root: str) -> DataFrame:
    return mt.metric_catalog(_wh_kpis(spark, root).metric_values, _approved_specs(spark))


def kpi_month_trend(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    values = mt.mql_volume(wh.mql_fact, wh.cfg).unionByName(mt.pipeline_created(wh.opp_fact, wh.cfg))
    return mt.kpi_month_trend(values, wh.cfg)


# ---- reconciliation and monitoring -------------------------------------------------------------

def amount_variant_sales(spark: SparkSession, root: str) -> DataFrame:
    return rc.amount_variant_sales(read_raw(spark, root, "crm_opportunities"), DEFAULT)


def amount_variant_marketing(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return rc.amount_variant_marketing(wh.staged_opps, wh.raw.mkt_contacts, wh.cfg)


def amount_variant_finance(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return rc.amount_variant_finance(wh.staged_opps, wh.cfg)


def amount_variant_data_team(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return rc.amount_variant_data_team(wh.enriched_opps, wh.crosswalk, wh.cfg)


def mql_variant_threshold(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).mql_variant


def metric_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return _wh_kpis(spark, root).reconciliation


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).freshness


def raw_funnel_profile(spark: SparkSession, root: str) -> DataFrame:
    return rc.raw_funnel_profile(read_raw(spark, root, "mkt_contacts"), read_raw(spark, root, "crm_opportunities"), DEFAULT)


def defect_ledger(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    raw = wh.raw
    return rc.defect_ledger(
        raw.crm_opportunities, wh.deduped_opps, wh.staged_opps, raw.mkt_contacts, wh.deduped_contacts,
        raw.crm_accounts, wh.crosswalk, wh.history, wh.users,
    )


# ---- data-quality checks ---------------------------------------------------------------------------

def _check(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _wh(spark, root).check(name)

    job.__name__ = name
    job.__doc__ = f"Violating rows of {name.replace('_', ' ')}."
    return job


check_unique = _check("check_unique")
check_not_null = _check("check_not_null")
check_accepted_values = _check("check_accepted_values")
check_relationships = _check("check_relationships")
check_unique_combination = _check("check_unique_combination")
check_accepted_range = _check("check_accepted_range")
check_funnel_narrows = _check("check_funnel_narrows")
check_credit_conserved = _check("check_credit_conserved")
check_net_new_exclusions = _check("check_net_new_exclusions")
check_cohort_monotonic = _check("check_cohort_monotonic")
check_mql_threshold = _check("check_mql_threshold")
check_no_test_records = _check("check_no_test_records")
check_gaps_explained = _check("check_gaps_explained")
check_source_recency = _check("check_source_recency")


def check_golden_values(spark: SparkSession, root: str) -> DataFrame:
    from revflow.operators import checks as ck

    return ck.check_golden_values(_wh_kpis(spark, root).metric_values, _approved_specs(spark))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).quality_gate()


# ---- dashboard page queries --------------------------------------------------------------------------

def report_headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_headline_kpis(_wh_kpis(spark, root).metric_values)


def report_funnel(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_funnel(_wh(spark, root).funnel)


def report_velocity(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_velocity(_wh(spark, root).velocity)


def report_cohort_triangle(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_cohort_triangle(_wh(spark, root).cohorts)


def report_cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_cohort_sizes(_wh(spark, root).cohorts)


def report_attribution_compare(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_attribution_compare(_wh(spark, root).attribution_rollup)


def report_campaign_ranking(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return rp.report_campaign_ranking(wh.attribution_rollup, wh.attribution)


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_reconciliation(_wh_kpis(spark, root).reconciliation)


def report_metric_catalog(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_metric_catalog(_wh_kpis(spark, root).catalog)


def report_freshness(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_freshness(_wh(spark, root).freshness)


# ---- operational views ----------------------------------------------------------------------------------

def sla_breach_alerts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ins.sla_breach_alerts(wh.lead_fact_wide, wh.cfg)


def rep_response_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ins.rep_response_leaderboard(wh.lead_fact_wide, wh.users)


def contact_touch_timeline(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    raw = wh.raw
    return ins.contact_touch_timeline(
        raw.marketing_events, raw.lead_score_history, raw.lifecycle_history, wh.activity_utc, wh.crosswalk
    )


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return idn.identity_clusters(wh.raw.mkt_contacts, wh.crosswalk)


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    return ins.approx_campaign_reach(read_raw(spark, root, "marketing_events"))


def approx_stage_velocity(spark: SparkSession, root: str) -> DataFrame:
    return ins.approx_stage_velocity(_wh(spark, root).stage_fact)


def win_probability_model(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return sc.win_probability_model(wh.opp_fact, wh.raw.lead_score_history, wh.raw.marketing_events)


# ---- streams and incremental loads -----------------------------------------------------------------------

def _run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    import uuid

    from revflow.session import work_root

    return f"{work_root(spark)}/revflow/{job}/{uuid.uuid4().hex}"


def campaign_touch_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    from revflow.sources.raw import table_path
    from revflow.streaming.touch_counts import run_touch_counts, touch_counts_result

    out = _run_dir(spark, "campaign_touch_stream_counts")
    run_touch_counts(spark, table_path(root, "marketing_events"), out)
    return touch_counts_result(spark, out)


def mql_crossing_stream(spark: SparkSession, root: str) -> DataFrame:
    from revflow.sources.raw import table_path
    from revflow.streaming.mql_crossing import mql_crossing_result, run_mql_crossing

    out = _run_dir(spark, "mql_crossing_stream")
    run_mql_crossing(spark, table_path(root, "lead_score_history"), out, DEFAULT.mql_threshold)
    return mql_crossing_result(spark, out)


def rolling_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    from revflow.operators import reach

    daily = f"{_run_dir(spark, 'campaign_reach')}/daily"
    reach.daily_reach(read_raw(spark, root, "marketing_events")).write.parquet(daily)
    return reach.rolling_reach(spark.read.parquet(daily), DEFAULT)


def touch_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    from revflow.sources.raw import table_path
    from revflow.streaming.touch_sessions import run_touch_sessions, touch_sessions_result

    out = _run_dir(spark, "touch_sessions_stream")
    run_touch_sessions(spark, table_path(root, "marketing_events"), out)
    return touch_sessions_result(spark, out)


def response_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    from revflow.session import written_copy
    from revflow.sources.raw import table_path
    from revflow.streaming.response_alerts import response_alerts, run_response_alerts

    out, wh = _run_dir(spark, "response_alert_stream"), _wh(spark, root)
    leads = wh.leads.filter(~F.col("is_internal")).select("lead_id", "segment", "hs_contact_id", "sf_lead_id")
    run_response_alerts(
        spark, table_path(root, "lead_score_history"), table_path(root, "crm_activities"), written_copy(leads, "alert-leads"),
        wh.users, out, DEFAULT.anchor_ts,
    )
    return response_alerts(spark, out)


def marketing_event_merge(spark: SparkSession, root: str) -> DataFrame:
    from revflow.plans.incremental import merge_touch_batches, merged_touches

    out = _run_dir(spark, "marketing_event_merge")
    merge_touch_batches(spark, read_raw(spark, root, "marketing_events"), out)
    return merged_touches(spark, out)


def stage_spells_incremental(spark: SparkSession, root: str) -> DataFrame:
    from revflow.plans.incremental import current_spells, update_spell_batches

    out = _run_dir(spark, "stage_spells_incremental")
    update_spell_batches(
        spark, read_raw(spark, root, "opp_stage_history"), read_raw(spark, root, "crm_opportunities"), out
    )
    return current_spells(spark, out)


# ---- owners, cohorts' revenue, outlook and monitoring ------------------------------------------------------

def stage_velocity_by_owner(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return fn.stage_velocity_by_owner(wh.spells, wh.opp_fact, wh.users)


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return fn.cohort_revenue(wh.lead_fact_wide, wh.opp_fact, wh.cfg)


def attribution_position_based(spark: SparkSession, root: str) -> DataFrame:
    return attr.position_based_credit(_wh(spark, root).touches)


def open_deals_by_month_end(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ol.open_deals_by_month_end(wh.enriched_opps, wh.spells, wh.cfg)


def open_deal_forecast(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ol.open_deal_forecast(wh.enriched_opps, wh.spells)


def mql_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ins.mql_threshold_curve(wh.lead_fact_wide, wh.raw.lead_score_history)


def source_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return vl.source_volume_anomalies({name: wh.raw.table(name) for name in vl.DATED_BY}, wh.cfg)


def contact_account_match(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return mc.contact_account_match(wh.raw.mkt_contacts, wh.raw.crm_accounts)


def time_to_win_curve(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ol.time_to_win_curve(wh.opp_fact, wh.cfg)


def open_amount_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ol.open_amount_changes(wh.enriched_opps, wh.cfg)


def rep_peak_open_deals(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return wl.rep_peak_open_deals(wh.staged_opps, wh.users, wh.cfg)


def state_at_touch(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return ins.state_at_touch(wh.raw.marketing_events, wh.raw.lead_score_history, wh.lifecycle)


def removal_effect_attribution(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return jn.removal_effect_attribution(jn.closed_journeys(wh.touches, wh.opp_fact))


def winning_journeys(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return jn.winning_journeys(jn.closed_journeys(wh.touches, wh.opp_fact), wh.raw.marketing_events)


def company_name_near_match(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return mc.company_name_near_match(wh.raw.mkt_contacts, wh.raw.crm_accounts)


def contact_merge(spark: SparkSession, root: str) -> DataFrame:
    from revflow.plans.contact_merge import merge_contacts

    wh = _wh(spark, root)
    return merge_contacts(
        wh.raw.mkt_contacts, wh.crosswalk, wh.raw.marketing_events, wh.raw.lead_score_history, wh.opp_fact,
        _run_dir(spark, "contact_merge"), wh.cfg,
    )


# ---- landing, publishing and exports --------------------------------------------------------------------

def raw_extract_ingest(spark: SparkSession, root: str) -> DataFrame:
    from revflow.session import work_root
    from revflow.sources.ingest import ingest_extracts

    return ingest_extracts(spark, root, f"{work_root(spark)}/revflow/staging")


def warehouse_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    from revflow.plans.refresh import full_refresh
    from revflow.session import work_root
    from revflow.sources.raw import RawTables

    result = full_refresh(RawTables.from_path(spark, root), f"{work_root(spark)}/revflow/warehouse", DEFAULT)
    return result.metric_values


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    from revflow.plans.refresh import dashboard_refresh as refresh

    return refresh(_wh(spark, root), _run_dir(spark, "dashboard_snapshot"))


def mart_publish(spark: SparkSession, root: str) -> DataFrame:
    from revflow.session import work_root
    from revflow.sources.sinks import publish_table

    base = f"{work_root(spark)}/revflow/published/opportunity_fact"
    publish_table(_wh(spark, root).opp_fact, base, "opportunity_fact")
    return spark.table("opportunity_fact").select(
        "opp_id", "account_id", "segment", "opp_amount", "currency", "opp_type", "is_net_new_pipeline",
        "created_date", "close_date", "is_won", "is_closed",
    )


def publish_named_models(spark: SparkSession, root: str) -> DataFrame:
    """Staging models as views, facts and marts as tables, each named after its job."""
    from revflow.session import work_root
    from revflow.sources.sinks import publish_models

    wh, dimensions = _wh(spark, root), conformed_dimensions(spark, root)
    views = (
        clean_accounts, clean_users, clean_crosswalk, dedupe_contacts, flag_opportunities, flag_late_arriving_history,
        unify_leads, lifecycle_events, first_touch, enrich_opportunities, stage_spells,
    )
    # Later models start from the written ones instead of the raw tables.
    wh.pin(("opp_fact", "stage_fact", "lead_fact_wide", "funnel", "touches", "attribution", "metric_values"))
    tables = {
        "lead_fact": wh.lead_fact, "mql_fact": wh.mql_fact, "opportunity_fact": wh.opp_fact, "opportunity_stage_fact": wh.stage_fact,
        "funnel_conversion": wh.funnel, "stage_velocity": wh.velocity, "cohort_progression": wh.cohorts,
        "attribution_touches": wh.touches, "attribution_fact": wh.attribution, "attribution_by_campaign": wh.attribution_rollup,
        "metric_values": wh.metric_values, "metric_catalog": mt.metric_catalog(wh.metric_values, _approved_specs(spark)),
        "metric_reconciliation": wh.reconciliation, "source_freshness": wh.freshness,
    }
    events = {
        "staged_activities": wh.activities, "staged_marketing_events": wh.touch_events,
        "staged_score_history": wh.score_changes, "staged_lifecycle_history": wh.lifecycle_entries,
    }
    return publish_models(
        spark, f"{work_root(spark)}/revflow/models",
        {job.__name__: job(spark, root) for job in views} | events,
        tables | {"account_dimension": dimensions.filter("dim = 'account'"), "rep_dimension": dimensions.filter("dim = 'user'")},
    )


def csv_export_sorted(spark: SparkSession, root: str) -> DataFrame:
    from revflow.sources.raw import RAW_SCHEMAS
    from revflow.sources.sinks import csv_export_sorted as export
    from revflow.sources.sinks import read_csv_export

    path = export(read_raw(spark, root, "crm_opportunities"), ["opp_id"], f"{_run_dir(spark, 'csv_export')}/crm_opportunities.csv")
    back = read_csv_export(spark, path, RAW_SCHEMAS["crm_opportunities"])
    return back.select(
        "opp_id", "account_id", "owner_id", "opp_name", "opp_amount", "currency", "created_date", "close_date",
        "is_won", "_synced_at",
    )
