"""Plan shape: built-in expressions only, no cartesian products, pruned scans."""

import pytest

from helpers import frame
from revflow.operators.insights import approx_campaign_reach
from revflow.operators.opportunities import with_next_change
from revflow.plans import jobs
from revflow.sources.csv_extracts import profile_columns
from revflow.streaming.mql_crossing import crossing_updates
from revflow.streaming.sources import stream_table

MAIN = ["lead_fact", "opportunity_fact", "metric_values", "attribution_fact", "cohort_progression",
        "contact_touch_timeline", "stage_spells", "quality_gate", "defect_ledger", "metric_reconciliation"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAIN)
def test_no_python_udf_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.amount_variant_finance(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "marketing_events" not in plan
    assert "opp_name" in plan  # the dedupe key is read
    assert "source_sf_lead_id" not in plan.split("ReadSchema")[-1]


def test_reach_keeps_no_sketch_per_event(spark):
    plan = _plan(approx_campaign_reach(frame(spark, "marketing_events", [])))
    sketched = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketched and not any("event_id" in line for line in sketched)


def test_crossings_are_found_without_python(spark, scratch):
    frame(spark, "lead_score_history", []).write.parquet(f"{scratch}/scores")
    updates = crossing_updates(stream_table(spark, f"{scratch}/scores", "lead_score_history"), 50)
    assert "Pandas" not in updates._jdf.queryExecution().analyzed().toString()


def test_profile_does_not_multiply_rows_by_columns(spark):
    assert "Expand" not in _plan(profile_columns({"scores": frame(spark, "lead_score_history", [])}))


def test_next_rows_are_found_without_a_broadcast(spark):
    plan = _plan(with_next_change(frame(spark, "opp_stage_history", [])))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
