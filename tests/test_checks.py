"""Checks stay quiet on clean rows and report exactly the planted faults."""

import datetime as dt

from helpers import SEGMENT_MAP, d, money, opp, raw_tables, ts
from revflow.operators import checks as ck
from revflow.plans.warehouse import Warehouse

USERS = [{"user_id": "USR-1", "full_name": "Rep One", "email": "r@example.com", "role": "AE", "segment_raw": "SMB",
          "timezone": "America/Chicago", "is_active": True, "_synced_at": ts("2026-04-01 06:00:00")}]
ACCOUNTS = [{"account_id": "ACC-1", "account_name": "Acme", "segment_raw": "SMB", "employee_count": 50,
             "created_date": d("2025-01-01"), "is_test": False, "_synced_at": ts("2026-04-01 06:00:00")}]


def _contact(i, score, **kw):
    row = {"hs_contact_id": f"HS-{i}", "email": f"c{i}@example.com", "hs_lead_score": score,
           "lead_source_hs": "inbound", "segment_raw_hs": "SMB", "created_at": ts("2025-10-01 00:00:00"),
           "is_internal": False, "_synced_at": ts("2026-04-01 06:00:00")}
    row.update(kw)
    return row


def _warehouse(spark, contacts, lifecycle, scores):
    return Warehouse(raw_tables(
        spark, segment_map=SEGMENT_MAP, crm_users=USERS, crm_accounts=ACCOUNTS,
        crm_opportunities=[opp("OPP-1", source_hs_contact_id="HS-1", account_id="ACC-1")],
        mkt_contacts=contacts, lifecycle_history=lifecycle, lead_score_history=scores,
        id_crosswalk=[{"hs_contact_id": c["hs_contact_id"], "sf_lead_id": None, "match_confidence": "low"} for c in contacts],
    ))


def _life(i, stage, day):
    return {"hs_contact_id": f"HS-{i}", "lifecycle_stage": stage, "entered_at": dt.datetime(2025, 10, day)}


def _score(i, score, day):
    return {"score_event_id": f"S-{i}-{day}", "hs_contact_id": f"HS-{i}", "new_score": score,
            "changed_at": dt.datetime(2025, 10, day), "_synced_at": ts("2026-04-01 06:00:00")}


def test_clean_rows_pass(spark):
    wh = _warehouse(
        spark,
        [_contact(1, 70), _contact(2, 60)],
        [_life(1, "New", 1), _life(1, "SAL", 5), _life(2, "New", 1)],
        [_score(1, 70, 3), _score(2, 60, 3)],
    )
    assert ck.check_funnel_narrows(wh.funnel).count() == 0
    assert ck.check_mql_threshold(wh.mql_fact, wh.lead_fact).count() == 0
    lifecycle = wh.raw.lifecycle_history
    assert ck.check_unique_combination([("lifecycle_history", lifecycle, ("hs_contact_id", "lifecycle_stage"))]).count() == 0


def test_planted_faults_are_reported(spark):
    wh = _warehouse(
        spark,
        [_contact(1, 70), _contact(2, 45), _contact(3, 10), _contact(4, 20)],
        # Two MQLs, but three leads reach SAL (two skipped MQL): the funnel widens.
        [_life(1, "New", 1), _life(1, "SAL", 5), _life(3, "SAL", 6), _life(3, "SAL", 6), _life(4, "SAL", 7)],
        # Contact 2 crossed 50 and decayed to 45 since.
        [_score(1, 70, 3), _score(2, 55, 3)],
    )
    widen = [(r.segment, r.stage) for r in ck.check_funnel_narrows(wh.funnel).collect()]
    assert sorted(widen) == [("All", "SAL"), ("SMB", "SAL")]
    decayed = [r.lead_id for r in ck.check_mql_threshold(wh.mql_fact, wh.lead_fact).collect()]
    assert decayed == ["HS-2"]
    repeated = ck.check_unique_combination(
        [("lifecycle_history", wh.raw.lifecycle_history, ("hs_contact_id", "lifecycle_stage"))]
    ).collect()
    assert [(r.key_text, r.n_rows) for r in repeated] == [("HS-3|SAL", 2)]
    out_of_range = ck.check_accepted_range([("funnel_conversion", "conversion_rate", wh.funnel, 0, 1)]).collect()
    assert {r.value for r in out_of_range} == {1.5}


def test_gate_counts_each_check(spark):
    wh = _warehouse(spark, [_contact(1, 70)], [_life(1, "New", 1)], [_score(1, 70, 3)])
    gate = {r.check_name: (r.failures, r.status) for r in wh.quality_gate(pin_shared=False).collect()}
    assert set(gate) == {
        "check_unique", "check_not_null", "check_accepted_values", "check_relationships",
        "check_unique_combination", "check_accepted_range", "check_funnel_narrows", "check_credit_conserved",
        "check_net_new_exclusions", "check_cohort_monotonic", "check_mql_threshold", "check_no_test_records",
        "check_gaps_explained", "check_source_recency",
    }
    assert gate["check_funnel_narrows"] == (0, "pass")


def test_value_and_relationship_faults(spark):
    deals = spark.createDataFrame([("O1", "USD", "A1"), ("O2", "XXX", "A9"), ("O3", None, None)], "opp_id string, currency string, account_id string")
    accounts = spark.createDataFrame([("A1",), (None,)], "account_id string")
    odd = ck.check_accepted_values([("deals", "currency", deals, ("USD", "EUR"))]).collect()
    assert [(r.table_name, r.column_name, r.value, r.n_rows) for r in odd] == [("deals", "currency", "XXX", 1)]
    orphans = ck.check_relationships([("deals", "account_id", deals, accounts, "account_id")]).collect()
    assert [(r.child_table, r.value, r.n_rows) for r in orphans] == [("deals", "A9", 1)]


def test_credit_fault(spark):
    credit = spark.createDataFrame(
        [("O1", "linear", money(60)), ("O1", "linear", money(40)), ("O2", "linear", money(90)), ("O2", "first_touch", money(100))],
        "opp_id string, attribution_model string, attributed_amount decimal(18,2)",
    )
    deals = spark.createDataFrame([("O1", money(100)), ("O2", money(100))], "opp_id string, opp_amount decimal(18,2)")
    found = ck.check_credit_conserved(credit, deals).collect()
    assert [(r.opp_id, r.attribution_model, r.credited) for r in found] == [("O2", "linear", money(90))]


def test_net_new_exclusion_faults(spark):
    schema = ("opp_id string, opp_type string, is_net_new_pipeline boolean, is_renewal_or_expansion boolean, "
              "is_partner_sourced boolean, opp_amount decimal(18,2), currency string, opp_stage_num int")
    good = ("O0", "New Business", True, False, False, money(10), "USD", 2)
    changes = {"renewal": (3, True), "partner": (4, True), "free": (5, money(0)), "currency": (6, "EUR"), "unstaged": (7, 0)}
    rows = [good] + [(name, *[value if i == at else v for i, v in enumerate(good)][1:]) for name, (at, value) in changes.items()]
    rows.append(("not-net-new", "Renewal", False, True, False, money(10), "USD", 2))
    found = ck.check_net_new_exclusions(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.opp_id for r in found) == sorted(changes)


def test_cohort_fault(spark):
    cells = [("SMB", 0, 1), ("SMB", 1, 3), ("SMB", 2, 2), ("All", 0, 5), ("All", 1, 5)]
    cohorts = spark.createDataFrame(
        [(d("2025-10-01"), *c) for c in cells], "cohort_month date, segment string, months_since int, reached_opportunity long"
    )
    found = ck.check_cohort_monotonic(cohorts).collect()
    assert [(r.segment, r.months_since, r.prev_reached_opportunity) for r in found] == [("SMB", 2, 3)]


def test_test_record_faults(spark):
    deals = spark.createDataFrame([("O1", False), ("O2", True), ("O3", True)], "opp_id string, is_test boolean")
    contacts = spark.createDataFrame([("H1", False), ("H2", True)], "hs_contact_id string, is_internal boolean")
    leads = contacts.selectExpr("hs_contact_id as lead_id")
    found = ck.check_no_test_records(deals.filter("opp_id != 'O3'").select("opp_id"), deals, leads, contacts).collect()
    assert sorted(tuple(r) for r in found) == [("lead_fact", "H2"), ("opportunity_fact", "O2")]


def test_unexplained_gap_faults(spark):
    rows = [("m", "canonical", None, None, None, None), ("m", "explained", 1.0, 2.0, "why", "who"),
            ("m", "no_owner", 1.0, 2.0, "why", None), ("m", "no_reason", 1.0, 2.0, None, "who"), ("m", "no_base", None, None, "why", "who")]
    recon = spark.createDataFrame(
        rows, "metric_name string, variant_key string, abs_delta double, canonical_value double, divergence_reason string, fix_owner string"
    )
    assert sorted(r.variant_key for r in ck.check_gaps_explained(recon).collect()) == ["no_base", "no_owner", "no_reason"]
