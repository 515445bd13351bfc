"""Single-operator cases on small made-up rows, with hand-worked expectations."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import SEGMENT_MAP, d, frame, money, opp, raw_tables, ts
from revflow.functions.dates import local_to_utc, minute_boundaries, month_boundaries
from revflow.functions.rounding import money_share, ratio_half_up, signed_ratio_half_up
from revflow.operators import attribution as attr
from revflow.operators import cleaning as cl
from revflow.operators import funnel as fn
from revflow.operators import leads as ld
from revflow.operators import opportunities as op
from revflow.plans.warehouse import Warehouse

USERS = [
    {"user_id": "USR-1", "full_name": "Ana Pérez", "email": "a@example.com", "role": "AE",
     "segment_raw": "SMB", "timezone": "America/New_York", "is_active": True, "_synced_at": ts("2026-04-01 06:00:00")},
]


def test_dedupe_keeps_lowest_id_per_business_key(spark):
    raw = frame(spark, "crm_opportunities", [
        opp("OPP-1"), opp("OPP-1D", opp_name="Deal OPP-1"), opp("OPP-2"),
    ])
    kept = sorted(r.opp_id for r in cl.dedupe_opportunities(raw).collect())
    assert kept == ["OPP-1", "OPP-2"]


def test_dedupe_survivor_keeps_its_null_amount(spark):
    raw = frame(spark, "crm_opportunities", [
        opp("OPP-1", opp_amount=None), opp("OPP-2", opp_name="Deal OPP-1", opp_amount=money(500)),
    ])
    rows = cl.dedupe_opportunities(raw).collect()
    assert [(r.opp_id, r.opp_amount) for r in rows] == [("OPP-1", None)]


def test_first_touch_converts_rep_local_time(spark):
    acts = frame(spark, "crm_activities", [
        {"activity_id": "A1", "lead_id": "L1", "owner_id": "USR-1", "activity_type": "Call",
         "activity_at": ts("2026-01-01 09:00:00"), "_synced_at": ts("2026-04-01 00:00:00")},
        {"activity_id": "A2", "lead_id": "L1", "owner_id": "USR-1", "activity_type": "Call",
         "activity_at": ts("2026-01-01 08:00:00"), "_synced_at": ts("2026-04-01 00:00:00")},
    ])
    users = frame(spark, "crm_users", USERS)
    rows = ld.first_touch(ld.activity_times_utc(acts, users)).collect()
    assert len(rows) == 1
    assert rows[0].first_activity_at_utc == ts("2026-01-01 13:00:00")
    assert rows[0].first_activity_id == "A2"


def test_first_touch_ranks_unknown_rep_last_and_breaks_ties_by_id(spark):
    acts = frame(spark, "crm_activities", [
        {"activity_id": "A0", "lead_id": "L1", "owner_id": "USR-0999", "activity_at": ts("2026-01-01 01:00:00"),
         "_synced_at": ts("2026-04-01 00:00:00")},
        {"activity_id": "A3", "lead_id": "L1", "owner_id": "USR-1", "activity_at": ts("2026-01-01 09:00:00"),
         "_synced_at": ts("2026-04-01 00:00:00")},
        {"activity_id": "A2", "lead_id": "L1", "owner_id": "USR-1", "activity_at": ts("2026-01-01 09:00:00"),
         "_synced_at": ts("2026-04-01 00:00:00")},
    ])
    rows = ld.first_touch(ld.activity_times_utc(acts, frame(spark, "crm_users", USERS))).collect()
    assert rows[0].first_activity_id == "A2"


def test_local_to_utc_repeated_and_skipped_hours(spark):
    df = spark.createDataFrame(
        [(ts("2025-11-02 01:30:00"),), (ts("2026-03-08 02:30:00"),), (ts("2026-01-15 12:00:00"),)],
        "t timestamp_ntz",
    )
    got = [r.u for r in df.select(local_to_utc(F.col("t"), F.lit("America/New_York")).alias("u")).collect()]
    assert got == [ts("2025-11-02 06:30:00"), ts("2026-03-08 07:30:00"), ts("2026-01-15 17:00:00")]


def test_net_new_flag_excludes_renewals(spark):
    raw = frame(spark, "crm_opportunities", [opp("OPP-1"), opp("OPP-2", opp_type="Renewal", opp_name="R")])
    wh = Warehouse(raw_tables(spark, crm_opportunities=[opp("OPP-1"), opp("OPP-2", opp_type="Renewal", opp_name="R")],
                              segment_map=SEGMENT_MAP, crm_users=USERS))
    flags = {r.opp_id: r.is_net_new_pipeline for r in wh.enriched_opps.collect()}
    assert flags == {"OPP-1": True, "OPP-2": False}
    del raw


def _touch(event_id, contact, at, campaign="C1"):
    return {"event_id": event_id, "hs_contact_id": contact, "event_type": "email_click",
            "event_at_utc": at, "campaign": campaign, "_synced_at": ts("2026-04-01 00:00:00")}


def test_attribution_touches_before_creation_only(spark):
    wh = Warehouse(raw_tables(
        spark,
        crm_opportunities=[opp("OPP-1", opp_amount=money(1000), created_date=d("2026-02-01"))],
        marketing_events=[
            _touch("E1", "HS-1", ts("2026-01-01 10:00:00")),
            _touch("E2", "HS-1", ts("2026-01-15 10:00:00")),
            _touch("E3", "HS-1", ts("2026-03-01 10:00:00")),
            _touch("E4", "HS-1", ts("2026-02-01 00:00:00")),  # at midnight of the created date: excluded
            _touch("E1", "HS-1", ts("2026-01-01 10:00:00")),  # re-delivered copy
        ],
        segment_map=SEGMENT_MAP, crm_users=USERS,
    ))
    rows = sorted((r.event_id, r.touch_rank, r.touch_count) for r in wh.touches.collect())
    assert rows == [("E1", 1, 2), ("E2", 2, 2)]


def test_only_touches_before_a_deal_are_ranked(spark):
    wh = Warehouse(raw_tables(
        spark,
        crm_opportunities=[
            opp("OPP-1", opp_amount=money(1000), created_date=d("2026-01-10")),
            opp("OPP-2", opp_name="second deal", opp_amount=money(500), created_date=d("2026-02-01")),
        ],
        marketing_events=[
            _touch("E1", "HS-1", ts("2026-01-01 10:00:00")),
            _touch("E1", "HS-1", ts("2026-01-01 10:00:00")),  # re-delivered copy
            _touch("E2", "HS-1", ts("2026-01-15 10:00:00")),
            _touch("E3", "HS-1", ts("2026-02-01 00:00:00")),  # not before the last deal
            _touch("E4", "HS-2", ts("2026-01-01 10:00:00")),  # a contact without deals
        ],
        segment_map=SEGMENT_MAP, crm_users=USERS,
    ))
    assert sorted(r.event_id for r in wh.touches_before_deals.collect()) == ["E1", "E2"]
    rows = sorted((r.opp_id, r.event_id, r.touch_rank, r.touch_count) for r in wh.touches.collect())
    assert rows == [("OPP-1", "E1", 1, 1), ("OPP-2", "E1", 1, 2), ("OPP-2", "E2", 2, 2)]


def test_linear_credit_rounds_after_summing(spark):
    wh = Warehouse(raw_tables(
        spark,
        crm_opportunities=[opp("OPP-1", opp_amount=money(100), created_date=d("2026-02-01"))],
        marketing_events=[
            _touch("E1", "HS-1", ts("2026-01-01 10:00:00"), "A"),
            _touch("E2", "HS-1", ts("2026-01-02 10:00:00"), "B"),
            _touch("E3", "HS-1", ts("2026-01-03 10:00:00"), "C"),
        ],
        segment_map=SEGMENT_MAP, crm_users=USERS,
    ))
    linear = {r.campaign: r.attributed_amount for r in wh.attribution.filter("attribution_model = 'linear'").collect()}
    assert linear == {"A": Decimal("33.33"), "B": Decimal("33.33"), "C": Decimal("33.33")}
    per_model = {r.attribution_model: r.s for r in wh.attribution.groupBy("attribution_model").agg(F.sum("attributed_amount").alias("s")).collect()}
    assert per_model["first_touch"] == Decimal("100.00") and per_model["last_touch"] == Decimal("100.00")


def test_minute_and_month_boundaries(spark):
    df = spark.createDataFrame(
        [(ts("2026-01-01 10:00:50"), ts("2026-01-01 10:06:10")), (ts("2026-01-31 23:59:50"), ts("2026-02-01 00:00:10"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(minute_boundaries("a", "b").alias("m"), month_boundaries("a", "b").alias("mo")).collect()
    assert [(r.m, r.mo) for r in rows] == [(6, 0), (1, 1)]


def test_exact_half_up_ratios(spark):
    df = spark.createDataFrame([(1, 8), (5, 1000), (2, 3), (0, 0), (-1, 8)], "a long, b long")
    rows = df.select(
        ratio_half_up(F.abs(F.col("a")), "b", 2).alias("r"), signed_ratio_half_up("a", "b", 2).alias("s")
    ).collect()
    assert [r.r for r in rows] == [0.13, 0.01, 0.67, None, 0.13]
    assert rows[4].s == -0.13


def test_money_share_rounds_exact_cents(spark):
    df = spark.createDataFrame([(Decimal("100.00"), 1, 3), (Decimal("100.00"), 2, 3), (Decimal("0.05"), 1, 2)],
                               "a decimal(18,2), k long, n long")
    got = [r.x for r in df.select(money_share("a", "k", "n").alias("x")).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("0.03")]


def test_contacts_dedupe_by_email_case_and_null_emails_stay(spark):
    rows = [
        {"hs_contact_id": "HS-1", "email": "A@x.com", "created_at": ts("2026-01-01 00:00:00"), "_synced_at": ts("2026-04-01 00:00:00")},
        {"hs_contact_id": "HS-2", "email": "a@x.com", "created_at": ts("2026-01-02 00:00:00"), "_synced_at": ts("2026-04-01 00:00:00")},
        {"hs_contact_id": "HS-3", "email": None, "created_at": ts("2026-01-03 00:00:00"), "_synced_at": ts("2026-04-01 00:00:00")},
        {"hs_contact_id": "HS-4", "email": None, "created_at": ts("2026-01-04 00:00:00"), "_synced_at": ts("2026-04-01 00:00:00")},
    ]
    kept = cl.dedupe_contacts(frame(spark, "mkt_contacts", rows)).collect()
    assert sorted((r.hs_contact_id, r.email) for r in kept) == [("HS-1", "a@x.com"), ("HS-3", None), ("HS-4", None)]


def test_account_segment_falls_back_to_employee_bands(spark):
    rows = [
        {"account_id": f"ACC-{n}", "account_name": "x", "segment_raw": "  ", "employee_count": n,
         "created_date": d("2025-01-01"), "_synced_at": ts("2026-04-01 00:00:00")}
        for n in (199, 200, 2000)
    ] + [{"account_id": "ACC-null", "account_name": "x", "segment_raw": None, "employee_count": None,
          "created_date": d("2025-01-01"), "_synced_at": ts("2026-04-01 00:00:00")},
         {"account_id": "ACC-map", "account_name": "x", "segment_raw": " Mid-Market ", "employee_count": 5,
          "created_date": d("2025-01-01"), "_synced_at": ts("2026-04-01 00:00:00")}]
    out = {r.account_id: r.segment for r in cl.clean_accounts(frame(spark, "crm_accounts", rows), frame(spark, "segment_map", SEGMENT_MAP)).collect()}
    assert out == {"ACC-199": "SMB", "ACC-200": "Mid-Market", "ACC-2000": "Enterprise", "ACC-null": "Enterprise", "ACC-map": "Mid-Market"}


def test_lead_source_synonyms(spark):
    df = spark.createDataFrame([(" IB ",), ("ppc",), ("Trade Show",), ("word  of mouth",), (None,)], "s string")
    got = [r.x for r in df.select(cl.lead_source_of("s").alias("x")).collect()]
    assert got == ["Inbound", "Paid", "Event", "Inbound", "Inbound"]


def test_velocity_interpolated_percentiles(spark):
    rows = [("OPP-1", "SMB", "New Business", 1, "Discovery", days) for days in (1, 2, 3, 10)]
    stage_fact = spark.createDataFrame(
        [(f"H{i}", *r) for i, r in enumerate(rows)],
        "history_id string, opp_id string, segment string, opp_type string, stage_num int, stage_name string, days_in_stage long",
    )
    out = {r.segment: r for r in fn.stage_velocity(stage_fact).collect()}
    assert (out["SMB"].median_days_in_stage, out["SMB"].avg_days_in_stage, out["SMB"].p90_days_in_stage) == (2.5, 4.0, 7.9)
    assert out["All"].spell_count == 4


def test_null_segment_stays_null_beside_all(spark):
    stage_fact = spark.createDataFrame(
        [("H1", "OPP-1", None, "New Business", 1, "Discovery", 3)],
        "history_id string, opp_id string, segment string, opp_type string, stage_num int, stage_name string, days_in_stage long",
    )
    segs = sorted((r.segment or "<null>") for r in fn.stage_velocity(stage_fact).collect())
    assert segs == ["<null>", "All"]


def test_stage_spells_exit_rules(spark):
    hist = frame(spark, "opp_stage_history", [
        {"history_id": "H1", "opp_id": "OPP-1", "to_stage_num": 1, "changed_at": ts("2026-01-10 00:00:00"), "_synced_at": ts("2026-04-01 00:00:00")},
        {"history_id": "H2", "opp_id": "OPP-1", "to_stage_num": 2, "changed_at": ts("2026-01-12 15:00:00"), "_synced_at": ts("2026-04-01 00:00:00")},
        {"history_id": "H3", "opp_id": "OPP-1", "to_stage_num": 5, "changed_at": ts("2026-01-20 09:00:00"), "_synced_at": ts("2026-04-01 00:00:00")},
        {"history_id": "H4", "opp_id": "OPP-2", "to_stage_num": 3, "changed_at": ts("2026-03-30 23:00:00"), "_synced_at": ts("2026-04-01 00:00:00")},
    ])
    opps = cl.flag_opportunities(frame(spark, "crm_opportunities", [
        opp("OPP-1", close_date=d("2026-01-20"), is_closed=True, is_won=True),
        opp("OPP-2", opp_name="Other"),
    ]))
    got = {r.history_id: (r.stage_exited_at, r.days_in_stage) for r in op.stage_spells(hist, opps).collect()}
    assert got == {
        "H1": (ts("2026-01-12 15:00:00"), 2),
        "H2": (ts("2026-01-20 09:00:00"), 8),
        "H4": (ts("2026-04-01 00:00:00"), 2),
    }


def test_cohort_cells_stop_at_anchor(spark):
    lead_fact = spark.createDataFrame(
        [("L1", "SMB", True, ts("2026-03-05 10:00:00"), ts("2026-04-01 00:00:00"), None, None, False, None)],
        "lead_id string, segment string, is_mql boolean, mql_at timestamp_ntz, sal_at timestamp_ntz, sql_at timestamp_ntz, opp_at timestamp_ntz, is_won boolean, close_date date",
    )
    rows = fn.cohort_progression(lead_fact).filter("segment = 'All'").orderBy("months_since").collect()
    assert [(r.months_since, r.reached_sal) for r in rows] == [(0, 0), (1, 1)]


def test_speed_to_lead_sla_outcomes(spark):
    df = spark.createDataFrame(
        [("SMB", ts("2026-01-01 10:00:50"), ts("2026-01-01 10:06:10")),
         ("SMB", ts("2026-01-01 10:00:00"), ts("2026-01-01 09:00:00")),
         ("SMB", None, ts("2026-01-01 09:00:00")),
         ("SMB", ts("2026-01-01 10:00:00"), None)],
        "segment string, mql_at timestamp_ntz, first_activity_at_utc timestamp_ntz",
    )
    got = [(r.response_minutes, r.met_sla) for r in ld.with_response(df).collect()]
    assert got == [(6, False), (-60, True), (None, False), (None, None)]


def test_one_deal_per_lead_prefers_won(spark):
    opp_fact = spark.createDataFrame(
        [("OPP-1", "HS-1", False, True, None), ("OPP-2", "HS-1", True, True, d("2026-02-01"))],
        "opp_id string, source_hs_contact_id string, is_won boolean, is_closed boolean, close_date date",
    )
    rows = ld.lead_deal(opp_fact).collect()
    assert [(r.opp_id, r.is_won) for r in rows] == [("OPP-2", True)]


def test_attribution_first_and_last_credit(spark):
    touches = spark.createDataFrame(
        [("OPP-1", "SMB", Decimal("10.00"), "E1", "A", ts("2026-01-01 00:00:00"), 1, 2),
         ("OPP-1", "SMB", Decimal("10.00"), "E2", "B", ts("2026-01-02 00:00:00"), 2, 2)],
        "opp_id string, segment string, opp_amount decimal(18,2), event_id string, campaign string, event_at_utc timestamp_ntz, touch_rank int, touch_count int",
    )
    first = {r.event_id: r.credit for r in attr.first_touch_credit(touches).collect()}
    last = {r.event_id: r.credit for r in attr.last_touch_credit(touches).collect()}
    assert first == {"E1": Decimal("10.00"), "E2": Decimal("0.00")}
    assert last == {"E1": Decimal("0.00"), "E2": Decimal("10.00")}


def test_null_crm_ids_never_match_a_touch(spark):
    leads = spark.createDataFrame(
        [("HS-1", "L-1"), ("HS-2", None), ("HS-3", None)], "lead_id string, sf_lead_id string"
    )
    touches = spark.createDataFrame(
        [("L-1", ts("2026-01-01 10:00:00")), (None, ts("2026-01-02 10:00:00"))],
        "lead_id string, first_activity_at_utc timestamp_ntz",
    )
    got = sorted((r.lead_id, r.first_activity_at_utc) for r in ld.attach_first_touch(leads, touches).collect())
    assert got == [("HS-1", ts("2026-01-01 10:00:00")), ("HS-2", None), ("HS-3", None)]


def test_rounding_is_exact_far_beyond_doubles(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from revflow.functions.rounding import money_ratio_half_up, money_share

    rows = [(Decimal("9007199254740.93"), 1234567, 7654321), (Decimal("99999999999999.99"), 1, 3), (Decimal("0.05"), 1, 10)]
    df = spark.createDataFrame(rows, "amount decimal(18,2), k long, n long")
    got = [r[0] for r in df.select(money_share("amount", "k", "n")).collect()]
    assert got == [(a * k / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, k, n in rows]
    gap = spark.createDataFrame([(Decimal("10000000000000.00"), Decimal("4000000000000.00"))], "a decimal(18,2), b decimal(18,2)")
    assert gap.select(money_ratio_half_up("a", "b", 4)).first()[0] == 2.5
