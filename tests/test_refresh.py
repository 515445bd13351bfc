"""Full refresh publishes on a clean gate and leaves the published marts
untouched when a check fails."""

import json

from helpers import SEGMENT_MAP, d, money, opp, raw_tables, ts
from revflow.plans import refresh
from revflow.plans.refresh import dashboard_refresh, full_refresh, materialize
from revflow.operators.leads import LEAD_FACT_COLUMNS

SYNC = ts("2026-04-01 06:00:00")


def _tables(extra_event=False):
    users = [{"user_id": "USR-1", "full_name": "Rep One", "email": "r@example.com", "role": "AE",
              "segment_raw": "SMB", "timezone": "America/Chicago", "is_active": True, "_synced_at": SYNC}]
    accounts = [{"account_id": "ACC-1", "account_name": "Acme", "segment_raw": "SMB", "employee_count": 50,
                 "created_date": d("2025-01-01"), "is_test": False, "_synced_at": SYNC}]
    contacts = [{"hs_contact_id": "HS-1", "email": "c1@example.com", "hs_lead_score": 70, "lead_source_hs": "ppc",
                 "segment_raw_hs": "SMB", "created_at": ts("2025-10-01 00:00:00"), "is_internal": False,
                 "_synced_at": SYNC}]
    events = [{"event_id": "E1", "hs_contact_id": "HS-1", "event_type": "webinar", "event_at_utc": ts("2025-10-02 10:00:00"),
               "campaign": "Spring", "_synced_at": SYNC}]
    if extra_event:
        events.append(dict(events[0]))  # the same event id delivered twice fails the uniqueness check
    return raw_tables(
        _spark, segment_map=SEGMENT_MAP, crm_users=users, crm_accounts=accounts, mkt_contacts=contacts,
        id_crosswalk=[{"hs_contact_id": "HS-1", "sf_lead_id": "L-1", "match_confidence": "high"}],
        lead_score_history=[{"score_event_id": "S1", "hs_contact_id": "HS-1", "old_score": 10, "new_score": 70,
                             "changed_at": ts("2025-10-05 09:00:00"), "_synced_at": SYNC}],
        lifecycle_history=[{"hs_contact_id": "HS-1", "lifecycle_stage": "New", "entered_at": ts("2025-10-01 00:00:00")},
                           {"hs_contact_id": "HS-1", "lifecycle_stage": "SAL", "entered_at": ts("2025-10-06 00:00:00")},
                           {"hs_contact_id": "HS-1", "lifecycle_stage": "SQL", "entered_at": ts("2025-10-20 00:00:00")},
                           {"hs_contact_id": "HS-1", "lifecycle_stage": "Opportunity", "entered_at": ts("2025-11-01 00:00:00")}],
        crm_opportunities=[opp("OPP-1", account_id="ACC-1", opp_amount=money(2000), created_date=d("2025-11-01"),
                               close_date=d("2025-12-01"), is_won=True, is_closed=True, opp_stage_num=5,
                               opp_stage="Closed Won", _synced_at=SYNC)],
        opp_stage_history=[{"history_id": "H1", "opp_id": "OPP-1", "from_stage_num": 0, "to_stage_num": 1,
                            "changed_at": ts("2025-11-01 00:00:00"), "changed_by": "USR-1", "_synced_at": SYNC}],
        crm_activities=[{"activity_id": "A1", "lead_id": "L-1", "owner_id": "USR-1", "activity_type": "call",
                         "activity_at": ts("2025-10-05 04:03:00"), "_synced_at": SYNC}],
        marketing_events=events,
    )


_spark = None


def test_each_model_starts_from_written_ones(spark, scratch, monkeypatch):
    global _spark
    _spark = spark
    read = {}

    def recorded(wh, model, run_dir):
        read[model] = {path.split("/")[-2] for path in getattr(wh, model).inputFiles()}
        return materialize(wh, model, run_dir)

    monkeypatch.setattr(refresh, "materialize", recorded)
    full_refresh(_tables(), f"{scratch}/warehouse")
    assert read["contacts"] == {"deduped_contacts"}  # copies are looked for once
    assert read["touches"] == {"opp_fact", "touches_before_deals"}  # the events are not read again
    assert read["lead_fact"] == read["funnel"] == {"lead_fact_wide"}
