"""Merged contacts, reach from sketches and near names on small made-up tables."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from helpers import d, frame, ts

from revflow.operators import identity
from revflow.operators.cleaning import clean_crosswalk
from revflow.operators.matching import near_names
from revflow.operators.reach import daily_reach, reach_between, rolling_reach
from revflow.plans.contact_merge import merge_contacts


def test_duplicates_become_one_person_with_all_history(spark, scratch):
    contacts = frame(spark, "mkt_contacts", [
        {"hs_contact_id": "H1", "email": None, "created_at": ts("2026-01-01")},
        {"hs_contact_id": "H2", "email": "Ann@x.example", "created_at": ts("2026-01-03")},
        {"hs_contact_id": "H3", "email": "ANN@x.example", "created_at": ts("2026-01-02")},
        {"hs_contact_id": "H4", "email": None, "created_at": ts("2026-01-05")},
    ])
    crosswalk = clean_crosswalk(frame(spark, "id_crosswalk", [{"hs_contact_id": h, "sf_lead_id": "L1"} for h in ("H1", "H2")]))
    events = frame(spark, "marketing_events", [{"event_id": e, "hs_contact_id": h} for e, h in (("E1", "H1"), ("E1", "H1"), ("E2", "H3"), ("E3", "H9"))])
    scores = frame(spark, "lead_score_history", [
        {"score_event_id": s, "hs_contact_id": h, "new_score": n, "changed_at": ts(at)}
        for s, h, n, at in (("S1", "H1", 60, "2026-02-02"), ("S2", "H3", 50, "2026-02-01"), ("S3", "H2", 49, "2026-01-09"))
    ])
    deals = spark.createDataFrame(
        [("O1", "H2", True, "USD", Decimal(10)), ("O2", "H3", True, "EUR", Decimal(20)), ("O3", "H1", None, "USD", Decimal(40)), ("O4", None, True, "USD", Decimal(80))],
        "opp_id string, source_hs_contact_id string, is_won boolean, currency string, opp_amount decimal(18,2)",
    )
    merged = merge_contacts(contacts, crosswalk, events, scores, deals, f"{scratch}/merged")
    assert sorted(map(tuple, merged.collect())) == [
        ("H1", 3, "ann@x.example", ts("2026-01-01"), ts("2026-02-01"), 2, 3, Decimal("10.00")),
        ("H4", 1, None, ts("2026-01-05"), None, 0, 0, Decimal("0.00")),
    ]
    assert spark.read.parquet(f"{scratch}/merged/touches").select("person_id").distinct().collect()[0][0] == "H1"


def test_only_shared_keys_are_followed(spark, monkeypatch):
    written, write = {}, identity.written_copy

    def counted(df, label):
        copy = write(df, label)
        written.setdefault(label, []).append(copy.count())
        return copy

    monkeypatch.setattr(identity, "written_copy", counted)
    contacts = frame(spark, "mkt_contacts", [{"hs_contact_id": f"H{i}", "email": f"{i % 9}@x.example"} for i in range(10)])
    crosswalk = frame(spark, "id_crosswalk", [{"hs_contact_id": h, "sf_lead_id": "L1"} for h in ("H9", "H5", "H5", "H0-gone")])
    found = {r["hs_contact_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.identity_clusters(contacts, crosswalk).collect()}
    assert found == {f"H{i}": ("H0", 3) if i in (0, 5, 9) else (f"H{i}", 1) for i in range(10)}
    assert written["links"] == [5] and max(written["labels"]) == 3


def test_any_range_of_days_comes_from_the_daily_sketches(spark):
    rng = random.Random(2)
    rows = [{"event_id": f"E{k}", "hs_contact_id": f"H{rng.randint(1, 40)}", "campaign": rng.choice([" A", "a", None]),
             "event_at_utc": ts("2025-08-20") + dt.timedelta(hours=rng.randint(0, 24 * 120))} for k in range(200)]
    daily = daily_reach(frame(spark, "marketing_events", rows))
    exact = lambda campaign, first, last: len({r["hs_contact_id"] for r in rows if (r["campaign"] or "").strip().lower() == campaign and first <= r["event_at_utc"].date() <= last})
    first, last = d("2025-09-10"), d("2025-10-20")
    for r in reach_between(daily, first, last).collect():
        assert abs(r["reach_estimate"] - exact(r["campaign"] or "", first, last)) < 0.5
    windows = rolling_reach(daily).collect()
    assert {r["window_days"] for r in windows} == {7, 28, 90}
    for r in windows:  # so few contacts are counted all but exactly
        assert abs(r["reach_estimate"] - exact(r["campaign"] or "", r["day"] - dt.timedelta(r["window_days"] - 1), r["day"])) < 0.5


def test_near_names_are_all_pairs_above_the_threshold(spark):
    rng = random.Random(7)
    base = ["north wind gmbh", "nørth wind", "wind", "ab", "a", "über 😀 co", "lake side partners"]
    typo = lambda name: "".join(c for c in name if rng.random() > 0.08) + rng.choice(["", " ltd", "x"])
    left, right = sorted({typo(rng.choice(base)) for _ in range(60)} - {""}), sorted({*base, *(typo(rng.choice(base)) for _ in range(30))} - {""})
    pieces = lambda name: {name[i:i + 2] for i in range(len(name) - 1)}
    want = {(a, b) for a, b in itertools.product(left, right) if (either := pieces(a) | pieces(b)) and 5 * len(pieces(a) & pieces(b)) >= 3 * len(either)}
    table = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    found = near_names(table(left), table(right)).collect()
    assert {(r["left_name"], r["right_name"]) for r in found} == want and len(found) == len(want)
