"""Survival of deals, peaks of open deals and states at touches on small made-up tables."""

import datetime as dt
import random

from helpers import d, ts
from pyspark.sql import functions as F

from revflow.functions.frames import carry_forward
from revflow.operators.insights import state_at_touch
from revflow.operators.outlook import time_to_win_curve
from revflow.operators.workload import rep_peak_open_deals


def test_open_deals_count_while_they_are_at_risk(spark):
    day = d("2026-03-01")
    after = lambda n: day + dt.timedelta(n)
    rows = [("SMB", day, after(10), True, True), ("SMB", day, after(20), False, True), ("SMB", day, None, False, False),
            ("SMB", d("2026-03-27"), None, False, False), ("SMB", day, None, True, True), ("SMB", day, after(-3), None, True)]
    deals = spark.createDataFrame(rows, "segment string, created_date date, close_date date, is_won boolean, is_closed boolean")
    found = {r["day"]: tuple(r)[2:] for r in time_to_win_curve(deals).filter("segment = 'All'").collect()}
    # On day 10 three deals are at risk: the youngest, open for five days, is not.
    assert found == {
        0: (5, 0, 1, 0.8, 0.0, 0.2),
        10: (3, 1, 0, 0.533333, 0.266667, 0.2),
        20: (2, 0, 1, 0.266667, 0.266667, 0.466667),
    }


def test_peak_is_the_largest_overlap(spark):
    rng = random.Random(8)
    start = d("2026-01-01")
    deals = []
    for k in range(50):
        begin = start + dt.timedelta(rng.randint(0, 40))
        end = None if rng.random() < 0.2 else begin + dt.timedelta(rng.randint(-2, 20))
        deals.append((f"U{k % 3}", begin, end, end is not None, False, False))
    rows = spark.createDataFrame(deals, "owner_id string, created_date date, close_date date, is_closed boolean, is_won boolean, is_test boolean")
    users = spark.createDataFrame([("U0", "A. Rep")], "user_id string, full_name string")
    found = {r["owner_id"]: tuple(r)[1:] for r in rep_peak_open_deals(rows, users).collect()}
    for owner in ("U0", "U1", "U2"):
        spans = [(b, e or d("2026-03-31")) for o, b, e, *_ in deals if o == owner]
        open_on = {day: sum(b <= day <= e for b, e in spans) for day in (start + dt.timedelta(n) for n in range(90))}
        peak = max(open_on.values())
        days = [day for day, n in open_on.items() if n == peak]
        assert found[owner] == ("A. Rep" if owner == "U0" else None, peak, days[0], len(days))


def test_carried_values_equal_a_plain_scan(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", None]), n, rng.choice([None, None, rng.randint(1, 99)])) for n in rng.sample(range(300), 120)]
    found = carry_forward(spark.createDataFrame(rows, "k string, at int, v int"), ["k"], ["at"], F.floor(F.col("at") / 25), ["v"]).collect()
    assert len(found) == len(rows)
    for r in found:
        earlier = [(at, v) for k, at, v in rows if k == r["k"] and at <= r["at"] and v is not None]
        assert r["last_v"] == (max(earlier)[1] if earlier else None)


def test_a_later_change_does_not_alter_an_earlier_touch(spark):
    events = spark.createDataFrame([("e1", "h", ts("2026-01-02 10:00:00")), ("e1", "h", ts("2026-01-02 10:00:00")), ("e2", "h", None), ("e3", "x", ts("2026-01-02"))],
                                   "event_id string, hs_contact_id string, event_at_utc timestamp_ntz")
    changes = [("s1", "h", 10, ts("2026-01-01")), ("s3", "h", 30, ts("2026-01-02 10:00:00")), ("s2", "h", 20, ts("2026-01-02 10:00:00")), ("s4", "h", 90, ts("2026-01-03"))]
    scores = spark.createDataFrame(changes, "score_event_id string, hs_contact_id string, new_score int, changed_at timestamp_ntz")
    stages = spark.createDataFrame([("h", "New", ts("2026-01-01"), 1), ("h", "SQL", ts("2026-01-02"), 4), ("h", "SAL", ts("2026-01-02"), 3)],
                                   "hs_contact_id string, lifecycle_stage string, entered_at timestamp_ntz, stage_order int")
    found = {r["event_id"]: (r["lead_score"], r["lifecycle_stage"]) for r in state_at_touch(events, scores, stages).collect()}
    assert found == {"e1": (30, "SQL"), "e2": (None, None), "e3": (None, None)}
