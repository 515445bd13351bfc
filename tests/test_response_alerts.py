"""Response alerts from made-up score changes and activities, in any order and with stops."""

import datetime as dt
import random

import pytest

from helpers import frame, ts
from revflow.sources import progress
from revflow.streaming import response_alerts as ra

LEADS = [("L1", "SMB", "H1", "S1"), ("L2", "Enterprise", "H2", "S2"), ("L3", "SMB", "H3", None), ("L4", "Mid-Market", "H4", "S4")]
NOW = ts("2026-03-02 00:00")


def _score(contact, at, score=50):
    return {"score_event_id": f"{contact}{at}", "hs_contact_id": contact, "new_score": score, "changed_at": ts(at) if isinstance(at, str) else at}


def _activity(lead, at, owner="U1"):
    return {"activity_id": f"{lead}{at}", "lead_id": lead, "owner_id": owner, "activity_type": "Call", "activity_at": ts(at) if isinstance(at, str) else at}


class Feed:
    def __init__(self, spark, base):
        self.spark, self.base = spark, base
        self.leads = spark.createDataFrame(LEADS, "lead_id string, segment string, hs_contact_id string, sf_lead_id string")
        self.users = spark.createDataFrame([("U1", "UTC")], "user_id string, timezone string")
        self.add()

    def add(self, scores=(), activities=()):
        for name, rows in (("lead_score_history", scores), ("crm_activities", activities)):
            frame(self.spark, name, rows).coalesce(1).write.mode("append").parquet(f"{self.base}/{name}")

    def run(self, as_of=NOW):
        ra.run_response_alerts(
            self.spark, f"{self.base}/lead_score_history", f"{self.base}/crm_activities", self.leads, self.users, f"{self.base}/out", as_of
        )
        return {r.lead_id: (r.alert_at, r.answered_at) for r in ra.response_alerts(self.spark, f"{self.base}/out").collect()}

    def notices(self):
        rows = ra.alert_notices(self.spark, f"{self.base}/out").orderBy("step", "lead_id").collect()
        return [(r.lead_id, r.kind) for r in rows]


def test_alert_is_raised_by_time_answered_and_withdrawn(spark, scratch):
    feed = Feed(spark, scratch)
    feed.add([_score("H1", "2026-03-01 10:00:50"), _score("H2", "2026-03-01 10:00:00"), _score("H3", "2026-03-01 09:00:00", 49)])
    assert feed.run(ts("2026-03-01 10:05:59")) == {}
    due = ts("2026-03-01 10:06:00")
    assert feed.run(due) == {"L1": (due, None)}  # nothing new arrived, only time passed
    assert feed.run(due) == {"L1": (due, None)}
    feed.add(activities=[_activity("S1", "2026-03-01 11:00:00"), _activity("S2", "2026-03-01 11:00:59"), _activity("S1", "2026-03-01 09:00:00", "nobody")])
    assert feed.run() == {"L1": (due, ts("2026-03-01 11:00:00"))}
    feed.add(activities=[_activity("S1", "2026-03-01 12:00:00")])
    feed.run()
    assert feed.notices() == [("L1", "raised"), ("L1", "changed")]
    feed.add(activities=[_activity("S1", "2026-03-01 10:05:59")])  # a timely call, delivered late
    assert feed.run() == {}
    assert feed.notices()[2:] == [("L1", "withdrawn")]


def test_a_stop_before_the_commit_repeats_no_notice(spark, scratch, monkeypatch):
    feed = Feed(spark, scratch)
    feed.add([_score("H1", "2026-03-01 10:00:00"), _score("H3", "2026-03-01 10:00:00")])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(progress, "commit", stop)
        with pytest.raises(Exception, match="stopped"):
            feed.run()
    assert set(feed.run()) == {"L1", "L3"}
    assert feed.notices() == [("L1", "raised"), ("L3", "raised")]


def test_any_order_gives_the_alerts_of_a_plain_count(spark, scratch):
    rng = random.Random(3)
    when = lambda: ts("2026-03-01 08:00") + dt.timedelta(seconds=rng.randint(0, 5 * 3600))
    scores = [_score(f"H{rng.randint(1, 5)}", when(), rng.choice((40, 50, 70))) for _ in range(9)]
    activities = [_activity(rng.choice(("S1", "S2", "S4", None)), when()) for _ in range(5)]
    want = {}
    for lead, segment, contact, crm in LEADS:
        reached = [s["changed_at"] for s in scores if s["hs_contact_id"] == contact and s["new_score"] >= 50]
        touched = min((a["activity_at"] for a in activities if crm and a["lead_id"] == crm), default=None)
        if reached:
            due = min(reached).replace(second=0) + dt.timedelta(minutes={"SMB": 6, "Mid-Market": 16, "Enterprise": 61}[segment])
            if touched is None or touched >= due:
                want[lead] = (due, touched)
    feed = Feed(spark, scratch)
    rng.shuffle(scores)
    for n in range(3):
        feed.add(scores[n::3], activities[n::3])
        got = feed.run()
    assert got == want and want
