"""Touch sessions from a stream of made-up touches, in and out of order, with stops."""

import datetime as dt
import random

from helpers import frame, ts

from revflow.sources import progress
from revflow.streaming.touch_sessions import run_touch_sessions, touch_sessions_result

GAP = dt.timedelta(days=7)


def plain_sessions(rows):
    times = {}
    for r in rows:
        if r["event_at_utc"]:
            times.setdefault(r["hs_contact_id"], {})[r["event_id"]] = r["event_at_utc"]
    out = set()
    for contact, events in times.items():
        session = []
        for at in [*sorted(events.values()), dt.datetime.max]:
            if session and at - session[-1] > GAP:
                out.add((contact, session[0], session[-1], len(session)))
                session = []
            session.append(at)
    return out


def test_any_order_and_a_stop_give_the_same_sessions(spark, scratch):
    rng = random.Random(6)
    rows = [{"event_id": f"E{k}", "hs_contact_id": f"H{rng.randint(1, 4)}", "event_type": "email_click", "_synced_at": ts("2026-04-01"),
             "event_at_utc": None if k % 17 == 0 else ts("2026-01-01") + dt.timedelta(hours=rng.randint(0, 2400) if k % 5 else 168 * rng.randint(0, 14))} for k in range(90)]
    rows += rng.sample(rows, 12)  # delivered twice
    want = plain_sessions(rows)
    for name, order in (("in_order", lambda r: (r["event_at_utc"] or dt.datetime.min)), ("mixed", lambda r: rng.random())):
        source, out = f"{scratch}/{name}", f"{scratch}/{name}-out"
        ordered = sorted(rows, key=order)
        for n in range(4):
            frame(spark, "marketing_events", ordered[n::4] if name == "mixed" else ordered[n * 26:n * 26 + 26]).coalesce(1).write.mode("append").parquet(source)
        run_touch_sessions(spark, source, out, files_per_batch=1, max_batches=2)
        run_touch_sessions(spark, source, out, files_per_batch=1)
        found = [tuple(r) for r in touch_sessions_result(spark, out).select("hs_contact_id", "session_start", "session_end", "touches").collect()]
        assert len(found) == len(want) and set(found) == want
        assert len(progress.list_names(spark, f"{out}/touches")) == 4
