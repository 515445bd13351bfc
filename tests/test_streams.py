"""Streams stopped after some micro-batches and restarted from their
checkpoint end with the same result as the batch computation."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import frame
from revflow.streaming.mql_crossing import emitted_updates, mql_crossing_result, run_mql_crossing
from revflow.streaming.touch_counts import run_touch_counts, touch_counts_result


def _append_in_order(df, folder, key):
    """One appended file per ``key`` value, in order (later files are newer)."""
    for day in sorted({r[0] for r in df.select(key).distinct().collect()}):
        df.filter(F.col(key) == day).drop(key).coalesce(1).write.mode("append").parquet(folder)


def _rows(rows):
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_touch_counts_restart(spark, scratch):
    rows = []
    for day in range(5):
        sync = dt.datetime(2026, 3, 1 + day, 6, 0, 0)
        for i in range(4):
            at = None if (day == 2 and i == 0) else sync - dt.timedelta(days=3 * i)  # late and missing times
            rows.append({"event_id": f"E{day}{i}", "hs_contact_id": f"HS-{i % 2}", "event_type": "view",
                         "event_at_utc": at, "campaign": ["A ", "a", None, "B"][i], "_synced_at": sync})
    rows.append(dict(rows[5]))  # re-delivered copy
    events = frame(spark, "marketing_events", rows).withColumn("_day", F.to_date("_synced_at"))
    flat = f"{scratch}/events"
    _append_in_order(events, flat, "_day")
    out = f"{scratch}/counts"
    run_touch_counts(spark, flat, out, files_per_batch=1, max_batches=1)
    run_touch_counts(spark, flat, out, files_per_batch=1)
    got = _rows(tuple(r) for r in touch_counts_result(spark, out).collect())
    base = frame(spark, "marketing_events", rows).filter(F.col("event_at_utc").isNotNull())
    want = base.groupBy(F.to_date("event_at_utc").alias("d"), F.lower(F.trim("campaign")).alias("c")).agg(
        F.count_distinct("event_id").cast("long"), F.count_distinct("hs_contact_id").cast("long")
    )
    assert got == _rows(tuple(r) for r in want.collect())


def test_mql_crossing_out_of_order_and_restart(spark, scratch):
    rows = [
        {"score_event_id": "S1", "hs_contact_id": "HS-1", "new_score": 55, "changed_at": dt.datetime(2026, 2, 1),
         "_synced_at": dt.datetime(2026, 2, 1)},
        {"score_event_id": "S2", "hs_contact_id": "HS-1", "new_score": 60, "changed_at": dt.datetime(2026, 1, 5),
         "_synced_at": dt.datetime(2026, 2, 2)},  # earlier crossing arriving later
        {"score_event_id": "S3", "hs_contact_id": "HS-2", "new_score": 40, "changed_at": dt.datetime(2026, 1, 1),
         "_synced_at": dt.datetime(2026, 2, 1)},
        {"score_event_id": "S4", "hs_contact_id": "HS-3", "new_score": 50, "changed_at": dt.datetime(2026, 1, 9),
         "_synced_at": dt.datetime(2026, 2, 3)},
    ]
    df = frame(spark, "lead_score_history", rows)
    src = f"{scratch}/scores"
    for i, r in enumerate(rows):
        df.filter(F.col("score_event_id") == r["score_event_id"]).coalesce(1).write.mode("append").parquet(src)
    out = f"{scratch}/mql"
    run_mql_crossing(spark, src, out, files_per_batch=1, max_batches=2)
    run_mql_crossing(spark, src, out, files_per_batch=1)
    run_mql_crossing(spark, src, out, files_per_batch=1)  # nothing new: no re-emission
    got = sorted(tuple(r) for r in mql_crossing_result(spark, out).collect())
    assert got == [("HS-1", dt.datetime(2026, 1, 5)), ("HS-3", dt.datetime(2026, 1, 9))]
    emitted = sorted((r.kind, r.hs_contact_id, r.mql_at) for r in emitted_updates(spark, out).collect())
    assert emitted == [
        ("correction", "HS-1", dt.datetime(2026, 1, 5)),
        ("crossing", "HS-1", dt.datetime(2026, 2, 1)),
        ("crossing", "HS-3", dt.datetime(2026, 1, 9)),
    ]
