"""Batch-by-batch jobs: stopping and resuming gives the full-rebuild result."""

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from helpers import frame, opp, ts, d
from revflow.operators import cleaning as cl
from revflow.operators import opportunities as op
from revflow.plans import incremental as inc
from revflow.sources import progress


def _events():
    rows = []
    for day in range(4):
        sync = dt.datetime(2026, 3, 1 + day, 6, 0, 0)
        for i in range(5):
            rows.append({"event_id": f"E{day}{i}", "hs_contact_id": "HS-8" if i < 3 else f"HS-{i}",
                         "event_type": "page_view", "event_at_utc": sync - dt.timedelta(days=i),
                         "campaign": None if i == 4 else " Spring ", "_synced_at": sync})
    rows.append(dict(rows[0]))          # a re-delivered copy in the same batch
    late = dict(rows[1])
    late["_synced_at"] = dt.datetime(2026, 3, 4, 6, 0, 0)  # the same id again, synced later
    late["campaign"] = "Spring"
    rows.append(late)
    rows.append(dict(rows[0], event_id="E-undated", _synced_at=None))
    return rows


def test_touch_merge_resumes_without_duplicates(spark, scratch):
    events = frame(spark, "marketing_events", _events())
    out = f"{scratch}/merge"
    inc.merge_touch_batches(spark, events, out, stop_after=2)
    inc.merge_touch_batches(spark, events, out, stop_after=1)
    inc.merge_touch_batches(spark, events, out)
    inc.merge_touch_batches(spark, events, out)  # nothing pending: no change
    got = sorted((tuple(r) for r in inc.merged_touches(spark, out).collect()), key=lambda r: r[0])
    assert len(got) == 21
    replaced = [r for r in got if r[0] == "E01"][0]
    assert replaced[4] == "Spring" and replaced[5] == dt.datetime(2026, 3, 4, 6, 0, 0)


def test_incremental_spells_equal_full_rebuild(spark, scratch):
    hist_rows = []
    for k, opp_id in enumerate(("OPP-1", "OPP-2", "OPP-3")):
        for step, stage in enumerate((1, 2, 3, 2, 4)):
            hist_rows.append({"history_id": f"H{k}{step}", "opp_id": opp_id, "to_stage_num": stage,
                              "changed_at": dt.datetime(2026, 1, 1 + step * (k + 1), 9 + k, 0, 0),
                              "_synced_at": dt.datetime(2026, 1, 1 + step * (k + 1), 8, 0, 0)})
    history = frame(spark, "opp_stage_history", hist_rows)
    opps = frame(spark, "crm_opportunities", [
        opp("OPP-1", close_date=d("2026-02-20"), is_closed=True), opp("OPP-2", opp_name="b"), opp("OPP-3", opp_name="c"),
    ])
    out = f"{scratch}/spells"
    staged = cl.flag_opportunities(cl.dedupe_opportunities(opps))

    def rebuilt(rows):
        return sorted(tuple(r) for r in op.stage_spells(rows, staged).select(*inc.SPELL_COLUMNS).collect())

    inc.update_spell_batches(spark, history, opps, out, stop_after=3)
    partly = sorted(tuple(r) for r in inc.current_spells(spark, out).collect())
    reached = progress.committed(spark, f"{out}/_position")
    assert partly == rebuilt(history.filter(F.to_date("changed_at") <= F.lit(reached).cast("date")))
    inc.update_spell_batches(spark, history, opps, out)
    got = sorted(tuple(r) for r in inc.current_spells(spark, out).collect())
    assert got == rebuilt(history)


def test_a_spell_batch_reads_no_earlier_day(spark, scratch):
    rows = [{"history_id": f"H{n}", "opp_id": "OPP-1", "to_stage_num": stage, "changed_at": dt.datetime(2026, 1, 1 + n, 9)}
            for n, stage in enumerate((1, 2, 5, 3))]
    history, opps = frame(spark, "opp_stage_history", rows), frame(spark, "crm_opportunities", [opp("OPP-1")])
    out = f"{scratch}/spells"
    inc.update_spell_batches(spark, history, opps, out, stop_after=3)
    for folder in ("landed/batch_day=2026-01-01", "landed/batch_day=2026-01-02", "changes/batch_day=2026-01-02"):
        for file in pathlib.Path(out, folder).rglob("*.parquet"):
            file.write_bytes(b"unreadable on purpose")
    inc.update_spell_batches(spark, history, opps, out)
    assert progress.committed(spark, f"{out}/_position") == "2026-01-04"
