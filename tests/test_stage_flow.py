"""Stage counts over successive extracts of made-up leads."""

import datetime as dt

from revflow.config import ALL
from revflow.plans.stage_flow import apply_lead_extract, stage_flow
from revflow.sources import progress

T = dt.datetime(2026, 1, 1)
SCHEMA = "lead_id string, segment string, mql_at timestamp_ntz, sal_at timestamp_ntz, sql_at timestamp_ntz, opp_at timestamp_ntz, is_won boolean, is_closed boolean"
DAYS = [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)]
EXTRACTS = [
    [("a", "SMB", None, None, None, None, False, False), ("b", "SMB", T, None, None, None, False, False)],
    # a becomes an MQL, b changes its segment only, c is new and won at once
    [("a", "SMB", T, None, None, None, False, False), ("b", "Enterprise", T, None, None, None, False, False),
     ("c", "SMB", T, None, T, None, True, True)],
    # a is gone, b is lost
    [("b", "Enterprise", T, None, None, T, False, True), ("c", "SMB", T, None, T, None, True, True)],
]


def _flow(spark, base):
    return {(r.extract_date, r.segment, r.stage): (r.leads, r.moved_in, r.moved_out) for r in stage_flow(spark, base).collect()}


def test_moves_are_taken_off_the_old_stage(spark, scratch):
    base = f"{scratch}/flow"
    for day, rows in zip(DAYS, EXTRACTS):
        assert apply_lead_extract(spark.createDataFrame(rows, SCHEMA), day, base)
    got = _flow(spark, base)
    assert len(got) == 3 * 4 * 7
    moved = {k: v for k, v in got.items() if v != (0, 0, 0)}
    jan, feb, mar = DAYS
    assert moved == {
        (jan, "SMB", "New"): (1, 1, 0), (jan, "SMB", "MQL"): (1, 1, 0), (jan, ALL, "New"): (1, 1, 0), (jan, ALL, "MQL"): (1, 1, 0),
        (feb, "SMB", "New"): (0, 0, 1), (feb, "SMB", "MQL"): (1, 1, 1), (feb, "SMB", "Closed Won"): (1, 1, 0),
        (feb, "Enterprise", "MQL"): (1, 1, 0), (feb, ALL, "New"): (0, 0, 1), (feb, ALL, "MQL"): (2, 1, 0), (feb, ALL, "Closed Won"): (1, 1, 0),
        (mar, "SMB", "MQL"): (0, 0, 1), (mar, "SMB", "Closed Won"): (1, 0, 0), (mar, "Enterprise", "MQL"): (0, 0, 1),
        (mar, "Enterprise", "Closed Lost"): (1, 1, 0), (mar, ALL, "MQL"): (0, 0, 2), (mar, ALL, "Closed Won"): (1, 0, 0),
        (mar, ALL, "Closed Lost"): (1, 1, 0),
    }


def test_a_stop_and_a_second_delivery_count_nothing_twice(spark, scratch, monkeypatch):
    base = f"{scratch}/flow"
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in EXTRACTS]
    apply_lead_extract(frames[0], DAYS[0], base)
    with monkeypatch.context() as broken:  # the run ends after writing and before committing
        broken.setattr(progress, "commit", lambda *a: None)
        apply_lead_extract(frames[1], DAYS[1], base)
    assert {day for day, _, _ in _flow(spark, base)} == {DAYS[0]}
    assert apply_lead_extract(frames[1], DAYS[1], base)
    before = _flow(spark, base)
    assert not apply_lead_extract(frames[1], DAYS[1], base)
    assert _flow(spark, base) == before and before[DAYS[1], ALL, "MQL"] == (2, 1, 0)


def test_no_extract_gives_no_rows(spark, scratch):
    assert stage_flow(spark, f"{scratch}/none").count() == 0
