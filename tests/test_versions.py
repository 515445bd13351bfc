"""Deal versions across extracts, with repeats and a stop in between."""

import datetime as dt

from revflow.plans import versions
from revflow.sources import progress


def test_versions_survive_repeats_and_stops(spark, scratch, monkeypatch):
    days = [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]
    extracts = [[("A", 1), ("B", 2)], [("A", 2), ("B", 2)], [("A", 1), ("C", None)], [("A", 1), ("B", 3), ("C", None)]]
    frames = [spark.createDataFrame(rows, "opp_id string, stage_num int") for rows in extracts]
    base = f"{scratch}/deals"
    assert versions.apply_extract(frames[0], days[0], base)
    with monkeypatch.context() as stopped:
        stopped.setattr(progress, "commit", lambda *a: None)  # written, but stopped before the commit
        versions.apply_extract(frames[1], days[1], base)
    assert versions.deal_versions(spark, base).count() == 2
    for frame, day in zip(frames[1:], days[1:], strict=True):
        assert versions.apply_extract(frame, day, base)
        assert not versions.apply_extract(frame, day, base)
    got = sorted((tuple(r) for r in versions.deal_versions(spark, base).collect()), key=lambda r: r[:2])
    assert got == [
        ("A", days[0], days[1], 1), ("A", days[1], days[2], 2), ("A", days[2], None, 1),
        ("B", days[0], days[3], 2), ("B", days[3], None, 3), ("C", days[2], None, None),
    ]
