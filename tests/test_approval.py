"""An approved run is stored, and later runs are held against it."""

from revflow.plans.approval import approve_run, approved_values, kpi_drift


def run(spark, **values):
    rows = [(name, "window", "All", value) for name, value in values.items()] + [("win_rate", "window", "SMB", 9.0), ("mql_volume", "month", "All", 1.0)]
    return spark.createDataFrame(rows, "metric_name string, grain string, segment string, value double")


def test_shifts_are_told_from_the_stored_run(spark, scratch):
    base = f"{scratch}/approved"
    first = run(spark, win_rate=0.30, mql_volume=100.0, sla_compliance=0.5)
    assert approved_values(spark, base).count() == 0
    approve_run(first, base)
    later = run(spark, win_rate=0.31, mql_volume=100.02, sal_to_sql_rate=0.4)
    status = {r["metric_name"]: r["status"] for r in kpi_drift(later, base).collect()}
    assert len(status) == 9
    assert {name for name, s in status.items() if s == "shifted"} == {"mql_volume", "sla_compliance", "sal_to_sql_rate"}
    approve_run(later, base)
    assert {r["status"] for r in kpi_drift(later, base).collect()} == {"same"}
