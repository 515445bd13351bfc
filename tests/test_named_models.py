"""Every published model can be read by its name alone."""
from revflow.plans import jobs
from revflow.testing.compare import diff_rows


def test_models_read_by_name_equal_their_jobs(spark, data_dir):
    root = f"{data_dir}/odd"
    listed = {r.model_name: r for r in jobs.publish_named_models(spark, root).collect()}
    assert [sum(r.kind == kind for r in listed.values()) for kind in ("view", "table")] == [15, 16]
    assert listed["staged_marketing_events"].row_count == spark.read.parquet(f"{root}/marketing_events.parquet").count()
    for name in ("flag_opportunities", "lead_fact", "funnel_conversion"):
        rows = [tuple(r) for r in spark.table(name).collect()]
        assert len(rows) == listed[name].row_count
        only_named, only_job = diff_rows(rows, [tuple(r) for r in getattr(jobs, name)(spark, root).collect()])
        assert not only_named and not only_job
