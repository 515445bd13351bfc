"""Alerts for MQLs that have waited longer than their segment's response limit.

Score changes and rep activities arrive as two streams.  The stream's state
keeps two times per lead: its first score at the threshold and its first
activity.  After every micro-batch the leads that changed, and those whose limit
had not run out before, are judged as of a given time.  What differs from the
alerts so far is written as a notice: ``raised``, ``changed`` (an answer came, or
an earlier time became known) or ``withdrawn`` (a timely activity arrived late).

A step writes folders of its own and is then committed.  A replayed batch
overwrites its own notices, so that a restart repeats none.  Each step reads the
notices so far, not the events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.config import DEFAULT, FunnelConfig
from revflow.functions.dates import midnight
from revflow.operators.leads import activity_times_utc, sla_limit
from revflow.sources import progress
from revflow.streaming.sources import stream_table

TIMES = "lead_id string, segment string, mql_at timestamp_ntz, touched_at timestamp_ntz"
NOTICES = "lead_id string, segment string, alert_at timestamp_ntz, answered_at timestamp_ntz, kind string"


def alert_time(mql_at: str, segment: str, cfg: FunnelConfig = DEFAULT) -> Column:
    """The first full minute by which the response limit has passed."""
    minutes = F.hour(mql_at) * 60 + F.minute(mql_at) + sla_limit(F.col(segment), cfg) + 1
    return F.timestamp_add("MINUTE", minutes, midnight(F.to_date(mql_at)))


def lead_times(scores: DataFrame, activities: DataFrame, leads: DataFrame, users: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Per lead, its first score at the threshold and its first activity in UTC.

    ``leads`` has ``lead_id``, ``segment``, ``hs_contact_id`` and ``sf_lead_id``;
    events of leads that it lacks are left out.
    """
    none = F.lit(None).cast("timestamp_ntz")
    reached = scores.filter((F.col("new_score") >= cfg.mql_threshold) & F.col("changed_at").isNotNull()).select(
        "hs_contact_id", F.col("changed_at").alias("mql_at"), none.alias("touched_at")
    )
    touched = activity_times_utc(activities, users).filter("activity_at_utc is not null").select(
        F.col("lead_id").alias("sf_lead_id"), none.alias("mql_at"), F.col("activity_at_utc").alias("touched_at")
    )
    events = [side.join(leads, key).select("lead_id", "segment", "mql_at", "touched_at") for side, key in ((reached, "hs_contact_id"), (touched, "sf_lead_id"))]
    return events[0].unionByName(events[1]).groupBy("lead_id", "segment").agg(F.min("mql_at").alias("mql_at"), F.min("touched_at").alias("touched_at"))


def _read_steps(spark: SparkSession, folder: str, steps: list[str], schema: str) -> DataFrame:
    if not steps:
        return spark.createDataFrame([], f"{schema}, step string")
    return spark.read.schema(f"{schema}, step string").option("basePath", folder).parquet(*[f"{folder}/step={s}" for s in steps])


def _steps(spark: SparkSession, out_dir: str) -> list[str]:
    """The committed steps in order; a step that stopped before its commit is not among them."""
    last = progress.committed(spark, f"{out_dir}/_position")
    names = (n.removeprefix("step=") for n in progress.list_names(spark, f"{out_dir}/notices") if n.startswith("step="))
    return sorted(n for n in names if last is not None and n <= last)


def _current(notices: DataFrame) -> DataFrame:
    """The alert of each lead by its latest notice."""
    latest = notices.groupBy("lead_id").agg(F.max_by(F.struct("segment", "alert_at", "answered_at", "kind"), "step").alias("latest"))
    return latest.select("lead_id", "latest.*").filter("kind <> 'withdrawn'").drop("kind")


def judge_leads(spark: SparkSession, changed: DataFrame, as_of: dt.datetime, out_dir: str, step: str, cfg: FunnelConfig = DEFAULT) -> None:
    """Write the notices that follow from ``changed`` lead times, and from the passing of time until ``as_of``."""
    before = [s for s in _steps(spark, out_dir) if s < step]
    waiting = _read_steps(spark, f"{out_dir}/waiting", before[-1:], TIMES).drop("step")
    known = changed.unionByName(waiting.join(changed, "lead_id", "left_anti")).withColumn("alert_at", alert_time("mql_at", "segment", cfg))
    untimely = F.col("alert_at").isNotNull() & F.coalesce(F.col("touched_at") >= F.col("alert_at"), F.lit(True))
    due = F.col("alert_at") <= F.lit(as_of).cast("timestamp_ntz")
    alerts = _current(_read_steps(spark, f"{out_dir}/notices", before, NOTICES))
    shown = alerts.select("lead_id", F.struct("alert_at", "answered_at").alias("old"))
    new = F.when(untimely & due, F.struct("alert_at", F.col("touched_at").alias("answered_at")))
    judged = known.withColumn("new", new).join(shown, "lead_id", "left").filter(~F.col("new").eqNullSafe(F.col("old")))
    kind = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    judged.select("lead_id", "segment", F.coalesce("new", "old").alias("alert"), kind.alias("kind")).select(
        "lead_id", "segment", "alert.alert_at", "alert.answered_at", "kind"
    ).write.mode("overwrite").parquet(f"{out_dir}/notices/step={step}")
    known.filter(untimely & ~due).drop("alert_at").write.mode("overwrite").parquet(f"{out_dir}/waiting/step={step}")
    progress.commit(spark, f"{out_dir}/_position", step)


def run_response_alerts(
    spark: SparkSession, scores: str, activities: str, leads: DataFrame, users: DataFrame, out_dir: str, as_of: dt.datetime,
    cfg: FunnelConfig = DEFAULT, files_per_batch: int | None = None,
) -> None:
    """Take in everything new at the two paths, then raise what is due at ``as_of``."""
    times = lead_times(
        stream_table(spark, scores, "lead_score_history", files_per_batch),
        stream_table(spark, activities, "crm_activities", files_per_batch), leads, users, cfg,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/times/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(target)
        judge_leads(spark, spark.read.schema(TIMES).parquet(target), as_of, out_dir, f"{batch_id:012d}.000000", cfg)

    writer = times.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    # Time has passed since the last batch even if nothing new came.
    if done := _steps(spark, out_dir):
        batch, _, pause = done[-1].partition(".")
        judge_leads(spark, spark.createDataFrame([], TIMES), as_of, out_dir, f"{batch}.{int(pause) + 1:06d}", cfg)


def alert_notices(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every notice written so far, with its step."""
    return _read_steps(spark, f"{out_dir}/notices", _steps(spark, out_dir), NOTICES)


def response_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts in force: one row per lead, with the time of its answer if there is one."""
    return _current(alert_notices(spark, out_dir)).select("lead_id", "segment", "alert_at", "answered_at")
