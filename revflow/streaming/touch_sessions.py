"""Bursts of marketing touches per contact, from a stream of touches.

A burst, or session, is a run of touches each at most ``GAP_HOURS`` after the
one before.  Every micro-batch joins its touches to the sessions still open.  A
session closes once the newest touch seen is so far ahead that only a touch
later than ``LATENESS_HOURS`` could still extend it.  Touches that come after
their session closed are kept in a side table, and the result merges them in, so
that any order of arrival gives the same sessions.

Each batch writes under its batch id and reads only the open sessions that the
batch before it left.  A replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revflow.functions.dates import hour_index
from revflow.sources import progress
from revflow.streaming.sources import stream_table

GAP_HOURS = 7 * 24
LATENESS_HOURS = 3 * 24
SPANS = "hs_contact_id string, session_start timestamp_ntz, session_end timestamp_ntz, touches long"


def merge_spans(spans: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Join the spans of a contact that lie at most ``gap_hours`` apart.

    Spans that start in the same hour are joined first, so what is ordered per
    contact grows with the hours of its history, not with its touches.
    """
    gap = F.expr(f"INTERVAL {gap_hours} HOURS")
    joined = F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("touches").alias("touches")
    hours = spans.groupBy("hs_contact_id", hour_index("session_start").alias("hour")).agg(*joined)
    by_start = Window.partitionBy("hs_contact_id").orderBy("hour")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > reached + gap, F.lit(True))
    numbered = hours.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(by_start))
    return numbered.groupBy("hs_contact_id", "session").agg(*joined).drop("session")


def _batches(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.split("=")[1]) for name in progress.list_names(spark, folder) if name.startswith("batch_id="))


def _spans(spark: SparkSession, out_dir: str, batches: list[int], states: tuple[str, ...]) -> DataFrame:
    paths = [f"{out_dir}/sessions/batch_id={b}" for b in batches]
    if not paths:
        return spark.createDataFrame([], SPANS)
    return spark.read.schema(f"{SPANS}, state string").option("basePath", f"{out_dir}/sessions").parquet(*paths).filter(
        F.col("state").isin(*states)
    ).drop("state", "batch_id")


def apply_touches(spark: SparkSession, out_dir: str, batch_id: int, gap_hours: int = GAP_HOURS, lateness_hours: int = LATENESS_HOURS) -> None:
    """Take the touches written for ``batch_id`` into the sessions."""
    touches = spark.read.parquet(f"{out_dir}/touches/batch_id={batch_id}")
    before = [b for b in _batches(spark, f"{out_dir}/clock") if b < batch_id][-1:]
    clock = spark.read.parquet(f"{out_dir}/clock/batch_id={before[0]}").first()["newest"] if before else None
    newest = touches.agg(F.max("event_at_utc")).first()[0]
    newest = max((t for t in (clock, newest) if t is not None), default=None)
    wait = F.expr(f"INTERVAL {gap_hours + lateness_hours} HOURS")
    closed_before = lambda time: F.coalesce(F.col("session_end") < F.lit(time).cast("timestamp_ntz") - wait, F.lit(False))
    new = touches.select("hs_contact_id", F.col("event_at_utc").alias("session_start"), F.col("event_at_utc").alias("session_end"), F.lit(1).cast("long").alias("touches"))
    merged = merge_spans(_spans(spark, out_dir, before, ("open",)).unionByName(new), gap_hours)
    # Open sessions end after the former line, so one that ends before it consists of late touches alone.
    state = F.when(closed_before(clock), "late").when(closed_before(newest), "closed").otherwise("open")
    target = f"{out_dir}/sessions/batch_id={batch_id}"
    merged.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(target)
    late = _spans(spark, out_dir, [batch_id], ("late",)).drop("touches")
    touches.join(late, "hs_contact_id").filter("event_at_utc between session_start and session_end").select(*touches.columns).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/late_touches/batch_id={batch_id}")
    spark.createDataFrame([(newest,)], "newest timestamp_ntz").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/clock/batch_id={batch_id}")


def run_touch_sessions(
    spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None, max_batches: int | None = None
) -> None:
    """Run the stream over everything available in ``source`` (or at most ``max_batches`` micro-batches).

    Copies of a touch may come at any time, so the ids seen stay in the stream's state.
    """
    rows = stream_table(spark, source, "marketing_events", files_per_batch).filter("event_at_utc is not null")
    unique = rows.select("event_id", "hs_contact_id", "event_at_utc").dropDuplicates(["event_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/touches/batch_id={batch_id}")
        apply_touches(spark, out_dir, batch_id)

    writer = unique.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/checkpoint")
    if max_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive and (query.lastProgress is None or int(query.lastProgress["batchId"]) + 1 < max_batches):
            query.awaitTermination(0.2)
    finally:
        query.stop()


def touch_sessions_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions so far: the closed ones, those still open, and the late touches where they belong."""
    done = _batches(spark, f"{out_dir}/clock")
    settled = _spans(spark, out_dir, done, ("closed", "late"))
    return merge_spans(settled.unionByName(_spans(spark, out_dir, done[-1:], ("open",))))
