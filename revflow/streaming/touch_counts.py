"""Running touch counts per campaign and event day, from a stream of touches.

Re-delivered touches are dropped by event id.  Files may arrive in any order
and copies at any time, so neither the ids seen nor the counts are ever
evicted: the state grows with the number of touches, in the checkpoint folder.
Each micro-batch's updated counts are written under
its batch id (a replayed batch overwrites its own output), so a restart from
the checkpoint never double counts.  The final counts read the latest value
per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.sources import progress
from revflow.streaming.sources import stream_table

def touch_count_updates(touches: DataFrame) -> DataFrame:
    """Streaming plan: distinct touches per (event_day, campaign, contact)."""
    rows = touches.filter(F.col("event_at_utc").isNotNull()).select(
        "event_id", "hs_contact_id",
        F.to_date("event_at_utc").alias("event_day"),
        F.lower(F.trim("campaign")).alias("campaign"),
    )
    unique = rows.dropDuplicates(["event_id"])
    return unique.groupBy("event_day", "campaign", "hs_contact_id").agg(F.count(F.lit(1)).alias("touches"))


def run_touch_counts(
    spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None, max_batches: int | None = None
) -> None:
    """Run the stream over everything available in ``source`` (or at most
    ``max_batches`` micro-batches), checkpointing under ``out_dir``."""
    updates = touch_count_updates(stream_table(spark, source, "marketing_events", files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_dir}/updates/batch_id={batch_id}"
        )

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    if max_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive and (query.lastProgress is None or int(query.lastProgress["batchId"]) + 1 < max_batches):
            query.awaitTermination(0.2)
    finally:
        query.stop()


def touch_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final counts: the latest update of each (day, campaign, contact), summed."""
    if not progress.exists(spark, f"{out_dir}/updates"):
        return spark.createDataFrame([], "event_day date, campaign string, touches bigint, contacts bigint")
    log = spark.read.parquet(f"{out_dir}/updates")
    latest = log.groupBy("event_day", "campaign", "hs_contact_id").agg(F.max("touches").alias("touches"))
    return latest.groupBy("event_day", "campaign").agg(
        F.sum("touches").cast("long").alias("touches"), F.count(F.lit(1)).cast("long").alias("contacts")
    )
