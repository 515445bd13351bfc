"""First MQL crossing per contact, from a stream of lead-score changes.

Per contact the stream's state keeps the earliest change time at or above the
threshold and when it arrived.  A contact is emitted once, as a ``crossing``, when its first such
change arrives.  If an earlier one arrives later, the new time is written as a
``correction``, apart from the crossings.  Each micro-batch writes under its
batch id, making replays after a restart idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.sources import progress
from revflow.streaming.sources import stream_table

EMITTED = "hs_contact_id string, mql_at timestamp_ntz, kind string"


def crossing_updates(scores: DataFrame, threshold: int) -> DataFrame:
    """New crossings, and earlier times found for known ones.

    Within a micro-batch the current time is constant, so it tells what this one brought.
    """
    reached = scores.filter((F.col("new_score") >= threshold) & F.col("changed_at").isNotNull())
    known = reached.select("hs_contact_id", "changed_at", F.current_timestamp().alias("arrived")).groupBy("hs_contact_id").agg(
        F.min(F.struct("changed_at", "arrived")).alias("first"), F.min("arrived").alias("since"), F.max("arrived").alias("until")
    )
    now = F.current_timestamp()
    kind = F.when((F.col("since") == now) & (F.col("until") == now), "crossing").otherwise("correction")
    return known.filter(F.col("first.arrived") == now).select("hs_contact_id", F.col("first.changed_at").alias("mql_at"), kind.alias("kind"))


def run_mql_crossing(
    spark: SparkSession, source: str, out_dir: str, threshold: int = 50,
    files_per_batch: int | None = None, max_batches: int | None = None,
) -> None:
    updates = crossing_updates(stream_table(spark, source, "lead_score_history", files_per_batch), threshold)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/emitted/batch_id={batch_id}")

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


def emitted_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the stream has written: one ``crossing`` per contact, and ``correction`` rows."""
    batches = [f"{out_dir}/emitted/{n}" for n in progress.list_names(spark, f"{out_dir}/emitted") if n.startswith("batch_id=")]
    if not batches:
        return spark.createDataFrame([], EMITTED)
    return spark.read.schema(EMITTED).option("basePath", f"{out_dir}/emitted").parquet(*batches).select("hs_contact_id", "mql_at", "kind")


def mql_crossing_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per contact: its earliest crossing seen on the stream."""
    return emitted_updates(spark, out_dir).groupBy("hs_contact_id").agg(F.min("mql_at").alias("mql_at"))
