"""Keep the number of leads per lifecycle stage current as full lead extracts arrive.

An extract is compared with where each lead stood at the extract before it.
Every lead that has moved is taken off its old stage and added to its new one,
so the counts follow from the counts before and the moves alone.  An extract
writes a folder of its own and is then committed: a run that stops before that
leaves nothing visible, and a committed extract is not counted again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.config import ALL, LEAD_STAGES, SEGMENTS
from revflow.functions.lookup import bounded_broadcast
from revflow.sources import progress

_STANDING = "lead_id string, segment string, stage string"
_FLOW = "extract_date date, segment string, stage string, leads long, moved_in long, moved_out long"


def standing_stage() -> Column:
    """The furthest stage that a lead of an extract has reached."""
    return (
        F.when(F.col("is_won"), "Closed Won")
        .when(F.col("is_closed"), "Closed Lost")
        .when(F.col("opp_at").isNotNull(), "Opportunity")
        .when(F.col("sql_at").isNotNull(), "SQL")
        .when(F.col("sal_at").isNotNull(), "SAL")
        .when(F.col("mql_at").isNotNull(), "MQL")
        .otherwise("New")
    )


def _moves(before: DataFrame, now: DataFrame) -> DataFrame:
    """Leads that came to and left each (segment, stage), segment 'All' included."""
    old = before.select("lead_id", F.struct("segment", "stage").alias("old"))
    new = now.select("lead_id", F.struct("segment", "stage").alias("new"))
    moved = old.join(new, "lead_id", "full").filter(~F.col("old").eqNullSafe(F.col("new")))

    def change(place: str, segment: Column, sign: int) -> Column:
        return F.when(F.col(place).isNotNull(), F.struct(segment.alias("segment"), F.col(f"{place}.stage").alias("stage"), F.lit(sign).alias("sign")))

    # A lead that only changes its segment does not move in the overall counts.
    overall = [F.when(~F.col("old.stage").eqNullSafe(F.col("new.stage")), change(p, F.lit(ALL), s)) for p, s in (("old", -1), ("new", 1))]
    signed = F.array(change("old", F.col("old.segment"), -1), change("new", F.col("new.segment"), 1), *overall)
    return moved.select(F.inline(F.array_compact(signed))).groupBy("segment", "stage").agg(
        F.count_if(F.col("sign") > 0).alias("moved_in"), F.count_if(F.col("sign") < 0).alias("moved_out")
    )


def apply_lead_extract(extract: DataFrame, day: dt.date, base: str) -> bool:
    """Apply the extract of ``day`` to the counts under ``base``.

    ``extract`` holds every lead known by then once: ``lead_id``, ``segment``,
    the times ``mql_at``, ``sal_at``, ``sql_at`` and ``opp_at``, and the state
    of its deal, ``is_won`` and ``is_closed``.  Leads that it lacks leave the
    counts.  Returns False, and changes nothing, if this or a later day has been
    applied before.
    """
    spark = extract.sparkSession
    last = progress.committed(spark, f"{base}/_position")
    if last is not None and day.isoformat() <= last:
        return False
    target = f"{base}/standing/day={day}"
    extract.select("lead_id", "segment", standing_stage().alias("stage")).write.mode("overwrite").parquet(target)
    before, counts = spark.createDataFrame([], _STANDING), spark.createDataFrame([], _FLOW)
    if last is not None:
        before = spark.read.schema(_STANDING).parquet(f"{base}/standing/day={last}")
        counts = spark.read.schema(_FLOW).parquet(f"{base}/flow/day={last}")
    places = spark.createDataFrame([(segment, stage) for segment in (ALL, *SEGMENTS) for stage in LEAD_STAGES], "segment string, stage string")
    moves = _moves(before, spark.read.schema(_STANDING).parquet(target))
    came, left = F.coalesce("moved_in", F.lit(0)), F.coalesce("moved_out", F.lit(0))
    flow = places.join(bounded_broadcast(counts.select("segment", "stage", "leads")), ["segment", "stage"], "left").join(
        moves, ["segment", "stage"], "left"
    ).select(
        F.lit(day).alias("extract_date"), "segment", "stage", (F.coalesce("leads", F.lit(0)) + came - left).alias("leads"),
        came.alias("moved_in"), left.alias("moved_out"),
    )
    flow.coalesce(1).write.mode("overwrite").parquet(f"{base}/flow/day={day}")
    progress.commit(spark, f"{base}/_position", day.isoformat())
    return True


def stage_flow(spark: SparkSession, base: str) -> DataFrame:
    """Leads, arrivals and departures per extract, segment and stage, up to the extract committed last."""
    last = progress.committed(spark, f"{base}/_position")
    if last is None:
        return spark.createDataFrame([], _FLOW)
    return spark.read.schema(_FLOW).parquet(f"{base}/flow").filter(F.col("extract_date") <= F.lit(last).cast("date")).select(
        "extract_date", "segment", "stage", "leads", "moved_in", "moved_out"
    )
