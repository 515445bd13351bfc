"""Keep every version of a deal across successive full extracts.

Each extract is compared with the current versions only.  It writes the
versions that it ended and the new state of the current ones into a folder of
its own, and is then committed.  A run that stops before that leaves nothing
visible, and a committed extract is not applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.sources import progress

_SCHEMA = "opp_id string, valid_from date, valid_to date, stage_num int, extract_day date, is_current boolean"


def _stored(spark: SparkSession, base: str) -> DataFrame:
    if not progress.exists(spark, f"{base}/versions"):
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(f"{base}/versions")


def apply_extract(extract: DataFrame, day: dt.date, base: str) -> bool:
    """Apply the extract (``opp_id``, ``stage_num``) of ``day`` to the versions under ``base``.

    A deal gets a new version when it is new or its stage has changed.  Deals
    that the extract lacks keep their current version.  Returns False, and
    changes nothing, if this or a later day has been applied before.
    """
    spark = extract.sparkSession
    last = progress.committed(spark, f"{base}/_position")
    if last is not None and day.isoformat() <= last:
        return False
    before = _stored(spark, base).filter(F.col("is_current") & (F.col("extract_day") == F.lit(last).cast("date")))
    before = before.select("opp_id", "valid_from", F.col("stage_num").alias("stage_before"))
    now = extract.groupBy("opp_id").agg(F.max("stage_num").cast("int").alias("stage_num"), F.lit(True).alias("delivered"))
    known, today = F.col("valid_from").isNotNull(), F.lit(day)
    changed = known & F.col("delivered").isNotNull() & ~F.col("stage_num").eqNullSafe(F.col("stage_before"))
    kept = known & ~changed

    def version(start: F.Column, end: F.Column, stage: F.Column, current: bool) -> F.Column:
        return F.struct(
            start.alias("valid_from"), end.cast("date").alias("valid_to"), stage.alias("stage_num"), F.lit(current).alias("is_current")
        )

    ended = F.when(changed, version(F.col("valid_from"), today, F.col("stage_before"), False))
    current = version(
        F.when(kept, F.col("valid_from")).otherwise(today), F.lit(None),
        F.when(kept, F.col("stage_before")).otherwise(F.col("stage_num")), True,
    )
    versions = now.join(before, "opp_id", "full").select("opp_id", F.inline(F.array_compact(F.array(ended, current))))
    versions.write.mode("overwrite").partitionBy("is_current").parquet(f"{base}/versions/extract_day={day}")
    progress.commit(spark, f"{base}/_position", day.isoformat())
    return True


def deal_versions(spark: SparkSession, base: str) -> DataFrame:
    """All versions as of the extract committed last; ``valid_to`` is null for current ones."""
    last = F.lit(progress.committed(spark, f"{base}/_position")).cast("date")
    shown = F.when(F.col("is_current"), F.col("extract_day") == last).otherwise(F.col("extract_day") <= last)
    return _stored(spark, base).filter(shown).select("opp_id", "valid_from", "valid_to", "stage_num")
