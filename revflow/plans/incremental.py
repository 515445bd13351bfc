"""Incremental loads that apply a table's rows batch by batch.

Both jobs first land the extract once, partitioned by its batch day, so
each batch reads only its own partition.  After a batch is written, its day
is committed as the position; a run that
stops anywhere resumes after the last committed day, and rewriting a batch
only overwrites that batch's own output, so nothing is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.config import DEFAULT, SPELL_STAGES, FunnelConfig
from revflow.functions.frames import keep_first
from revflow.operators import cleaning as cl
from revflow.operators import opportunities as op
from revflow.sources import progress


UNDATED = "0001-01-01"


def _land_by_day(df: DataFrame, day: F.Column, path: str) -> None:
    """Write ``df`` partitioned by ``batch_day`` (done once per run; rerun replaces it).

    Rows without a day come first, in a batch of their own.
    """
    df.withColumn("batch_day", F.coalesce(day, F.lit(UNDATED).cast("date"))).write.mode("overwrite").partitionBy("batch_day").parquet(path)


def _batch_days(spark: SparkSession, landed: str) -> list[str]:
    """The batch days present, in order, from the landed folder names."""
    names = progress.list_names(spark, landed)
    return sorted(n.split("=", 1)[1] for n in names if n.startswith("batch_day="))


def _day_paths(base: str, days: list[str]) -> list[str]:
    return [f"{base}/batch_day={d}" for d in days]


def _read_days(spark: SparkSession, base: str, days: list[str]) -> DataFrame:
    """Read the given day folders directly (no discovery of the whole folder)."""
    return spark.read.option("basePath", base).parquet(*_day_paths(base, days))


def _pending(spark: SparkSession, days: list[str], position_path: str) -> list[str]:
    done = progress.committed(spark, position_path)
    return [d for d in days if done is None or d > done]


# ---- marketing touch merge ---------------------------------------------------------------

TOUCH_COLUMNS = ("event_id", "hs_contact_id", "event_type", "event_at_utc", "campaign", "_synced_at")


def merge_touch_batches(
    spark: SparkSession, events: DataFrame, out_dir: str, stop_after: int | None = None
) -> None:
    """Upsert touches into ``out_dir/target`` one sync day at a time.

    Each batch writes one row per event id, its latest sync, and reads nothing
    of earlier days: :func:`merged_touches` takes each id's latest version, so
    a new row replaces an older one by being there.
    ``stop_after`` stops after that many batches (a stop for testing resume).
    """
    landed, target, position = f"{out_dir}/landed", f"{out_dir}/target", f"{out_dir}/_position"
    if not progress.exists(spark, landed + "/_SUCCESS"):
        _land_by_day(events.select(*TOUCH_COLUMNS), F.to_date("_synced_at"), landed)
    for n, day in enumerate(_pending(spark, _batch_days(spark, landed), position)):
        if stop_after is not None and n >= stop_after:
            return
        batch = _read_days(spark, landed, [day]).select(*TOUCH_COLUMNS)
        latest = keep_first(batch, ["event_id"], [F.col("_synced_at").desc_nulls_last()])
        latest.write.mode("overwrite").parquet(f"{target}/batch_day={day}")
        progress.commit(spark, position, day)


def merged_touches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged table: one row per event id, its latest version."""
    target = _read_days(spark, f"{out_dir}/target", _batch_days(spark, f"{out_dir}/target"))
    latest = keep_first(target, ["event_id"], [F.col("_synced_at").desc_nulls_last(), F.col("batch_day").desc()])
    return latest.select(*TOUCH_COLUMNS)


# ---- incremental stage spells ----------------------------------------------------------------

SPELL_COLUMNS = ("opp_id", "history_id", "stage_num", "stage_name", "stage_entered_at", "stage_exited_at", "days_in_stage")


CHANGES = "history_id string, opp_id string, to_stage_num int, changed_at timestamp_ntz, close_date date, next_changed_at timestamp_ntz"


def _changes(spark: SparkSession, out_dir: str, days: list[str], state: str) -> DataFrame:
    if not days:
        return spark.createDataFrame([], CHANGES)
    base = f"{out_dir}/changes"
    stored = spark.read.schema(f"{CHANGES}, state string").option("basePath", base).parquet(*_day_paths(base, days))
    return stored.filter(F.col("state") == state).drop("state", "batch_day")


def update_spell_batches(
    spark: SparkSession,
    history: DataFrame,
    raw_opps: DataFrame,
    out_dir: str,
    stop_after: int | None = None,
) -> None:
    """Apply stage history one change day at a time.

    A batch needs its own day's rows and the changes still in force before it,
    one per open deal.  Changes that a later one has ended are written once and
    never read again until the spells are asked for, so the cost of a batch does
    not grow with the days before it.
    """
    landed, position = f"{out_dir}/landed", f"{out_dir}/_position"
    if not progress.exists(spark, landed + "/_SUCCESS"):
        deals = cl.flag_opportunities(cl.dedupe_opportunities(raw_opps)).select("opp_id", "close_date")
        dated = history.filter("changed_at is not null").select("history_id", "opp_id", "to_stage_num", "changed_at")
        _land_by_day(dated.join(deals, "opp_id"), F.to_date("changed_at"), landed)
    for n, day in enumerate(_pending(spark, _batch_days(spark, landed), position)):
        if stop_after is not None and n >= stop_after:
            return
        last = progress.committed(spark, position)
        in_force = _changes(spark, out_dir, [last] if last else [], "in_force").drop("next_changed_at")
        new = _read_days(spark, landed, [day]).select(*in_force.columns)
        changes = op.with_next_change(in_force.unionByName(new)).filter(F.col("to_stage_num").isin(*SPELL_STAGES))
        state = F.when(F.col("next_changed_at").isNull(), "in_force").otherwise("ended")
        changes.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(f"{out_dir}/changes/batch_day={day}")
        progress.commit(spark, position, day)


def current_spells(spark: SparkSession, out_dir: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """The spells of every deal as of the day committed last."""
    last = progress.committed(spark, f"{out_dir}/_position")
    days = [d for d in _batch_days(spark, f"{out_dir}/changes") if last is not None and d <= last]
    changes = _changes(spark, out_dir, days, "ended").unionByName(_changes(spark, out_dir, days[-1:], "in_force"))
    return op.spells_of_changes(changes, cfg).select(*SPELL_COLUMNS)
