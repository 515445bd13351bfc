"""Leads: identity, lifecycle milestones, first rep touch, speed to lead, facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revflow.config import DEFAULT, LIFECYCLE_ORDER, FunnelConfig
from revflow.functions.dates import local_to_utc, minute_boundaries, month_start
from revflow.functions.frames import keep_first

LEAD_FACT_COLUMNS = (
    "lead_id", "sf_lead_id", "is_crosswalk_matched", "segment", "lead_source", "hs_lead_score",
    "created_at", "is_mql", "mql_at", "reached_sal", "reached_sql", "reached_opp", "opp_id",
    "is_won", "is_closed", "first_activity_at_utc", "response_minutes", "met_sla", "lifecycle_stage",
)

# Prefix that no real id carries; gives null join keys a unique stand-in.
_NULL_KEY_PREFIX = "\u0000"


def spread_null_key(key: Column, unique: Column) -> Column:
    """A join key whose nulls are replaced by distinct values that match nothing.

    Rows with a null key can never match, yet a shuffled join would still send
    them all to one task; replacing each null by a unique stand-in spreads
    them evenly.  The other side must drop keys starting with the prefix (see
    :func:`matchable`).
    """
    return F.coalesce(key, F.concat(F.lit(_NULL_KEY_PREFIX), unique))


def matchable(key: Column) -> Column:
    """Rows of a lookup side whose key can match a :func:`spread_null_key`."""
    return key.isNotNull() & ~key.startswith(_NULL_KEY_PREFIX)


def unify_leads(contacts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One lead per kept contact, with its CRM lead id when the crosswalk has one.

    ``contacts`` is the deduplicated contact table carrying ``segment`` and
    ``lead_source``; ``crosswalk`` is the cleaned crosswalk (blank ids null).
    """
    xw = crosswalk.select("hs_contact_id", "sf_lead_id")
    return contacts.join(xw, "hs_contact_id", "left").select(
        F.col("hs_contact_id").alias("lead_id"),
        "hs_contact_id",
        "sf_lead_id",
        F.col("sf_lead_id").isNotNull().alias("is_crosswalk_matched"),
        "segment",
        "lead_source",
        "hs_lead_score",
        "created_at",
        "is_internal",
    )


def first_threshold_crossing(scores: DataFrame, threshold: int) -> DataFrame:
    """Per contact, the earliest change that took its score to ``threshold``.

    A min aggregate, combined map-side, so a contact with many changes costs
    nothing extra; later drops do not undo the crossing.
    """
    return (
        scores.filter((F.col("new_score") >= threshold) & F.col("changed_at").isNotNull())
        .groupBy("hs_contact_id")
        .agg(F.min("changed_at").alias("mql_at"))
    )


def stage_order_of(stage: Column) -> Column:
    expr = None
    for name, order in LIFECYCLE_ORDER.items():
        cond = stage == name
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.cast("int")


def lifecycle_events(lifecycle: DataFrame, crossings: DataFrame) -> DataFrame:
    """Recorded New/SAL/SQL/Opportunity entries plus one score-based MQL entry.

    The marketing system's own MQL entries are replaced by the crossing of the
    canonical threshold; other labels are dropped; repeats stay.
    """
    recorded = lifecycle.filter(F.col("lifecycle_stage").isin("New", "SAL", "SQL", "Opportunity")).select(
        "hs_contact_id", "lifecycle_stage", "entered_at"
    )
    mql = crossings.select(
        "hs_contact_id", F.lit("MQL").alias("lifecycle_stage"), F.col("mql_at").alias("entered_at")
    )
    return recorded.unionByName(mql).withColumn("stage_order", stage_order_of(F.col("lifecycle_stage")))


def lead_milestones(events: DataFrame) -> DataFrame:
    """Per contact: reached flag and first time of MQL, SAL, SQL, Opportunity.

    One aggregate pass; stages are independent (SQL without SAL is possible).
    """
    stage = F.col("lifecycle_stage")
    aggs = []
    for name, flag, at in (
        ("MQL", "is_mql", "mql_at"),
        ("SAL", "reached_sal", "sal_at"),
        ("SQL", "reached_sql", "sql_at"),
        ("Opportunity", "reached_opp", "opp_at"),
    ):
        aggs.append(F.bool_or(stage == name).alias(flag))
        aggs.append(F.min(F.when(stage == name, F.col("entered_at"))).alias(at))
    return events.groupBy("hs_contact_id").agg(*aggs)


def activity_times_utc(activities: DataFrame, users: DataFrame) -> DataFrame:
    """Rep activities with the owner's zone and the UTC time of the local stamp.

    ``users`` is the rep roster, hinted for broadcast by callers that checked
    its size.  Unknown owners give a null zone and a null UTC time.
    """
    zones = users.select(F.col("user_id").alias("owner_id"), "timezone")
    return activities.join(zones, "owner_id", "left").select(
        "activity_id", "lead_id", "owner_id", "activity_type", "timezone", "activity_at",
        local_to_utc(F.col("activity_at"), F.col("timezone")).alias("activity_at_utc"),
    )


def first_touch(activity_utc: DataFrame) -> DataFrame:
    """Per CRM lead, the earliest activity in UTC and its owner.

    Activities without a UTC time rank last; ties go to the lowest activity id.
    """
    kept = keep_first(
        activity_utc,
        ["lead_id"],
        [F.col("activity_at_utc").asc_nulls_last(), F.col("activity_id").asc_nulls_last()],
    )
    return kept.select(
        "lead_id",
        F.col("activity_id").alias("first_activity_id"),
        F.col("activity_at_utc").alias("first_activity_at_utc"),
        F.col("owner_id").alias("first_activity_owner_id"),
    )


def attach_first_touch(leads: DataFrame, touches: DataFrame, cols: tuple[str, ...] = ("first_activity_at_utc",)) -> DataFrame:
    """Left-join first touches on the lead's CRM id, spreading null ids."""
    right = touches.filter(matchable(F.col("lead_id"))).select(
        F.col("lead_id").alias("_touch_key"), *cols
    )
    keyed = leads.withColumn("_touch_key", spread_null_key(F.col("sf_lead_id"), F.col("lead_id")))
    return keyed.join(right, "_touch_key", "left").drop("_touch_key")


def sla_limit(segment: Column, cfg: FunnelConfig = DEFAULT) -> Column:
    expr = None
    for seg, minutes in cfg.sla_minutes.items():
        cond = segment == seg
        expr = F.when(cond, F.lit(minutes)) if expr is None else expr.when(cond, F.lit(minutes))
    return expr.cast("int")


def with_response(df: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Add ``response_minutes`` and ``met_sla`` from ``mql_at``,
    ``first_activity_at_utc`` and ``segment``.

    Minutes count minute marks crossed (negative when the touch came first).
    ``met_sla`` is null without a touch, true within the segment's limit, and
    false otherwise, including a touched lead that never became an MQL.
    """
    resp = minute_boundaries("mql_at", "first_activity_at_utc")
    return df.withColumn("response_minutes", resp).withColumn(
        "met_sla",
        F.when(
            F.col("first_activity_at_utc").isNotNull(),
            F.coalesce(F.col("response_minutes") <= sla_limit(F.col("segment"), cfg), F.lit(False)),
        ),
    )


def speed_to_lead(leads: DataFrame, milestones: DataFrame, touches: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Per lead: MQL time, first touch, response minutes and SLA outcome."""
    base = leads.join(milestones.select("hs_contact_id", "mql_at"), "hs_contact_id", "left")
    return with_response(attach_first_touch(base, touches), cfg).select(
        "lead_id", "segment", "mql_at", "first_activity_at_utc", "response_minutes", "met_sla"
    )


def lead_deal(opp_fact: DataFrame) -> DataFrame:
    """One deal per source contact: won first, then open, then lost, then lowest id."""
    deals = opp_fact.filter(F.col("source_hs_contact_id").isNotNull()).select(
        "source_hs_contact_id", "opp_id", "is_won", "is_closed", "close_date"
    )
    priority = F.when(F.col("is_won"), 0).when(~F.col("is_closed"), 1).otherwise(2)
    return keep_first(deals, ["source_hs_contact_id"], [priority.asc(), F.col("opp_id").asc()])


def lead_fact(
    leads: DataFrame,
    milestones: DataFrame,
    touches: DataFrame,
    opp_fact: DataFrame,
    cfg: FunnelConfig = DEFAULT,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """The lead fact: one row per non-internal lead.

    Milestones are aggregated before the join, a lead gets at most one deal
    (so the fact stays one row per lead), and null CRM ids are spread before
    the touch join.  ``extra`` keeps additional columns (``sal_at``,
    ``sql_at``, ``opp_at``, ``close_date``, ``first_activity_owner_id``) for
    downstream marts.
    """
    ms = milestones.select(
        "hs_contact_id", "is_mql", "mql_at", "reached_sal", "sal_at", "reached_sql", "sql_at",
        "reached_opp", "opp_at",
    )
    deal = lead_deal(opp_fact).withColumnRenamed("source_hs_contact_id", "hs_contact_id")
    base = (
        leads.filter(~F.col("is_internal"))
        .join(ms, "hs_contact_id", "left")
        .join(deal, "hs_contact_id", "left")
    )
    touch_cols = ("first_activity_at_utc", "first_activity_owner_id")
    joined = attach_first_touch(base, touches, touch_cols)
    filled = joined.withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("is_mql", "reached_sal", "reached_sql", "reached_opp", "is_won", "is_closed")}
    )
    stage = (
        F.when(F.col("is_won"), F.lit("Closed Won"))
        .when(F.col("is_closed"), F.lit("Closed Lost"))
        .when(F.col("opp_at").isNotNull(), F.lit("Opportunity"))
        .when(F.col("sql_at").isNotNull(), F.lit("SQL"))
        .when(F.col("sal_at").isNotNull(), F.lit("SAL"))
        .when(F.col("is_mql"), F.lit("MQL"))
        .otherwise(F.lit("New"))
    )
    out = with_response(filled, cfg).withColumn("lifecycle_stage", stage)
    return out.select(*LEAD_FACT_COLUMNS, *extra)


def mql_fact(lead_fact_df: DataFrame) -> DataFrame:
    """Leads that became MQLs, with their cohort month."""
    return lead_fact_df.filter(F.col("is_mql")).select(
        F.col("lead_id").alias("mql_event_id"), "lead_id", "segment", "lead_source", "mql_at",
        month_start("mql_at").alias("cohort_month"),
    )
