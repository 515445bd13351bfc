"""Staging: cleaning, deduplication and conforming of the raw extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revflow.config import DEFAULT, LEAD_SOURCE_SYNONYMS, DEFAULT_LEAD_SOURCE, NET_NEW_TYPE, BASE_CURRENCY, FunnelConfig
from revflow.functions.frames import keep_first


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null; spaces are kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != "", col)


def trimmed_label(c: Column | str) -> Column:
    """Outer spaces removed, empty as null."""
    col = F.col(c) if isinstance(c, str) else c
    return blank_to_null(F.trim(col))


def dedupe_opportunities(raw_opps: DataFrame) -> DataFrame:
    """One deal per (account, deal name, created date): the lowest ``opp_id``.

    The survivor keeps all its own values, even a null amount whose dropped
    copy had one.
    """
    return keep_first(
        raw_opps, ["account_id", "opp_name", "created_date"], [F.col("opp_id").asc()]
    )


def dedupe_contacts(raw_contacts: DataFrame) -> DataFrame:
    """One contact per lower-cased email, the earliest created (then lowest id).

    Emails are not trimmed.  A contact without an email is its own group, so
    the null emails never pile into one partition.  The kept email is lower
    case and a null ``is_internal`` becomes false.
    """
    email_key = F.lower(F.col("email"))
    loner = F.when(F.col("email").isNull(), F.col("hs_contact_id"))
    kept = keep_first(
        raw_contacts,
        [email_key, loner],
        [F.col("created_at").asc_nulls_last(), F.col("hs_contact_id").asc()],
    )
    return kept.withColumns(
        {"email": F.lower("email"), "is_internal": F.coalesce("is_internal", F.lit(False))}
    )


def resolve_segment(
    df: DataFrame,
    label_col: str,
    segment_map: DataFrame,
    fallback: Column | None = None,
    out_col: str = "segment",
    broadcast_map: bool = True,
) -> DataFrame:
    """Add ``out_col``: the trimmed label's exact, case-sensitive match in the
    segment map, else ``fallback`` (the configured default segment).

    The map is a fixed list of labels; callers that cannot vouch for its size
    pass ``broadcast_map=False`` and let the planner choose the join."""
    lookup = segment_map.select(
        F.col("segment_raw").alias("_seg_label"), F.col("segment_canonical").alias("_seg_canon")
    )
    keyed = df.withColumn("_seg_label", trimmed_label(label_col))
    joined = keyed.join(F.broadcast(lookup) if broadcast_map else lookup, "_seg_label", "left")
    fb = fallback if fallback is not None else F.lit(DEFAULT.default_segment)
    return joined.withColumn(out_col, F.coalesce(F.col("_seg_canon"), fb)).drop(
        "_seg_label", "_seg_canon"
    )


def contact_segments(contacts: DataFrame, segment_map: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Contacts with ``segment`` resolved from ``segment_raw_hs`` (default SMB)."""
    return resolve_segment(contacts, "segment_raw_hs", segment_map, F.lit(cfg.default_segment))


def employee_band(employees: Column, cfg: FunnelConfig = DEFAULT) -> Column:
    """Segment implied by head count; an unknown head count counts as large."""
    return (
        F.when(employees < cfg.smb_max_employees, F.lit("SMB"))
        .when(employees < cfg.mid_market_max_employees, F.lit("Mid-Market"))
        .otherwise(F.lit("Enterprise"))
    )


def clean_accounts(raw_accounts: DataFrame, segment_map: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Accounts with a resolved segment (lookup, else employee bands), the
    trimmed raw label, and ``is_test`` defaulted to false."""
    resolved = resolve_segment(
        raw_accounts, "segment_raw", segment_map, employee_band(F.col("employee_count"), cfg)
    )
    return resolved.withColumns(
        {
            "segment_raw": trimmed_label("segment_raw"),
            "is_test": F.coalesce("is_test", F.lit(False)),
        }
    ).select(
        "account_id", "account_name", "segment_raw", "segment", "industry", "country",
        "employee_count", "created_date", "is_test", "_synced_at",
    )


def lead_source_of(label: Column | str) -> Column:
    """Canonical lead source of a free-form label (case and outer spaces ignored)."""
    x = F.lower(F.trim(F.col(label) if isinstance(label, str) else label))
    expr = None
    for canonical, synonyms in LEAD_SOURCE_SYNONYMS.items():
        cond = x.isin(*synonyms)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr.otherwise(F.lit(DEFAULT_LEAD_SOURCE))


def normalize_lead_source(df: DataFrame, col: str = "lead_source_hs", out_col: str = "lead_source") -> DataFrame:
    return df.withColumn(out_col, lead_source_of(col))


def flag_opportunities(deduped: DataFrame) -> DataFrame:
    """Staged deals: blank ids to null, null booleans to false, quality flags."""
    blanked = deduped.withColumns(
        {c: blank_to_null(c) for c in ("owner_id", "lead_source", "source_hs_contact_id", "source_sf_lead_id")}
    )
    filled = blanked.withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("is_partner_sourced", "is_won", "is_closed", "is_test")}
    )
    amount = F.col("opp_amount")
    return filled.withColumns(
        {
            "is_renewal_or_expansion": F.col("opp_type") != NET_NEW_TYPE,
            "is_orphaned": F.col("owner_id").isNull(),
            "has_null_amount": amount.isNull(),
            "has_zero_or_null_amount": amount.isNull() | (amount == 0),
            "is_non_usd": F.col("currency") != BASE_CURRENCY,
            "synced_at": F.col("_synced_at"),
        }
    ).drop("_synced_at")


def clean_users(raw_users: DataFrame, segment_map: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Reps with a resolved segment (default SMB) and ``is_active`` defaulted to false."""
    resolved = resolve_segment(raw_users, "segment_raw", segment_map, F.lit(cfg.default_segment))
    return resolved.withColumn("is_active", F.coalesce("is_active", F.lit(False))).select(
        "user_id", "full_name", "email", "role", "segment", "timezone", "is_active", "_synced_at"
    )


def clean_crosswalk(raw_crosswalk: DataFrame) -> DataFrame:
    """Contact → CRM lead id, blank ids as null, with ``is_unmatched``."""
    return raw_crosswalk.select(
        "hs_contact_id",
        blank_to_null("sf_lead_id").alias("sf_lead_id"),
        "match_confidence",
    ).withColumn("is_unmatched", F.col("sf_lead_id").isNull())


def flag_late_arriving(history: DataFrame) -> DataFrame:
    """Stage history with ``is_late_arriving`` (changed after it was synced)."""
    return history.select(
        "history_id", "opp_id", "from_stage_num", "to_stage_num", "changed_at", "changed_by",
        F.col("_synced_at").alias("synced_at"),
        (F.col("changed_at") > F.col("_synced_at")).alias("is_late_arriving"),
    )


def staged_activities(raw_activities: DataFrame) -> DataFrame:
    return raw_activities.select(
        "activity_id", "lead_id", "owner_id", "activity_type",
        F.col("activity_at").alias("activity_at_local"), F.col("_synced_at").alias("synced_at"),
    )


def staged_marketing_events(raw_events: DataFrame) -> DataFrame:
    return raw_events.select(
        "event_id", "hs_contact_id", "event_type", "event_at_utc", "campaign",
        F.col("_synced_at").alias("synced_at"),
    )


def staged_score_history(raw_scores: DataFrame) -> DataFrame:
    return raw_scores.select(
        "score_event_id", "hs_contact_id", "old_score", "new_score", "changed_at",
        F.col("_synced_at").alias("synced_at"),
    )


def staged_lifecycle_history(raw_lifecycle: DataFrame) -> DataFrame:
    return raw_lifecycle.select("hs_contact_id", "lifecycle_stage", "entered_at")


def conform_event_tables(
    activities: DataFrame, events: DataFrame, scores: DataFrame, lifecycle: DataFrame
) -> DataFrame:
    """The four staged event tables as one long table tagged by ``source_table``."""
    a = staged_activities(activities).select(
        F.lit("crm_activities").alias("source_table"), F.col("activity_id").alias("row_id"),
        F.col("lead_id").alias("contact_ref"), F.col("activity_type").alias("kind"),
        F.col("activity_at_local").alias("at"), "synced_at",
    )
    e = staged_marketing_events(events).select(
        F.lit("marketing_events").alias("source_table"), F.col("event_id").alias("row_id"),
        F.col("hs_contact_id").alias("contact_ref"), F.col("event_type").alias("kind"),
        F.col("event_at_utc").alias("at"), "synced_at",
    )
    s = staged_score_history(scores).select(
        F.lit("lead_score_history").alias("source_table"), F.col("score_event_id").alias("row_id"),
        F.col("hs_contact_id").alias("contact_ref"), F.lit("score").alias("kind"),
        F.col("changed_at").alias("at"), "synced_at",
    )
    life = staged_lifecycle_history(lifecycle).select(
        F.lit("lifecycle_history").alias("source_table"), F.lit(None).cast("string").alias("row_id"),
        F.col("hs_contact_id").alias("contact_ref"), F.col("lifecycle_stage").alias("kind"),
        F.col("entered_at").alias("at"), F.lit(None).cast("timestamp_ntz").alias("synced_at"),
    )
    return a.unionByName(e).unionByName(s).unionByName(life)


def conformed_dimensions(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Account and rep dimensions in one table tagged by ``dim``; nothing dropped."""
    acc = accounts.select(
        F.lit("account").alias("dim"), F.col("account_id").alias("member_id"),
        F.col("account_name").alias("name"), "segment", F.col("is_test").alias("is_flagged"),
    )
    usr = users.select(
        F.lit("user").alias("dim"), F.col("user_id").alias("member_id"),
        F.col("full_name").alias("name"), "segment", (~F.col("is_active")).alias("is_flagged"),
    )
    return acc.unionByName(usr)


def date_spine(first_day: Column, end_day: Column, spark_frame: DataFrame) -> DataFrame:
    """A day dimension from ``first_day`` up to, not including, ``end_day``.

    ``spark_frame`` is a one-row frame holding both bounds (usually derived
    from the data's own date range).  Columns: date_day, year, month,
    month_start, quarter, year_quarter (calendar quarters).
    """
    days = spark_frame.select(
        F.explode(F.sequence(first_day, F.date_sub(end_day, 1))).alias("date_day")
    )
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.trunc("date_day", "month").alias("month_start"),
        F.quarter("date_day").alias("quarter"),
        F.concat(F.year("date_day").cast("string"), F.lit("-Q"), F.quarter("date_day").cast("string")).alias(
            "year_quarter"
        ),
    )
