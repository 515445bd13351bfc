"""Deals: enrichment, the net-new pipeline flag, the deal fact and stage spells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revflow.config import DEFAULT, NET_NEW_TYPE, BASE_CURRENCY, OPP_STAGE_NAMES, SPELL_STAGES, FunnelConfig
from revflow.functions.dates import day_boundaries, hour_index, midnight, month_start
from revflow.functions.frames import next_in_group

OPPORTUNITY_FACT_COLUMNS = (
    "opp_id", "account_id", "segment", "owner_id", "owner_role", "opp_stage_num", "opp_amount",
    "currency", "opp_type", "lead_source", "is_partner_sourced", "is_renewal_or_expansion",
    "is_net_new_pipeline", "has_zero_or_null_amount", "is_non_usd", "created_date",
    "created_month", "close_date", "close_month", "is_won", "is_closed", "sales_cycle_days",
    "source_hs_contact_id",
)


def net_new_pipeline_flag() -> Column:
    """Governed net-new pipeline: New Business, not partner-sourced, a positive
    USD amount, not a test deal, stage 1 or later (lost deals count).  Never
    null: a missing amount, currency or stage gives false."""
    cond = (
        (F.col("opp_type") == NET_NEW_TYPE)
        & ~F.col("is_partner_sourced")
        & (F.coalesce(F.col("opp_amount"), F.lit(0)) > 0)
        & (F.col("currency") == BASE_CURRENCY)
        & ~F.col("is_test")
        & (F.col("opp_stage_num") >= 1)
    )
    return F.coalesce(cond, F.lit(False))


def enrich_opportunities(staged: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Staged deals with the account's segment, the owner's role and activity,
    created and close months, and the net-new flag.

    Accounts grow with the data and are joined by shuffle (or broadcast by the
    planner when small); ``users`` is the rep roster, which callers hint for
    broadcast after checking its size.
    """
    acc = accounts.select("account_id", "segment")
    reps = users.select(
        F.col("user_id").alias("owner_id"), F.col("role").alias("owner_role"),
        F.col("is_active").alias("_owner_active"),
    )
    return (
        staged.join(acc, "account_id", "left")
        .join(reps, "owner_id", "left")
        .withColumns(
            {
                "owner_is_active": F.coalesce("_owner_active", F.lit(False)),
                "created_month": month_start("created_date"),
                "close_month": month_start("close_date"),
                "is_net_new_pipeline": net_new_pipeline_flag(),
            }
        )
        .drop("_owner_active")
    )


def opportunity_fact(enriched: DataFrame) -> DataFrame:
    """The deal fact: no test deals, no null amounts ($0 and non-USD stay),
    with sales-cycle days for won deals."""
    return (
        enriched.filter(~F.col("is_test") & F.col("opp_amount").isNotNull())
        .withColumns(
            {
                "is_net_new_pipeline": F.coalesce("is_net_new_pipeline", F.lit(False)),
                "sales_cycle_days": F.when(
                    F.col("is_won"), F.datediff("close_date", "created_date")
                ).cast("int"),
            }
        )
        .select(*OPPORTUNITY_FACT_COLUMNS)
    )


def stage_name_of(stage_num: Column) -> Column:
    expr = None
    for num, name in OPP_STAGE_NAMES.items():
        cond = stage_num == num
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_next_change(history: DataFrame) -> DataFrame:
    """Stage changes with the time of the deal's next one (by ``changed_at`` then ``history_id``), null for its last."""
    return next_in_group(history, ["opp_id"], ["changed_at", "history_id"], hour_index("changed_at"), ["changed_at"])


def spells_of_changes(changes: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Spells from changes that carry ``next_changed_at`` and their deal's ``close_date``."""
    exited = F.coalesce(
        F.col("next_changed_at"), midnight("close_date"), F.lit(cfg.anchor_ts).cast("timestamp_ntz")
    )
    return (
        changes.filter(F.col("to_stage_num").isin(*SPELL_STAGES))
        .select(
            "history_id",
            "opp_id",
            F.col("to_stage_num").alias("stage_num"),
            stage_name_of(F.col("to_stage_num")).alias("stage_name"),
            F.col("changed_at").alias("stage_entered_at"),
            exited.alias("stage_exited_at"),
        )
        .withColumn(
            "days_in_stage",
            F.greatest(F.lit(0).cast("long"), day_boundaries("stage_entered_at", "stage_exited_at")),
        )
    )


def stage_spells(history: DataFrame, staged_opps: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Time in each open sales stage.

    Each history row opens a spell that ends at the deal's next change (by
    ``changed_at`` then ``history_id``), else at midnight of the close date,
    else at the anchor.  Only stages 1-4 of deals that exist are kept, and
    only after the successor is found, so a change into a closed stage still
    ends the spell before it.  ``days_in_stage`` counts midnights crossed,
    never below zero.  Late rows count; re-entries give several spells.
    """
    h = history.select("history_id", "opp_id", "to_stage_num", "changed_at").filter(
        F.col("opp_id").isNotNull() & F.col("changed_at").isNotNull()
    )
    changes = with_next_change(h).filter(F.col("to_stage_num").isin(*SPELL_STAGES))
    return spells_of_changes(changes.join(staged_opps.select("opp_id", "close_date"), "opp_id", "inner"), cfg)


def opportunity_stage_fact(spells: DataFrame, opp_fact: DataFrame) -> DataFrame:
    """Spells of deals in the deal fact, with the deal's segment and type."""
    deals = opp_fact.select("opp_id", "segment", "opp_type")
    return spells.join(deals, "opp_id", "inner").select(
        "history_id", "opp_id", "segment", "opp_type", "stage_num", "stage_name",
        "stage_entered_at", "stage_exited_at", "days_in_stage",
    )
