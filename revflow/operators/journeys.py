"""What the order of marketing touches before a deal says about winning it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revflow.session import written_copy


def closed_journeys(touches: DataFrame, opp_fact: DataFrame) -> DataFrame:
    """The attribution touches of closed deals, with ``is_won``."""
    won = F.coalesce("is_won", F.lit(False))
    closed = opp_fact.filter(won | F.coalesce("is_closed", F.lit(False))).select("opp_id", won.alias("is_won"))
    return touches.join(closed, "opp_id")


def removal_effect_attribution(journeys: DataFrame) -> DataFrame:
    """Credit for the won amount by how much less would be won without each campaign.

    Journeys are steps of an absorbing Markov chain from a common start over
    campaigns to won or lost.  The steps are counted by Spark; only the matrix
    of campaigns is solved on the driver.  Leading all steps into a campaign to
    ``lost`` takes from the chance of winning just the chance of ever reaching
    the campaign times that of winning from there, so one inverse serves all.
    """
    steps = written_copy(journeys.select("opp_id", "touch_rank", "campaign", "is_won", "opp_amount"), "journeys")
    after = steps.select("opp_id", (F.col("touch_rank") - 1).alias("touch_rank"), F.struct("campaign").alias("to"))
    place = F.struct("campaign")
    onward = steps.select("opp_id", "touch_rank", "is_won", place.alias("from")).join(after, ["opp_id", "touch_rank"], "left")
    begun = steps.filter("touch_rank = 1").select(F.lit(None).cast("struct<campaign:string>").alias("from"), place.alias("to"), "is_won")
    moves = onward.select("from", "to", "is_won").unionByName(begun).groupBy("from", "to", F.when(F.col("to").isNull(), F.col("is_won")).alias("end"))
    counted = moves.count().collect()  # one row per pair of campaigns

    seen = {r["campaign"]: r["journeys"] for r in steps.groupBy("campaign").agg(F.count_distinct("opp_id").alias("journeys")).collect()}
    amount = steps.filter("touch_rank = 1 and is_won").agg(F.sum("opp_amount")).first()[0] or Decimal(0)
    names = sorted(seen, key=lambda name: (name is not None, name))
    at = {name: k + 1 for k, name in enumerate(names)}  # 0 is the start
    chain, wins, leaving = np.zeros((len(names) + 1, len(names) + 1)), np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for row in counted:
        start = at[row["from"]["campaign"]] if row["from"] is not None else 0
        leaving[start] += row["count"]
        if row["to"] is not None:
            chain[start, at[row["to"]["campaign"]]] += row["count"]
        elif row["end"]:
            wins[start] += row["count"]
    share = np.maximum(leaving, 1)
    visits = np.linalg.inv(np.eye(len(share)) - chain / share[:, None])
    winning = visits @ (wins / share)
    reached = visits[0] / np.diag(visits)
    effects = (reached * winning)[1:] / winning[0] if winning[0] > 0 else np.zeros(len(names))
    total = effects.sum()
    rows = []
    for name, effect in zip(names, effects.tolist(), strict=True):
        credit = amount * Decimal(effect / total) if total > 0 else Decimal(0)
        rows.append((name, seen[name], round(effect, 8), float(credit.quantize(Decimal("0.01"), ROUND_HALF_UP))))
    return journeys.sparkSession.createDataFrame(rows, "campaign string, journeys long, removal_effect double, credited_amount double")


def pattern_counts(journeys: DataFrame, types: list[str], longest: int) -> DataFrame:
    """``pattern``, ``won`` and ``lost``: journeys with these types in this order, with any touches between.

    A journey streams through one task in order of its touches, which remembers
    the patterns met so far.  A task hands on one sum per pattern.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        won, lost = Counter(), Counter()
        deal, outcome, met, tried = None, won, {()}, {}
        for batch in batches:
            for opp_id, is_won, kind in zip(batch["opp_id"], batch["is_won"], batch["event_type"], strict=True):
                if opp_id != deal:
                    outcome.update(met)
                    deal, outcome, met, tried = opp_id, won if is_won else lost, {()}, {}
                if tried.get(kind) != len(met):  # else all patterns were made longer by this type before
                    tried[kind] = len(met)
                    met |= {(*pattern, kind) for pattern in met if len(pattern) < longest}
        outcome.update(met)
        patterns = [pattern for pattern in {*won, *lost} if pattern]
        yield pd.DataFrame({"pattern": [list(p) for p in patterns], "won": [won[p] for p in patterns], "lost": [lost[p] for p in patterns]})

    rows = journeys.filter(F.col("event_type").isin(types)).select("opp_id", "touch_rank", "is_won", "event_type")
    ordered = rows.repartition("opp_id").sortWithinPartitions("opp_id", "touch_rank")
    sums = ordered.mapInPandas(count, "pattern array<string>, won long, lost long")
    return sums.groupBy("pattern").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost"))


def winning_journeys(journeys: DataFrame, events: DataFrame, longest: int = 5, least_percent: int = 5) -> DataFrame:
    """Sequences of touch types that ``least_percent`` of the won journeys (two at least) contain.

    ``lift`` compares their share of won journeys with that of lost ones.  A
    sequence is no more frequent than any of its types, so only types that are
    frequent enough alone are combined.
    """
    kinds = events.select("event_id", "event_type").dropDuplicates(["event_id"])
    typed = written_copy(journeys.select("opp_id", "event_id", "touch_rank", "is_won").join(kinds, "event_id"), "typed-journeys")
    totals = typed.groupBy("is_won").agg(F.count_distinct("opp_id").alias("n")).collect()
    won, lost = (next((r["n"] for r in totals if r["is_won"] == outcome), 0) for outcome in (True, False))
    frequent = lambda n: (n >= 2) & (100 * n >= least_percent * won)
    single = typed.filter("is_won").groupBy("event_type").agg(F.count_distinct("opp_id").alias("n")).filter(frequent(F.col("n"))).collect()
    found = pattern_counts(typed, [r["event_type"] for r in single], longest).filter(frequent(F.col("won")))
    return found.select(
        F.array_join("pattern", " > ").alias("pattern"), F.size("pattern").alias("steps"),
        F.col("won").alias("won_journeys"), F.col("lost").alias("lost_journeys"),
        F.when(F.col("lost") > 0, (F.col("won") / won) / (F.col("lost") / max(lost, 1))).alias("lift"),
    )
