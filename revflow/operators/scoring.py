"""Win probability of open deals, learned from closed deals with Spark MLlib.

Features are known when a deal is created (so closed and open deals are
described alike): amount, segment, type, lead source, currency, partner
flag, the lead score that the source contact had by then, and the number of
marketing touches it had before.  A logistic regression is
trained on closed deals (label: won) and scores every open deal.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revflow.functions.dates import midnight
from revflow.functions.frames import bucket_counts
from revflow.session import written_copy

CATEGORICAL = ("segment", "opp_type", "lead_source", "currency")
NUMERIC = ("log_amount", "is_partner", "contact_score", "has_contact_score", "log_prior_touches")


def _day_index(ts):
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))


def deal_features(opp_fact: DataFrame, score_changes: DataFrame, events: DataFrame) -> DataFrame:
    """One feature row per deal of the deal fact.

    Prior touches are summed from per-(contact, day) counts of distinct
    touches, so a contact with a huge touch history adds one small row per
    day rather than a row per (deal, touch) pair.
    """
    touches = (
        events.filter(F.col("event_at_utc").isNotNull())
        .select("event_id", "hs_contact_id", "event_at_utc")
        .dropDuplicates(["event_id"])
    )
    per_day = bucket_counts(touches, ["hs_contact_id"], _day_index(F.col("event_at_utc")))
    deals = opp_fact.select(
        "opp_id", "segment", "opp_type", "lead_source", "currency", "opp_amount", "is_partner_sourced",
        "is_closed", "is_won", F.col("source_hs_contact_id").alias("hs_contact_id"), "created_date",
    )
    prior = (
        deals.filter(F.col("hs_contact_id").isNotNull())
        .select("opp_id", "hs_contact_id", _day_index(midnight("created_date")).alias("_created_day"))
        .join(per_day, "hs_contact_id")
        .filter(F.col("_bucket") < F.col("_created_day"))
        .groupBy("opp_id")
        .agg(F.sum("_cell_rows").alias("prior_touches"))
    )
    # The latest score from before the deal's day; later changes may follow from the deal itself.
    scores = (
        deals.select("opp_id", "hs_contact_id", midnight("created_date").alias("_created"))
        .join(score_changes.select("hs_contact_id", "new_score", "changed_at", "score_event_id"), "hs_contact_id")
        .filter(F.col("changed_at") < F.col("_created"))
        .groupBy("opp_id")
        .agg(F.max_by("new_score", F.struct("changed_at", "score_event_id")).alias("_score"))
    )
    return (
        deals.join(prior, "opp_id", "left")
        .join(scores, "opp_id", "left")
        .select(
            "opp_id", "is_closed", "is_won", "opp_amount",
            *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL],
            F.log1p(F.greatest(F.col("opp_amount").cast("double"), F.lit(0.0))).alias("log_amount"),
            F.col("is_partner_sourced").cast("double").alias("is_partner"),
            F.coalesce(F.col("_score"), F.lit(0)).cast("double").alias("contact_score"),
            F.col("_score").isNotNull().cast("double").alias("has_contact_score"),
            F.log1p(F.coalesce(F.col("prior_touches"), F.lit(0)).cast("double")).alias("log_prior_touches"),
            F.col("is_won").cast("double").alias("label"),
        )
    )


def win_model_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[*[f"{c}_vec" for c in CATEGORICAL], *NUMERIC], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_win_model(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on closed deals."""
    return win_model_pipeline(reg_param).fit(features.filter(F.col("is_closed")))


def score_deals(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``win_probability`` for each row of ``features``."""
    scored = model.transform(features)
    return scored.withColumn("win_probability", vector_to_array("probability")[1])


def win_probability_model(opp_fact: DataFrame, score_changes: DataFrame, events: DataFrame) -> DataFrame:
    """Score every open deal with the probability of being won."""
    # Written rather than cached: tasks over a cached table report on its whole plan in every step of the fit.
    feats = written_copy(deal_features(opp_fact, score_changes, events), "deal-features")
    model = fit_win_model(feats)
    open_deals = feats.filter(~F.col("is_closed"))
    return score_deals(model, open_deals).select(
        "opp_id", "segment", "opp_type", "lead_source", "opp_amount",
        F.round("win_probability", 6).alias("win_probability"),
    )
