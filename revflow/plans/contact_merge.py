"""One record per person, with all that its duplicate contacts did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revflow.config import BASE_CURRENCY, DEFAULT, FunnelConfig
from revflow.functions.lookup import bounded_broadcast
from revflow.operators.identity import identity_clusters
from revflow.operators.leads import first_threshold_crossing


def merge_contacts(
    contacts: DataFrame, crosswalk: DataFrame, events: DataFrame, scores: DataFrame, opp_fact: DataFrame, out_dir: str,
    cfg: FunnelConfig = DEFAULT,
) -> DataFrame:
    """Merge contacts that are the same person and give their history to the person.

    Writes below ``out_dir``: ``persons_of_contacts``, from every contact id to
    its person, and ``touches``, ``score_changes`` and ``deals`` under the
    person's id.  Returns a row per person, computed from these tables.  History
    of contacts that aren't in ``contacts`` belongs to nobody and is left out.
    """
    spark = contacts.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    clusters = identity_clusters(contacts, crosswalk).select("hs_contact_id", F.col("cluster_id").alias("person_id"))
    people = written(clusters, "persons_of_contacts")
    owner = bounded_broadcast(people)
    touches = written(events.dropDuplicates(["event_id"]).join(owner, "hs_contact_id"), "touches")
    changes = written(scores.dropDuplicates(["score_event_id"]).join(owner, "hs_contact_id"), "score_changes")
    deals = written(opp_fact.join(owner.withColumnRenamed("hs_contact_id", "source_hs_contact_id"), "source_hs_contact_id"), "deals")

    with_email = F.when(F.col("email").isNotNull(), F.struct("created_at", "hs_contact_id"))
    records = contacts.join(people, "hs_contact_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.min_by(F.lower("email"), with_email).alias("email"), F.min("created_at").alias("first_created_at"),
    )
    crossings = first_threshold_crossing(changes.drop("hs_contact_id").withColumnRenamed("person_id", "hs_contact_id"), cfg.mql_threshold)
    won = F.when(F.col("is_won") & (F.col("currency") == BASE_CURRENCY), F.col("opp_amount"))
    counted = records.join(crossings.withColumnRenamed("hs_contact_id", "person_id"), "person_id", "left").join(
        touches.groupBy("person_id").agg(F.count(F.lit(1)).alias("touches")), "person_id", "left"
    ).join(deals.groupBy("person_id").agg(F.count(F.lit(1)).alias("deals"), F.sum(won).alias("won")), "person_id", "left")
    return counted.select(
        "person_id", "contacts", "email", "first_created_at", "mql_at", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("touches", "deals")],
        F.coalesce("won", F.lit(0)).cast("decimal(28,2)").alias("won_amount"),
    )
