"""Identity resolution: contacts that are the same person across systems.

Contacts are linked by a shared lower-cased email or a shared CRM lead id;
clusters are the connected components of those links, of any chain length.
Components are found by min-label propagation over the contact-key graph:
every key takes the smallest label of its contacts, every contact the
smallest label of its keys, and then each contact jumps to its label's label
(pointer jumping, which shortens long chains geometrically).  Each round is
two aggregates and two joins; the round's labels are written to the shared
folder so lineage stays short and a lost executor recomputes only one round.
The driver sees only the count of labels that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revflow.session import written_copy


def contact_links(contacts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Edges (hs_contact_id, link_key) for emails and CRM lead ids; they may repeat."""
    by_email = contacts.filter(F.col("email").isNotNull()).select(
        "hs_contact_id", F.concat(F.lit("email:"), F.lower("email")).alias("link_key")
    )
    by_lead = crosswalk.filter(F.col("sf_lead_id").isNotNull()).select(
        "hs_contact_id", F.concat(F.lit("lead:"), F.col("sf_lead_id")).alias("link_key")
    )
    return by_email.unionByName(by_lead)


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (``hs_contact_id``) with the smallest id in its component.

    ``edges`` are (hs_contact_id, link_key) pairs of a bipartite graph.  Most keys
    belong to one node and link nothing, so only the others go through the rounds.
    """
    shared = edges.groupBy("link_key").agg(F.min("hs_contact_id").alias("low"), F.max("hs_contact_id").alias("high")).filter("low != high")
    edges = written_copy(edges.join(shared.select("link_key"), "link_key", "left_semi").distinct(), "links")
    nodes = nodes.select("hs_contact_id").distinct()
    linked = _linked_labels(nodes.join(edges, "hs_contact_id", "left_semi"), edges)
    return nodes.join(linked, "hs_contact_id", "left").select("hs_contact_id", F.coalesce("label", "hs_contact_id").alias("label"))


def _linked_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labels = written_copy(nodes.select("hs_contact_id", F.col("hs_contact_id").alias("label")), "labels")
    while True:  # labels only fall, so this ends
        key_label = edges.join(labels, "hs_contact_id").groupBy("link_key").agg(F.min("label").alias("key_label"))
        via_keys = edges.join(key_label, "link_key").groupBy("hs_contact_id").agg(F.min("key_label").alias("cand"))
        hop = labels.join(via_keys, "hs_contact_id", "left").select(
            "hs_contact_id", F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        parent = hop.select(F.col("hs_contact_id").alias("label"), F.col("label").alias("grand"))
        jumped = written_copy(
            hop.join(parent, "label", "left").select(
                "hs_contact_id", F.least("label", F.coalesce("grand", "label")).alias("label")
            ),
            "labels",
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "hs_contact_id").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def identity_clusters(contacts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per contact: its cluster id (smallest member id) and cluster size."""
    edges = contact_links(contacts, crosswalk)
    labels = connected_labels(contacts.select("hs_contact_id"), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "hs_contact_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long").alias("cluster_size")
    )
