"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revflow.session import written_copy


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id``, ``component`` for every end of an edge; a component's name is its smallest id.

    Every id repeatedly takes the smallest label among its neighbours, then its
    label's own label, which shortens long chains geometrically.  Labels only
    fall, so the rounds end by themselves.  Each round's labels are written to
    the shared folder; the driver sees only whether any has changed.
    """
    ends = edges.select(F.col(a).alias("id"), F.col(b).alias("near")).filter("id != near")
    ends = written_copy(ends.unionByName(ends.select(F.col("near").alias("id"), F.col("id").alias("near"))).distinct(), "edges")
    labels = written_copy(ends.groupBy("id").agg(F.least("id", F.min("near")).alias("component")), "components")
    while True:
        near = ends.join(labels.select(F.col("id").alias("near"), "component"), "near")
        near = near.groupBy("id").agg(F.min("component").alias("lower"))
        hop = labels.join(near, "id").select("id", F.least("component", "lower").alias("component"), F.col("component").alias("was"))
        # Only ids that others are named after, and that have a smaller name themselves, can shorten a chain.
        onward = hop.filter("id != component").select(F.col("id").alias("component"), F.col("component").alias("end"))
        after = hop.join(onward, "component", "left").select("id", F.coalesce("end", "component").alias("component"), "was")
        after = written_copy(after, "components")
        labels = after.drop("was")
        if after.filter("component != was").isEmpty():
            return labels
