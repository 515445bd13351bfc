"""The trie of conversation prefixes: which opening turns conversations share.

Conversations that begin with the same turns can share the work done on them.
Every distinct sequence of first turns is a node, known by a digest that chains
the digests of its turns.  What a node's subtree holds is added up in flat numpy
arrays over tables of nodes, reached through a minimal perfect hash of the
digests.

A table holds whole subtrees of bounded size, so that tasks never hold more
than a fixed number of nodes.  The nodes above these subtrees form a much
smaller trie, to which the same is done again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from revflow.functions.lookup import bounded_broadcast
from revflow.session import written_copy

DIGEST_BYTES = 16
ROOT = bytes(DIGEST_BYTES)
ABOVE_ROOT = b"\xff" * DIGEST_BYTES
# Nodes in a subtree that one task takes whole.
SUBTREE_NODES = 50_000


class SlotTable:
    """Slots 0 to n - 1 for n distinct digests, without gaps or collisions.

    Digests that are alone in their cell keep it; the others try again on a
    smaller level with other cells.  A slot's own digest is kept, so that one
    without a slot is told apart.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, placed = digests, 0
        while len(left):
            cells = self._cells(left, len(self.levels), 2 * len(left))
            alone = np.bincount(cells, minlength=2 * len(left)) == 1
            self.levels.append((alone, placed + np.cumsum(alone) - 1))
            placed += int(alone.sum())
            left = left[~alone[cells]]
        self.digests = np.empty_like(digests)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = digests[:, 0] ^ (digests[:, 1] * np.uint64(2 * level + 1))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots, open_ = np.zeros(len(digests), np.int64), np.arange(len(digests))
        for level, (alone, slot) in enumerate(self.levels):
            cells = self._cells(digests[open_], level, len(alone))
            slots[open_[alone[cells]]] = slot[cells[alone[cells]]]
            open_ = open_[~alone[cells]]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of every digest, -1 for one that is not in the table."""
        slots = self._slots(digests)
        return np.where((self.digests[slots] == digests).all(axis=1), slots, -1)


def _digests(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(-1, 2)


def _add_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add every node's leaves and savings to all nodes above it in the table.

    ``is_top`` marks nodes whose parent is not in the table.
    """
    table = SlotTable(_digests(nodes["node"]))
    by_slot = nodes.iloc[np.argsort(table.find(_digests(nodes["node"])))].reset_index(drop=True)
    parent = table.find(_digests(by_slot["parent"]))
    inner = parent >= 0
    children = by_slot["n_children"].to_numpy() + np.bincount(parent[inner], minlength=len(parent))
    leaves, saved = by_slot["n_leaves"].to_numpy().copy(), by_slot["saved_words"].to_numpy().copy()
    leaves[children == 0] = 1
    depth = by_slot["depth"].to_numpy()
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        level = level[inner[level]]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = by_slot["conv_id"].take(np.where(inner, parent, 0)).reset_index(drop=True)
    return by_slot.assign(n_children=children, n_leaves=leaves, saved_words=saved, parent_conv_id=above.where(inner), is_top=~inner)


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words``: every prefix of every conversation.

    A conversation's turns stream through one task, as digests, in any number.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turns = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.unhex(F.substring(F.sha2(told, 256), 1, 2 * DIGEST_BYTES)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, depth, node = None, 0, ROOT
        for batch in batches:
            depths, nodes, parents = [], [], []
            for conv_id, digest in zip(batch["conv_id"], batch["digest"], strict=True):
                if conv_id != conversation:
                    conversation, depth, node = conv_id, 0, ROOT
                parents.append(node)
                depth, node = depth + 1, hashlib.blake2b(node + digest, digest_size=DIGEST_BYTES).digest()
                depths.append(depth)
                nodes.append(node)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "depth": depths, "node": nodes, "parent": parents, "words": batch["words"]})

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(chain, f"conv_id {id_type}, depth int, node binary, parent binary, words long")


def _ends(last: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of the ids of the conversations that end at a node, in order."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            starts = np.flatnonzero((batch["node"] != batch["node"].shift()).to_numpy())
            for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
                ids = ",".join(batch["conv_id"].iloc[start:end].astype(str))
                if batch["node"].iloc[start] == node:
                    state.update(f",{ids}".encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = batch["node"].iloc[start], hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return last.repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(digest, "node binary, ends_sha256 string")


def _tables(nodes: DataFrame, paths: DataFrame, size: int) -> DataFrame:
    """``nodes`` with ``table``: subtrees of up to ``size`` nodes share one whole; null for nodes above these.

    Each node is counted once below its ancestors, on the path of the
    conversation with the smallest id that passes it.
    """
    owned = nodes.filter("depth > 0").groupBy("conv_id").agg(F.count(F.lit(1)).alias("owned"), F.max("depth").alias("last"))
    passed = paths.join(owned, "conv_id").filter("depth <= last").select(
        "conv_id", "depth", "node", F.least("owned", F.col("last") - F.col("depth") + 1).alias("below")
    )
    passed = written_copy(passed, "trie-paths")
    large = written_copy(passed.groupBy("node").agg(F.sum("below").alias("below")).filter(F.col("below") > size).select("node"), "large-subtrees")
    top = passed.join(bounded_broadcast(large), "node", "left_anti").groupBy("conv_id").agg(F.min(F.struct("depth", "node")).alias("top"))
    tables = F.lit(max(1, nodes.count() // size))
    return nodes.join(top, "conv_id", "left").select(
        *[nodes[c] for c in nodes.columns], F.when(F.col("depth") >= F.col("top.depth"), F.pmod(F.xxhash64("top.node"), tables)).alias("table")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, subtree_nodes: int = SUBTREE_NODES) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (depth 0) included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    go by ``turn``, null first; turns of the same number by a digest of what they
    say, so repeated rows are turns of their own.  Null roles and texts count as
    empty, and rows without a conversation id belong to none.  ``conversations``
    may name further ids in ``conv_id``: conversations without a turn.  Without
    any conversation there is no row.

    ``conv_id`` (the smallest id of the conversations that begin so) and
    ``depth`` name a node; ``parent_conv_id`` is its parent's id.  ``n_convs``
    counts these conversations, ``n_children`` the ways they go on,
    ``n_leaves`` the nodes below (or itself) with no way on, and ``saved_words``
    the words of the subtree's turns that need not be read again for a second
    and further conversation.  ``ends_sha256`` digests the ids, in order, of
    conversations that end here.
    """
    paths = written_copy(_prefixes(turns), "prefixes")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.node")
    last = ids.filter("conv_id is not null").distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    last = written_copy(last, "last-prefixes")

    zero = lambda *names: [F.lit(0).cast("long").alias(name) for name in names]
    members = F.count(F.lit(1)).alias("n_convs")
    root = last.agg(F.min("conv_id").alias("conv_id"), members).filter("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(ABOVE_ROOT).alias("parent"), "conv_id", F.lit(0).alias("depth"), "n_convs",
        *zero("n_children", "n_leaves", "saved_words"),
    )
    inner = paths.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), members, F.first("words").alias("words")
    )
    inner = inner.select("node", "parent", "conv_id", "depth", "n_convs", *zero("n_children", "n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_words"))
    left = written_copy(root.unionByName(inner), "trie-nodes")

    fields = [*left.schema.fields, StructField("parent_conv_id", left.schema["conv_id"].dataType), StructField("is_top", BooleanType())]
    add_up = lambda rows: rows.applyInPandas(lambda table: _add_up(table.drop(columns="table")), StructType(fields))
    finished: list[DataFrame] = []
    while left.count() > subtree_nodes:
        tabled = written_copy(_tables(left, paths, subtree_nodes), "trie-tables")
        done = written_copy(add_up(tabled.filter("table is not null").groupBy("table")), "subtree-sums")
        rest = tabled.filter("table is null").drop("table")
        parents = bounded_broadcast(rest.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper")))
        finished.append(done.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper")).drop("upper"))
        below = done.filter("is_top").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_words").alias("saved")
        )
        plus = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
        left = written_copy(rest.join(below, "node", "left").select(
            "node", "parent", "conv_id", "depth", "n_convs", plus("n_children", "children"), plus("n_leaves", "leaves"), plus("saved_words", "saved")
        ), "trie-nodes")
    nodes = add_up(left.withColumn("table", F.lit(0)).groupBy("table"))
    for part in finished:
        nodes = nodes.unionByName(part)
    nothing: Column = F.sha2(F.lit(""), 256)
    return nodes.join(_ends(last), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", F.coalesce("ends_sha256", nothing).alias("ends_sha256")
    )
