"""Find near-duplicate documents with Order MinHash and banded alignment.

A document is the sequence of its five-word shingles, each labelled with how
often it occurred before.  For each of many random orders, its sketch keeps
the smallest shingles in the order they have in the text, so two documents
share a sketch only if they agree in wording and in order.  Documents that
share a sketch are candidates, and an alignment of their shingles, restricted
to the band of offsets that a near copy can have, decides.

Copies that differ at most in case and punctuation are folded first.  In each
group of candidates the one that shares most sketches with others is compared
with the rest, and only texts that are not yet connected go on to be compared
with others.  A family of thousands of copies costs about one comparison each.
Of two texts that share no rare shingle, each lacks all rare shingles of the
other; where that alone rules out a link, they need no alignment.  No other two
candidates stay apart without having been compared.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revflow.functions.components import connected_components
from revflow.functions.lookup import bounded_broadcast
from revflow.session import written_copy
from revflow.sources.raw import table_path

WORDS = 5
SIMILARITY = 0.8
# Random orders, and shingles kept from each: a pair at the threshold shares a
# sketch with a probability of 1 - (1 - 0.8**8)**48, or 0.9998.
ORDERS = 48
KEPT = 8
# Texts of fewer shingles get these sketches too, as a single edit changes much of them.
SHORT, SHORT_ORDERS, SHORT_KEPT = 64, 12, 2
# A shingle is rare if at most this many of the texts still to be decided have it.
RARE = 16
# Characters of texts whose shingles a task remembers while it compares pairs.
REMEMBERED = 20_000_000

TRAITS = "struct<size: long, plain: long, rare: array<long>>"

_word = re.compile(r"[^\W_]+")
_mix = np.uint64(0x9E3779B97F4A7C15)
_seeds = np.random.default_rng(5).integers(1, 1 << 63, ORDERS, dtype=np.uint64)


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _mix
    return x ^ (x >> np.uint64(29))


class Shingles:
    """Occurrence-labelled shingle hashes of texts; remembers the hashes of words."""

    def __init__(self) -> None:
        self.words: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """One hash per shingle, in text order; a text of fewer than five words is one shingle."""
        found, known = _word.findall((text or "").lower()), self.words
        if len(known) > 200_000:
            known.clear()
        for word in set(found).difference(known):
            # A hash that is the same in every process.
            known[word] = int.from_bytes(word.encode("utf-8", "surrogatepass").ljust(8, b"\1")[:8], "little") if len(word) < 8 and word.isascii() else _text_hash(word)
        codes = _stir(np.array([known[w] for w in found], np.uint64))
        if not len(codes):
            return codes
        out = np.zeros(max(1, len(codes) - WORDS + 1), np.uint64)
        for k in range(min(WORDS, len(codes))):
            out = _stir(out + codes[k : k + len(out)])
        by_hash = np.argsort(out, kind="stable")
        same = np.append(False, out[by_hash][1:] == out[by_hash][:-1])
        if same.any():
            run = np.arange(len(out))
            before = run - np.maximum.accumulate(np.where(same, 0, run))
            out[by_hash] = _stir(out[by_hash] + before.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        return out


def _text_hash(word: str) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))


def sketches(shingles: np.ndarray) -> np.ndarray:
    """Keys of a document's sketches; documents that share one are candidates."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    kinds = [(ORDERS, KEPT)] + ([(SHORT_ORDERS, SHORT_KEPT)] if len(shingles) < SHORT else [])
    keys, at_once = [], max(1, 2_000_000 // len(shingles))
    for orders, kept in kinds:
        kept = min(kept, len(shingles))
        for first in range(0, orders, at_once):
            seeds = _seeds[first : min(orders, first + at_once)]
            ranks = (shingles ^ seeds[:, None]) * _mix
            ranks ^= ranks >> np.uint64(32)
            picked = np.argpartition(ranks, kept - 1, axis=1)[:, :kept] if kept < len(shingles) else np.tile(np.arange(kept), (len(seeds), 1))
            picked.sort(axis=1)
            key = seeds + np.uint64(kept)
            for k in range(kept):
                key = _stir(key + shingles[picked[:, k]])
            keys.append(key)
    return np.unique(np.concatenate(keys)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> tuple[float, float]:
    """Shingles that align in order, over all shingles of both; and the same in any order.

    A match of similarity ``least`` leaves few shingles unmatched, so none of
    its pairs is further off the diagonal than that: pairs outside the band are
    ignored, which is exact from ``least`` on.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total, shared = len(a) + len(b), len(at_a)
    loose = shared / (total - shared) if total > shared else 0.0
    if loose < least:
        return 0.0, loose
    off = at_b - at_a
    band = total - 2 * np.ceil(least * total / (1 + least) - 1e-9)
    inside = np.abs(off) <= band
    order = np.argsort(at_a[inside])
    run = at_b[inside][order]
    if len(run) > 1 and (run[1:] < run[:-1]).any():  # else all pairs are in order already
        tails: list[int] = []
        for x in run.tolist():
            k = bisect_left(tails, x)
            tails[k : k + 1] = [x]
        aligned = len(tails)
    else:
        aligned = len(run)
    return aligned / (total - aligned), loose


def _sketch_table(docs: DataFrame) -> DataFrame:
    """``id``, ``copy`` (equal for texts of the same words) and ``keys``."""
    kind = docs.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in batches:
            copies, keys = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = shingles(text)
                words = " ".join(_word.findall(text.lower())) if len(found) else text
                copies.append(_text_hash(words) - (1 << 63) if words else None)
                keys.append(sketches(found))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
            out = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(copies, pa.int64()), lists], ["id", "copy", "keys"])
            del batch  # the next one need not lie beside it
            yield out

    return docs.select("id", "text").mapInArrow(sketch, f"id {kind}, copy long, keys array<long>")


def _compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``similarity`` in order and ``loose`` in any order."""
    kind = docs.schema["id"].dataType.simpleString()
    pairs = written_copy(pairs, "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.filter("id is not null").join(bounded_broadcast(written_copy(wanted, "candidate-ids")), "id", "left_semi")
    both = pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a").join(
        texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, held, characters = Shingles(), {}, 0

        def remembered(text: str | None) -> np.ndarray:
            nonlocal characters
            if text not in held:
                characters += len(text or "")
                if characters > REMEMBERED:
                    held.clear()
                    characters = len(text or "")
                held[text] = shingles(text)
            return held[text]

        for batch in batches:
            found = [aligned_similarity(remembered(a.as_py()), remembered(b.as_py())) for a, b in zip(batch["text_a"], batch["text_b"], strict=True)]
            columns = [batch["a"], batch["b"], pa.array([s for s, _ in found], pa.float64()), pa.array([t for _, t in found], pa.float64())]
            del batch
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "similarity", "loose"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}, similarity double, loose double")


def _rare_shingles(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``id`` and ``traits`` of the texts in ``ids``: what :func:`_may_link` needs.

    ``size`` counts a text's shingles, ``plain`` those that are not rare.
    ``rare`` holds its first rare shingles by hash, one more than a text can
    lack of a match: if two matching texts share any rare shingle, the first
    one that they share is in both lists.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in batches:
            for k, text in enumerate(batch["text"]):
                found = pa.array([shingles(text.as_py()).view(np.int64)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(k, 1), found], ["id", "shingles"])

    texts = docs.filter("id is not null").join(bounded_broadcast(written_copy(ids, "undecided-ids")), "id", "left_semi")
    texts = written_copy(texts.select("id", "text").mapInArrow(shingle, f"id {kind}, shingles array<long>"), "undecided-shingles")
    each = texts.select("id", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > RARE).select("shingle")
    rare = each.join(common, "shingle", "left_anti").groupBy("id").agg(F.array_sort(F.collect_list("shingle")).alias("rare"))
    # An id with several texts gets no traits, so it is always compared.
    sizes = texts.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("shingles")).alias("size")).filter("rows = 1")
    sizes = sizes.join(rare, "id", "left").withColumn("rare", F.coalesce("rare", F.array().cast("array<long>")))
    lacking = F.floor((1 - SIMILARITY) * F.col("size") + 1e-6).cast("int")
    traits = F.struct("size", (F.col("size") - F.size("rare")).alias("plain"), F.slice("rare", F.lit(1), lacking + 1).alias("rare"))
    return sizes.select("id", traits.cast(TRAITS).alias("traits"))


def _may_link(a: str, b: str) -> F.Column:
    """False if the traits ``a`` and ``b`` rule out a link; true if either is unknown."""
    total, shared = F.col(f"{a}.size") + F.col(f"{b}.size"), F.least(f"{a}.plain", f"{b}.plain")
    enough = shared * (1 + SIMILARITY) >= total * SIMILARITY - 1e-6
    near_size = F.least(f"{a}.size", f"{b}.size") >= F.greatest(f"{a}.size", f"{b}.size") * SIMILARITY - 1e-6
    known = F.col(a).isNotNull() & F.col(b).isNotNull()
    return ~known | (near_size & (enough | F.arrays_overlap(f"{a}.rare", f"{b}.rare")))


def _linked(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """``components`` joined by new ``links``, which are followed between whole components only."""
    if components is None:
        return connected_components(links)
    for end in ("a", "b"):
        named = components.select(F.col("id").alias(end), F.col("component").alias("whole"))
        links = links.join(named, end, "left").withColumn(end, F.coalesce("whole", end)).drop("whole")
    joined = connected_components(links.select("a", "b").distinct()).withColumnsRenamed({"component": "whole", "id": "component"})
    every = components.unionByName(joined.select(F.col("component").alias("id"), "component")).distinct()
    return written_copy(every.join(joined, "component", "left").select("id", F.coalesce("whole", "component").alias("component")), "components")


def _components(groups: DataFrame, docs: DataFrame) -> DataFrame | None:
    """``id`` and ``component`` of linked candidates; None if there are no candidates.

    ``groups`` has ``key``, ``id`` and ``support``.  In every round the best
    supported members of each group, its hubs, are compared with all others that
    are not yet connected to them, and then leave it.  Groups whose members are
    all connected are done.  Every round has eight times the hubs of the one before,
    so a group of n members takes at most about log8(n) rounds.  From the second
    round on, pairs whose rare shingles rule out a link are left out.
    """
    known, components, hubs = None, None, 1
    groups = groups.withColumn("component", F.col("id")).withColumn("traits", F.lit(None).cast(TRAITS))
    while True:
        best = Window.partitionBy("key").orderBy(F.desc("support"), "id")
        hub = groups.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= hubs)
        hub = written_copy(hub.select("key", F.col("id").alias("hub"), F.col("component").alias("near"), F.col("traits").alias("hub_traits")), "hubs")
        tried = groups.join(hub, "key").filter(F.col("component") != F.col("near")).filter(_may_link("traits", "hub_traits"))
        tried = tried.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
        tried = written_copy(tried if known is None else tried.join(known, ["a", "b"], "left_anti"), "tried")
        if not tried.isEmpty():
            new = written_copy(_compared(tried, docs), "compared")
            known = new if known is None else known.unionByName(new)
            components = _linked(components, new.filter(F.col("similarity") >= SIMILARITY))
        rest = groups.join(hub.select("key", F.col("hub").alias("id")), ["key", "id"], "left_anti").drop("component")
        if components is not None:
            rest = rest.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        else:
            rest = rest.withColumn("component", F.col("id"))
        rest = written_copy(rest, "undecided")
        apart = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
        groups = written_copy(rest.join(apart.select("key"), "key", "left_semi"), "undecided")
        if groups.isEmpty():
            return components
        if hubs == 1:
            traits = _rare_shingles(groups.select("id").distinct(), docs)
            groups = written_copy(groups.drop("traits").join(traits, "id", "left"), "undecided")
        hubs *= 8


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``class_id`` for every row of ``docs``.

    ``class_id`` is the smallest id that chains of links of similarity 0.8 or
    more connect to the document.  Texts of the same words are one class.  Texts
    without words are copies only if equal; null and empty texts are copies of
    nothing.  Rows that repeat an id share its class.  A row without an id has
    the class of an identified text of the same words, or null if there is none.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table = written_copy(_sketch_table(docs), "sketches")
    first = table.filter("copy is not null").groupBy("copy").agg(F.min("id").alias("first"), F.min_by("keys", "id").alias("keys")).filter("first is not null")
    first = written_copy(first, "distinct-texts")
    keyed = first.select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    groups = written_copy(keyed.join(shared, "key"), "candidate-groups")
    support = groups.groupBy("id").agg(F.sum("n").alias("support"))
    found = _components(groups.drop("n").join(support, "id"), docs)
    named = table.select("id", "copy").join(first.select("copy", "first"), "copy", "left").select("id", F.coalesce("first", "id").alias("first"))
    if found is None:
        return named.select(F.col("id").alias(id_col), F.col("first").alias("class_id"))
    classes = found.withColumnRenamed("id", "first")
    return named.join(classes, "first", "left").select(F.col("id").alias(id_col), F.coalesce("component", "first").alias("class_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(table_path(root, "documents")))
