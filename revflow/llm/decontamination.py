"""Find benchmark passages in training documents with a positional index.

The index lists where the documents use each term: postings of document, term
and position.  Every benchmark item is cut into windows of ten words.  For each
window the postings of its rarest terms are intersected, after shifting every
position by the term's place in the window: only where all of them agree can
the window start.  The documents' own words then confirm the phrase, so hits
are exact.  Allowing the shifted positions to differ a little gives proximity
matches instead.

Frequent words never enter an intersection unless a window has no rarer ones,
and everything runs as Spark's own column expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revflow.functions.lookup import bounded_broadcast
from revflow.session import written_copy
from revflow.sources.raw import table_path

WINDOW = 10
# Rarest terms of a window whose postings are intersected.
RAREST = 3
# Everything in ASCII but digits and letters parts words.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column | str) -> Column:
    """The words of a text, A to Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lower, _BREAKS), lambda w: w != "")


def phrase_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """``phrase``, ``terms`` and ``items``: each distinct window of the items and who has it.

    An item of fewer than ``size`` words, but not none, is one window.
    """
    held = items.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("item"), words(text_col).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    cut = held.select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("terms"))
    return cut.groupBy("terms").agg(F.collect_set("item").alias("items")).withColumn("phrase", F.xxhash64("terms"))


def postings(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``term``, ``at``: every place where the documents use one of ``terms``."""
    placed = docs.select(F.col(id_col).alias("doc"), F.posexplode(words(text_col)).alias("at", "term"))
    return placed.join(bounded_broadcast(terms), "term")


def rarest_terms(phrases: DataFrame, docs: DataFrame, text_col: str = "text", rarest: int = RAREST) -> DataFrame:
    """``term``, ``phrase``, ``place``, ``needed``: the terms by which each phrase is looked up.

    Rarity is how often all the documents use a term.  A phrase of fewer
    distinct terms than ``rarest`` is looked up by all of them.
    """
    places = phrases.select("phrase", F.posexplode("terms").alias("place", "term")).groupBy("phrase", "term").agg(F.min("place").alias("place"))
    places = written_copy(places, "phrase-terms")
    known = bounded_broadcast(places.select("term").distinct())
    used = docs.select(F.explode(words(text_col)).alias("term")).join(known, "term").groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    by_rarity = Window.partitionBy("phrase").orderBy(F.coalesce("uses", F.lit(0)), "term")
    ranked = places.join(used, "term", "left").withColumn("rank", F.row_number().over(by_rarity)).filter(F.col("rank") <= rarest)
    return ranked.select("term", "phrase", "place", F.count(F.lit(1)).over(Window.partitionBy("phrase")).alias("needed"))


def phrase_candidates(docs: DataFrame, phrases: DataFrame, id_col: str = "doc_id", text_col: str = "text", slack: int = 0) -> DataFrame:
    """``doc``, ``phrase``, ``start``: where all the rarest terms of a phrase agree.

    With ``slack`` the terms may stand up to that many words from their places
    relative to each other: a proximity match.  Without, most candidates are
    already exact.
    """
    lookup = written_copy(rarest_terms(phrases, docs, text_col), "phrase-lookup")
    found = postings(docs, lookup.select("term").distinct(), id_col, text_col)
    shifted = found.join(bounded_broadcast(lookup), "term").select("doc", "phrase", "needed", "place", (F.col("at") - F.col("place")).alias("start"))
    if slack:  # cells of twice the slack, laid twice with an offset, hold any starts that are close enough
        cell = lambda shift: F.floor((F.col("start") + shift) / (2 * slack + 1)) * 2 + F.lit(1 if shift else 0)
        shifted = shifted.withColumn("cell", F.explode(F.array(cell(0), cell(slack))))
        near = shifted.groupBy("doc", "phrase", "cell").agg(
            F.min("start").alias("start"), F.count_distinct("place").alias("places"), F.first("needed").alias("needed")
        )
        return near.filter("places = needed").groupBy("doc", "phrase").agg(F.min("start").alias("start"))
    return (
        shifted.filter("start >= 0").groupBy("doc", "phrase", "start")
        .agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed")).filter("n >= needed").drop("n", "needed")
    )


def mark_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``contamination``: ``n_words``, ``n_hit`` and ``items``, a sorted list.

    A word is hit if it lies in any occurrence of a window of ``items``.  Null
    and empty texts have no words; without items nothing is hit.  Rows that
    repeat an id, or have none, are judged by their own texts.  An earlier column
    of that name is replaced.
    """
    phrases = written_copy(phrase_windows(items, item_id, item_text), "phrases")
    exact = phrase_candidates(docs, phrases, id_col, text_col).distinct().join(bounded_broadcast(phrases), "phrase")
    by_doc = exact.groupBy("doc").agg(F.collect_list(F.struct("start", "terms", "items")).alias("found"))
    kept = docs.drop("contamination")
    joined = kept.join(by_doc.withColumnRenamed("doc", "_doc").withColumnRenamed("found", "_found"), F.col(id_col).eqNullSafe(F.col("_doc")), "left")
    same = lambda w, p: F.forall(F.sequence(F.lit(0), F.size(p["terms"]) - 1), lambda k: F.get(w, p["start"] + k) == F.get(p["terms"], k))
    # The document's own words confirm each candidate.
    confirmed = F.transform(
        F.array(words(text_col)),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.array_sort(F.filter(F.coalesce("_found", F.array()), lambda p: F.coalesce(same(w, p), F.lit(False)))).alias("found"),
        ),
    )[0]
    marked = joined.withColumn("_hits", confirmed)
    # Occurrences come by start, so each adds the words beyond the end of those before it.
    covered = F.aggregate(
        "_hits.found",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, p: F.struct(
            F.greatest(acc["end"], p["start"] + F.size(p["terms"])).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), p["start"] + F.size(p["terms"]) - F.greatest(acc["end"], p["start"]))).alias("n"),
        ),
    )["n"]
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("_hits.found", lambda p: p["items"]))))
    return marked.select(
        *[F.col(c) for c in kept.columns],
        F.struct(F.col("_hits.n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"), ids.alias("items")).alias("contamination"),
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(table_path(root, "benchmark")))
    found = F.col("contamination")
    return marked.select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"), F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"), (found["n_hit"] > 0).alias("contaminated"),
    )
