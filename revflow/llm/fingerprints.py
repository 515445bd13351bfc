"""Fingerprint documents by winnowing.

Every run of ``GRAM`` words is hashed, and each window of ``WINDOW`` such hashes
gives up its smallest; of equal ones, the rightmost.  What is chosen, with its
position, is the fingerprint.  Two texts that share a passage of
``GRAM + WINDOW - 1`` words are certain to share a hash, and passages shorter
than ``GRAM`` words never count.

Texts are cut into words and hashed by Spark's own column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revflow.functions.lookup import bounded_broadcast
from revflow.session import written_copy
from revflow.sources.raw import table_path

GRAM = 4
WINDOW = 6
# A chosen hash is kept in one long with its position: smaller hashes first, then later positions.
_POSITION_BITS = 27
_LAST = (1 << _POSITION_BITS) - 1
_SIGNS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_WORD = rf"[{_SIGNS}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_SIGNS}]]+"
# Rows that one task sorts at a time to find each document's successor.
BLOCK_ROWS = 2000
MOST_BLOCKS = 20_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def marks(text: Column | str) -> Column:
    """The chosen hashes of a text, each packed with its position, in text order.

    Ideographs and kana count as words.  A text of fewer than ``GRAM`` words is
    one gram; one without words is hashed whole; null and empty texts have no marks.
    """
    text = F.coalesce(text, F.lit(""))
    # The upper bits of a hash in front of a position that is smaller the later it is.
    packed = lambda hashed, at: F.shiftleft(F.shiftrightunsigned(hashed, _POSITION_BITS + 1), _POSITION_BITS) + (F.lit(_LAST) - at)
    steps = lambda held, size: F.sequence(F.lit(1), F.greatest(F.size(held) - size + 1, F.lit(1)))
    # Single elements are fetched in constant time; a slice would copy the whole array.
    run = lambda held, at, size: [F.get(held, at + (k - 1)) for k in range(size)]
    grams = lambda words: F.transform(steps(words, GRAM), lambda at: packed(F.xxhash64(*run(words, at, GRAM)), at))
    chosen = lambda hashes: F.array_distinct(F.transform(steps(hashes, WINDOW), lambda at: F.least(*run(hashes, at, WINDOW))))
    whole = F.when(text != "", F.array(packed(F.xxhash64(text), F.lit(1)))).otherwise(F.array().cast("array<bigint>"))
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))
    return _with(words, lambda words: F.when(F.size(words) > 0, _with(grams(words), chosen)).otherwise(whole))


def mark_hashes(marked: Column | str) -> Column:
    """The distinct hashes of :func:`marks`, without their positions."""
    return F.array_distinct(F.transform(marked, lambda m: F.shiftright(m, _POSITION_BITS)))


def mark_positions(marked: Column | str) -> Column:
    """The word at which each chosen gram starts, from 0."""
    return F.transform(marked, lambda m: F.lit(_LAST - 1) - m.bitwiseAND(F.lit(_LAST)))


def likeness(a: Column, b: Column) -> Column:
    """Hashes in common over all hashes; 1 for two texts without any."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)


def printed(marked: Column | str) -> Column:
    """A fingerprint as text: hash and position of every mark, in text order."""
    return F.array_join(F.transform(marked, lambda m: F.lower(F.hex(m))), " ")


def fingerprint(docs: DataFrame, text_col: str = "text", name: str = "marks") -> DataFrame:
    """``docs`` with the marks of their texts in column ``name``."""
    return docs.withColumn(name, marks(text_col))


def by_successor(rows: DataFrame, id_col: str) -> DataFrame:
    """``rows`` dealt so that each one's successor by descending ``id_col`` is in reach.

    Adds ``_range`` and ``_copy``.  A range holds about
    ``BLOCK_ROWS`` rows and a copy (``_copy`` = 1) of the next range's first row;
    behind the last row stands the first of all.  A window by ``_range``, ordered
    by ``_copy`` and falling id, finds successors within a range.
    """
    ranges = max(1, min(MOST_BLOCKS, rows.count() // BLOCK_ROWS))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx(id_col, shares, 20 * ranges).alias("cuts")).first()["cuts"] if shares else []
    inner = sorted({float(c) for c in cuts or []})
    if inner:
        placed = rows.withColumn("_at", F.coalesce(F.col(id_col).cast("double"), F.lit(-1e300)))
        splits = [-float("inf"), *inner, float("inf")]
        dealt = Bucketizer(splits=splits, inputCol="_at", outputCol="_range").transform(placed).drop("_at")
    else:
        dealt = rows.withColumn("_range", F.lit(0.0))
    firsts = written_copy(dealt.groupBy("_range").agg(F.max(id_col).alias("_first")), "range-starts")
    falling = Window.orderBy(F.desc("_range"))  # over one row per range
    lowest = F.min("_range").over(Window.partitionBy(F.lit(0)))
    before = firsts.select("_first", F.coalesce(F.lag("_range").over(falling), lowest).alias("_before"))
    heads = dealt.join(bounded_broadcast(before), F.col(id_col) == F.col("_first"))
    heads = heads.withColumn("_range", F.col("_before")).drop("_first", "_before")
    return dealt.withColumn("_copy", F.lit(0)).unionByName(heads.withColumn("_copy", F.lit(1)))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited text and of its successor.

    The edited text ends in the beginning of the next document by descending id
    instead of its own last third, which shows how a fingerprint follows an edit.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    onward = Window.partitionBy("_range").orderBy("_copy", F.desc("doc_id"))
    pairs = by_successor(docs, "doc_id").select(
        "*", F.coalesce(F.lead("text").over(onward), F.lit("")).alias("next"), F.length("text").cast("long").alias("n_chars")
    )
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 3)), left(next, int(n_chars div 3)))")
    marked = pairs.select("doc_id", "_range", "_copy", "n_chars", edited.alias("edited"), marks("text").alias("own"))
    followed = marked.withColumn("following", F.lead("own").over(onward)).filter("_copy = 0")
    changed = followed.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "following", marks("edited").alias("changed"))
    own, after = mark_hashes("own"), mark_hashes(F.coalesce("following", "own"))
    return changed.select(
        "doc_id", "n_chars", "edited_sha256", printed("own").alias("fingerprint"), printed("changed").alias("edited_fingerprint"),
        likeness(own, mark_hashes("changed")).alias("near_edited"), likeness(own, after).alias("near_next"),
    )
