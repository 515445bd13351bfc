"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPAN = 1 << 30


def learning_fold(id_col: str = "doc_id", folds: int = 5) -> F.Column:
    """True for rows that may be learned from; one fold of ``folds`` stays unseen.

    Folds go by the CRC-32 of the id as text, so every job draws the same line.
    """
    return F.crc32(F.col(id_col).cast("string")) % folds != 0


def class_sample(rows: DataFrame, label: str, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of every class, the same ones on every run.

    Rows are chosen by a hash of their id below a limit that follows from the
    class's size, so no class is gathered or sorted.  A class of fewer rows is
    taken whole.  Adds ``class_weight``: how many rows each chosen one stands for.
    """
    rows = rows.filter(F.col(label).isNotNull())
    sizes = rows.groupBy(label).agg(F.greatest(F.count(F.lit(1)) / per_class, F.lit(1.0)).alias("class_weight"))
    drawn = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(_SPAN))
    return rows.join(F.broadcast(sizes), label).filter(drawn * F.col("class_weight") < _SPAN)
