"""DataFrame-level building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revflow.config import ALL


def keep_first(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row by ``order``.

    A ``row_number`` filter rather than ``dropDuplicates``, whose survivor is
    arbitrary.  Spark plans the ``= 1`` filter as a window group limit, so
    each task keeps only its first row per key before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_keep_rn", F.row_number().over(w))
        .filter(F.col("_keep_rn") == 1)
        .drop("_keep_rn")
    )


def _in_cells(df: DataFrame, group: Sequence[str], bucket: Column) -> DataFrame:
    """``df`` with ``_cell``, its group and bucket.  A struct is never null and
    equals one with nulls in the same places, so joins on it keep null keys."""
    return df.withColumn("_cell", F.struct(F.struct(*group).alias("group"), bucket.cast("long").alias("bucket")))


def rank_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "rank",
) -> DataFrame:
    """Number each group's rows 1, 2, ... by ``order``, without gathering a
    whole group into one task.

    ``bucket`` must be a whole number that never decreases along ``order``
    within a group (e.g. the hour of the ordering timestamp).  Rows are
    numbered inside each (group, bucket) cell, and each cell is shifted by
    the row count of the group's earlier cells; that count comes from a
    map-side-combined aggregate.  A group holding a third of all rows is thus
    spread over as many tasks as it has buckets.  Rows with null in a group
    column form a group like any other.  Adds ``name`` (long) and ``_bucket``
    columns.
    """
    keyed = _in_cells(df, group, bucket)
    cells = keyed.groupBy("_cell").agg(F.count(F.lit(1)).alias("_cell_rows"))
    before = Window.partitionBy("_cell.group").orderBy("_cell.bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(
        "_cell", F.coalesce(F.sum("_cell_rows").over(before), F.lit(0)).alias("_offset")
    )
    local = keyed.withColumn(
        "_local_rank", F.row_number().over(Window.partitionBy("_cell").orderBy(*order))
    )
    return local.join(offsets, "_cell", "inner").select(
        *df.columns,
        F.col("_cell.bucket").alias("_bucket"),
        (F.col("_offset") + F.col("_local_rank")).cast("long").alias(name),
    )


def bucket_counts(df: DataFrame, group: Sequence[str], bucket: Column) -> DataFrame:
    """Rows per (group, bucket): ``group..., _bucket, _cell_rows``."""
    return df.groupBy(*group, bucket.cast("long").alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_cell_rows")
    )


def with_sentinel(df: DataFrame) -> DataFrame:
    """``df`` plus one all-null row, flagged by ``_real = false``.

    Unioning a one-row literal guarantees that a global grouping set has a
    row even when no input row qualifies, without reading the input twice.
    Aggregates must ignore all-null rows (``count(col)``, ``count_if``,
    ``sum``, ``min``, ``percentile`` all do; ``count(*)`` does not).
    """
    spark = df.sparkSession
    sentinel = spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields], F.lit(False).alias("_real")
    )
    return df.withColumn("_real", F.lit(True)).unionByName(sentinel)


def with_overall(
    df: DataFrame,
    dims: Sequence[str],
    label_col: str,
    aggs: Sequence[Column],
    always_overall: bool = False,
) -> DataFrame:
    """Aggregate per ``dims + [label_col]`` and once more over ``dims`` alone,
    labelling the second set ``'All'`` in ``label_col``.

    One grouping-sets aggregate (an Expand feeding partial aggregation, so a
    single shuffle).  ``F.grouping`` marks the overall rows, so a genuinely
    null label stays null.  With ``always_overall`` (for empty ``dims``) the
    overall row exists even when no input row qualifies; the aggregates must
    then ignore all-null rows (see :func:`with_sentinel`).
    """
    src = with_sentinel(df) if always_overall else df
    extra = [F.bool_or("_real").alias("_has_real")] if always_overall else []
    gs = src.groupingSets([[*dims, label_col], [*dims]], *dims, label_col).agg(
        *aggs, *extra, F.grouping(label_col).alias("_is_overall")
    )
    if always_overall:
        keep = F.col("_has_real") | ((F.col("_is_overall") == 1) & F.lit(not dims))
        gs = gs.filter(keep).drop("_has_real")
    out = gs.withColumn(
        label_col,
        F.when(F.col("_is_overall") == 1, F.lit(ALL)).otherwise(F.col(label_col)),
    ).drop("_is_overall")
    return out


def next_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add the next row's ``values`` within each group (``lead`` by ``order``),
    without gathering a whole group into one task.

    ``order`` names ascending, non-null sort columns that make rows unique
    within a group; ``bucket`` is a whole number that never decreases along
    them.  Inside each (group, bucket) cell the successor comes from a window;
    the last row of a cell takes the first row of the group's next non-empty
    cell, found on the small per-cell aggregate.  Adds ``prefix + value``
    columns, null for a group's last row.
    """
    keyed = _in_cells(df, group, bucket)
    first_of_cell = F.min(F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values]))
    cells = keyed.groupBy("_cell").agg(first_of_cell.alias("_first"))
    by_bucket = Window.partitionBy("_cell.group").orderBy("_cell.bucket")
    cell_next = cells.select("_cell", F.lead("_first").over(by_bucket).alias("_next_first"))
    in_cell = Window.partitionBy("_cell").orderBy(*[F.col(c).asc() for c in order])
    local = keyed.withColumns({f"_lead_{v}": F.lead(v).over(in_cell) for v in values}).withColumn(
        "_is_cell_last", F.lead(F.lit(1)).over(in_cell).isNull()
    )
    # The window has dealt and sorted the rows by cell already, so a merge join spares the driver a broadcast.
    joined = local.join(cell_next.hint("merge"), "_cell", "inner")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_is_cell_last"), F.col(f"_next_first._v_{v}"))
            .otherwise(F.col(f"_lead_{v}"))
            .alias(prefix + v)
            for v in values
        ],
    )


def carry_forward(
    df: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column, values: Sequence[str], prefix: str = "last_"
) -> DataFrame:
    """Add each row's latest non-null ``values`` at or before it, within its group.

    This is an as-of join once the rows of both sides are in one frame.
    ``order`` and ``bucket`` are as in :func:`next_in_group`: a window fills the
    rows of each (group, bucket) cell, and what the cell starts with comes from
    the group's earlier cells, so no task needs a whole group.  Wrap a value in
    a struct if its nulls count.
    """
    keyed = _in_cells(df, group, bucket)
    at = F.struct(*[F.col(c) for c in order])
    cells = keyed.groupBy("_cell").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), at)).alias(f"_in_{v}") for v in values])
    earlier = Window.partitionBy("_cell.group").orderBy("_cell.bucket").rowsBetween(Window.unboundedPreceding, -1)
    start = cells.select("_cell", *[F.last(f"_in_{v}", ignorenulls=True).over(earlier).alias(f"_start_{v}") for v in values])
    so_far = Window.partitionBy("_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = keyed.withColumns({f"_here_{v}": F.last(v, ignorenulls=True).over(so_far) for v in values})
    return filled.join(start, "_cell").select(
        *df.columns, *[F.coalesce(f"_here_{v}", f"_start_{v}").alias(prefix + v) for v in values]
    )
