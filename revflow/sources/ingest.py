"""Landing the raw extracts under their declared schemas.

Every part file is checked against its declared columns and types before
anything is written (the check reads only file footers); one mismatch fails
the whole load.  Staged tables keep every row, turn empty
text into null and keep timestamps without a zone; a rerun overwrites them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revflow.sources.raw import RAW_SCHEMAS, table_path


class SchemaMismatch(ValueError):
    pass


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> list[str]:
    """Problems with ``df`` against ``declared``: missing columns or other types."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"{name}.{f.name}: missing")
        elif actual[f.name] != f.dataType:
            problems.append(f"{name}.{f.name}: {actual[f.name].simpleString()} instead of {f.dataType.simpleString()}")
    return problems


def check_files(df: DataFrame, declared: T.StructType, name: str) -> list[str]:
    """Problems of every part file behind ``df``; Spark takes a table's schema from only one of them."""
    spark = df.sparkSession
    with ThreadPoolExecutor(16) as pool:
        found = pool.map(lambda file: check_schema(spark.read.parquet(file), declared, name), df.inputFiles())
        return sorted({problem for problems in found for problem in problems})


def staged(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Declared columns in order, empty text as null, other values unchanged."""
    cols = []
    for f in declared.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c != "", c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def ingest_extracts(spark: SparkSession, root: str, staging_dir: str, names: tuple[str, ...] | None = None) -> DataFrame:
    """Validate and land each extract; returns one summary row per source.

    Summary: rows read, rows written (counted from the written table), rows
    whose first column is null or empty, and the latest sync time.
    """
    names = names or tuple(RAW_SCHEMAS)
    frames = {n: spark.read.parquet(table_path(root, n)) for n in names}
    problems = [p for n in names for p in check_files(frames[n], RAW_SCHEMAS[n], n)]
    if problems:
        raise SchemaMismatch("; ".join(problems))
    summaries = []
    for n in names:
        declared = RAW_SCHEMAS[n]
        out = f"{staging_dir}/{n}"
        staged(frames[n], declared).write.mode("overwrite").parquet(out)
        key = declared.fields[0].name
        synced = F.max("_synced_at") if "_synced_at" in declared.names else F.lit(None).cast("timestamp_ntz")
        read_side = frames[n].agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col(key).isNull() | (F.col(key).cast("string") == "")).alias("null_key_rows"),
            synced.alias("last_synced_at"),
        )
        written = spark.read.parquet(out).agg(F.count(F.lit(1)).alias("rows_written"))
        summaries.append(
            read_side.withColumn("_k", F.lit(n)).join(written.withColumn("_k", F.lit(n)), "_k").select(
                F.col("_k").alias("source_name"),
                F.col("rows_read").cast("long").alias("rows_read"),
                F.col("rows_written").cast("long").alias("rows_written"),
                F.col("null_key_rows").cast("long").alias("null_key_rows"),
                "last_synced_at",
            )
        )
    out_df = summaries[0]
    for s in summaries[1:]:
        out_df = out_df.unionByName(s)
    return out_df
