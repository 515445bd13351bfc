"""Load extracts that the source systems deliver as header CSV, and profile the loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revflow.sources.raw import RAW_SCHEMAS


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A folder of header CSV files as a table of ``schema``, white space kept and empty fields null.

    Reading fails if a file's header differs from the declared columns or a
    value does not fit its column's type.
    """
    return (
        spark.read.schema(schema)
        .options(
            header=True, enforceSchema=False, mode="FAILFAST", multiLine=True, quote='"', escape='"', nullValue="",
            emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1,
            dateFormat="yyyy-MM-dd", timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        )
        .csv(path)
    )


def load_csv_extracts(
    spark: SparkSession, source: str, target: str, schemas: dict[str, T.StructType] = RAW_SCHEMAS
) -> dict[str, DataFrame]:
    """Write ``source/<name>`` as typed Parquet tables ``target/<name>.parquet``; returns the written tables.

    All files of all extracts are parsed once before the first table is
    written, so that a faulty delivery leaves nothing behind.
    """
    extracts = {name: read_csv_extract(spark, f"{source}/{name}", schema) for name, schema in schemas.items()}
    for extract in extracts.values():
        extract.write.format("noop").mode("overwrite").save()
    for name, extract in extracts.items():
        extract.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return {name: spark.read.schema(schema).parquet(f"{target}/{name}.parquet") for name, schema in schemas.items()}


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, nulls, distinct values, range and text length.

    The range is in the column's own order, written as text.
    """

    def profile(name: str, table: DataFrame, field: T.StructField) -> DataFrame:
        # Every other figure follows from the rows per value, so a column is read and grouped once.
        values = table.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        rows = lambda counted: F.coalesce(F.sum(counted), F.lit(0)).cast("long")
        text = isinstance(field.dataType, T.StringType)
        return values.agg(
            F.lit(name).alias("source_name"), F.lit(field.name).alias("column_name"), rows("n").alias("row_count"),
            rows(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("min_value"), F.max("value").cast("string").alias("max_value"),
            (rows(F.length("value") * F.col("n")) if text else F.lit(None).cast("long")).alias("characters"),
        )

    return reduce(DataFrame.unionByName, [profile(name, table, field) for name, table in tables.items() for field in table.schema.fields])
