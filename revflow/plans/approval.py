"""Approve a run of the governed KPIs and hold later runs against it.

The approved values are a published table: approving a run replaces it whole,
and every later check reads it instead of computing the old run again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.config import ALL, DEFAULT, FunnelConfig
from revflow.operators.metrics import METRIC_CATALOG, MetricSpec
from revflow.sources.sinks import current_version, publish_table, read_published

APPROVED = "metric_name string, approved_value double"


def window_values(values: DataFrame, column: str) -> DataFrame:
    """The overall value of each governed KPI for the whole window; null if the run has none."""
    spark = values.sparkSession
    names = spark.createDataFrame([(spec.name,) for spec in METRIC_CATALOG], "metric_name string")
    overall = values.filter((F.col("grain") == "window") & (F.col("segment") == ALL)).select("metric_name", F.col("value").alias(column))
    return names.join(overall, "metric_name", "left")


def approve_run(values: DataFrame, base: str) -> None:
    """Make the KPIs of a run the approved ones under ``base``."""
    publish_table(window_values(values, "approved_value"), base)


def approved_values(spark: SparkSession, base: str) -> DataFrame:
    """The approved value of each KPI; no row before the first approval."""
    if current_version(spark, base) is None:
        return spark.createDataFrame([], APPROVED)
    return read_published(spark, base)


def kpi_drift(values: DataFrame, base: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Which KPIs of a run have shifted from the approved ones.

    Values are compared as decimal numbers, so that a gap of exactly the
    tolerance is no shift.  A value that only one of the runs has is one.
    """
    both = window_values(values, "current_value").join(approved_values(values.sparkSession, base), "metric_name", "left")
    exact = lambda name: F.col(name).cast("string").cast("decimal(38,12)")
    gap = F.abs(exact("current_value") - exact("approved_value"))
    missing = F.col("current_value").isNull() & F.col("approved_value").isNull()
    same = F.coalesce(gap <= F.lit(str(cfg.golden_tolerance)).cast("decimal(38,12)"), missing)
    return both.select("metric_name", "approved_value", "current_value", F.when(same, "same").otherwise("shifted").alias("status"))


def approved_specs(spark: SparkSession, base: str) -> tuple[MetricSpec, ...]:
    """The governed KPIs with the approved values as what a run is expected to give."""
    approved = {r["metric_name"]: r["approved_value"] for r in approved_values(spark, base).collect()}  # one row per KPI
    return tuple(replace(spec, expected=approved.get(spec.name)) for spec in METRIC_CATALOG)
