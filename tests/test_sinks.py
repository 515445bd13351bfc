"""Publishing, exporting and landing round trips."""

import hashlib

import pytest
from revflow.sources import progress
from revflow.sources.ingest import SchemaMismatch, ingest_extracts
from revflow.sources.raw import RAW_SCHEMAS


def test_ingest_fails_without_writing_on_schema_mismatch(spark, scratch):
    raw = f"{scratch}/raw"
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{raw}/{name}.parquet")
    bad = spark.createDataFrame([], "opp_id string, account_id int")
    bad.write.mode("overwrite").parquet(f"{raw}/crm_opportunities.parquet")
    with pytest.raises(SchemaMismatch):
        ingest_extracts(spark, raw, f"{scratch}/staging")
    import os

    assert not os.path.exists(f"{scratch}/staging")


def test_ingest_checks_every_part_file(spark, scratch):
    raw = f"{scratch}/parts"
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{raw}/{name}.parquet")
    short = spark.createDataFrame([], RAW_SCHEMAS["crm_accounts"]).drop("account_name")
    short.write.mode("append").parquet(f"{raw}/crm_accounts.parquet")
    with pytest.raises(SchemaMismatch, match="crm_accounts.account_name: missing"):
        ingest_extracts(spark, raw, f"{scratch}/staging-parts")
    assert not progress.exists(spark, f"{scratch}/staging-parts")


def test_check_expression_reports_false_rows(spark):
    from revflow.operators.checks import check_expression

    df = spark.createDataFrame([(1, 2), (3, 2), (None, 1)], "a int, b int")
    assert [tuple(r) for r in check_expression(df, "a <= b").collect()] == [(3, 2)]
