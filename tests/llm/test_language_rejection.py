"""Which documents the language models turn away, on the given documents."""

import os

import pytest
from pyspark.sql import functions as F

from revflow.llm.language_id import identify_languages, learn_languages


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).filter("text rlike '[a-z]{3}'").select("doc_id", "text", "lang")


def _rejected(named):
    return named.agg(F.avg(F.col("lang_rejected").cast("int"))).first()[0]


def test_texts_in_known_languages_stay(documents):
    assert _rejected(identify_languages(documents, learn_languages(documents))) < 0.01


@pytest.mark.parametrize("unknown", ["es", "fr"])
def test_texts_in_a_language_never_seen_go(documents, unknown):
    models = learn_languages(documents.filter(F.col("lang") != unknown))
    assert unknown not in models.languages
    assert _rejected(identify_languages(documents.filter(F.col("lang") == unknown), models)) > 0.9


def test_a_filter_on_the_language_scores_texts_once(documents):
    named = identify_languages(documents, learn_languages(documents)).filter("not lang_rejected")
    plan = named._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
