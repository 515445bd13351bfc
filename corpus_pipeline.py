"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of input tables, and returns documents with the same columns; the
last returns packed sequences.  ``run`` writes every stage's result as Parquet
to the shared work folder and goes on from the written table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.llm.decontamination import mark_contamination
from revflow.llm.language_id import identify_languages, learn_languages
from revflow.llm.near_duplicates import near_duplicate_classes
from revflow.llm.packing import pack_documents
from revflow.llm.personal_data import learn_field, mask_personal_data
from revflow.session import written_copy
from revflow.sources.raw import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that ``docs`` name.

    ``lang`` is set to the language found.
    """
    named = identify_languages(docs, learn_languages(docs))
    found = named.filter(~F.col("lang_rejected")).withColumn("lang", F.col("lang_pred"))
    return found.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest id.

    Rows that repeat an id or have none count as documents of their own.
    """
    rows = written_copy(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicate_classes(rows, id_col="row").join(rows.select("row", "doc_id"), "row")
    kept = classes.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a window of a benchmark item."""
    marked = mark_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return marked.filter("contamination.n_hit = 0").select(*docs.columns)


def mask_private_details(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    masked = mask_personal_data(docs, learn_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents; one row per piece with its token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_private_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written_copy(stage(spark, docs, sf_dir), name)
    return docs
