"""Score documents for toxicity and find the sentences to blame.

Labels say only whether a document is toxic.  Multiple-instance learning fits
a logistic score for every sentence such that the document's probability, the
noisy-or of its sentences, agrees with its label: one offending sentence is
enough, and a clean document needs every sentence clean.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.llm.samples import class_sample, learning_fold
from revflow.sources.raw import table_path

# Labelled documents per class that the model is fitted on.
TEXTS_PER_CLASS = 2500
# A word or beginning counts once it is in this many of them.
LEAST_TEXTS = 4

# Lengths of the word beginnings that count beside the word itself, so that
# inflected and compound forms of an insult share what is learned.
BEGINNINGS = (5, 6, 7)

_sentence = re.compile(r"[^.!?\n]+")
_word = re.compile(r"[^\W\d_]+")


def sentences(text: str | None) -> list[tuple[int, int]]:
    """Start and end of every sentence; an empty text is one empty sentence."""
    return [m.span() for m in _sentence.finditer(text or "")] or [(0, 0)]


def word_features(word: str) -> list[str]:
    return [word, *[f"{word[:n]}-" for n in BEGINNINGS if len(word) > n]]


@dataclass
class SentenceModel:
    """Weights of words and their beginnings, and the score of a sentence without any."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self.by_word: dict[str, float] = {}  # sums of the weights, for words already met

    def hazards(self, text: str) -> list[float]:
        """For every sentence, minus the log-probability that it is clean."""
        by_word, out = self.by_word, []
        if len(by_word) > 500_000:
            by_word.clear()
        for start, end in sentences(text):
            words = set(_word.findall(text[start:end].lower()))
            for word in words.difference(by_word):
                by_word[word] = sum([self.weights.get(f, 0.0) for f in word_features(word)])
            score = self.bias + sum([by_word[word] for word in words])
            out.append(math.log1p(math.exp(score)) if score < 30 else score)
        return out


def fit_sentences(texts: list[str], toxic: np.ndarray, weight: np.ndarray, steps: int = 250, decay: float = 0.3) -> SentenceModel:
    """Maximum likelihood under the noisy-or, with a penalty on large word weights."""
    found = [[[f for w in set(_word.findall(t[a:b].lower())) for f in word_features(w)] for a, b in sentences(t)] for t in texts]
    spread = Counter(w for doc in found for w in set().union(*doc))
    index = {w: i for i, w in enumerate(sorted(w for w, n in spread.items() if n >= LEAST_TEXTS))}
    word_at, sentence_at, doc_at, s = [], [], [], 0
    for d, doc in enumerate(found):
        for words in doc:
            known = [index[w] for w in words if w in index]
            word_at += known
            sentence_at += [s] * len(known)
            doc_at.append(d)
            s += 1
    word_at, sentence_at, doc_at = (np.array(x, np.int64) for x in (word_at, sentence_at, doc_at))
    weight, toxic = weight / weight.sum(), toxic.astype(bool)
    w, mean, square = (np.zeros(len(index) + 1) for _ in range(3))
    w[-1] = -5.0
    for step in range(1, steps + 1):  # Adam over the whole sample
        score = np.bincount(sentence_at, w[word_at], s) + w[-1]
        hazard = np.bincount(doc_at, np.logaddexp(0, score), len(texts))
        pull = np.where(toxic, -1 / np.expm1(np.maximum(hazard, 1e-6)), 1.0) * weight
        slope = pull[doc_at] / (1 + np.exp(-score))
        grad = np.append(np.bincount(word_at, slope[sentence_at], len(index)), slope.sum())
        grad[:-1] += decay * w[:-1] / len(texts)
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel({k: float(w[i]) for k, i in index.items() if abs(w[i]) > 1e-3}, float(w[-1]))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> SentenceModel:
    """Fit the sentence model on a bounded sample of labelled documents.

    Only the chosen ids are sent to the documents, never the texts to the
    labels.  With no labels, or one class alone, every text scores low.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).filter("id is not null").dropDuplicates(["id"])
    chosen = class_sample(marked, "toxic", texts_per_class, "id")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").toPandas().sort_values("id", ignore_index=True)
    if rows["toxic"].nunique() < 2:
        return SentenceModel({}, -5.0)
    return fit_sentences(list(rows["text"]), rows["toxic"].to_numpy() == 1, rows["class_weight"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``, the sentences to blame.

    A span has ``start`` and ``end`` in code points and its own ``score``; a
    sentence is listed from a score of 0.5.  Null and empty texts get the score
    of one empty sentence.  Earlier columns of these names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = held.value
        for part in texts:
            rows = []
            for text in part:
                hazards = model.hazards(text or "")
                spans = [
                    {"start": a, "end": b, "score": -float(np.expm1(-h))}
                    for (a, b), h in zip(sentences(text), hazards, strict=True) if h > np.log(2)
                ] if max(hazards) > np.log(2) else []
                rows.append((-float(np.expm1(-sum(hazards))), spans))
            yield pd.DataFrame(rows, columns=["toxicity", "toxic_spans"])

    kept = docs.drop("toxicity", "toxic_spans")
    scored = F.pandas_udf(score, "toxicity double, toxic_spans array<struct<start: int, end: int, score: double>>")
    return kept.withColumn("_scored", scored(F.col(text_col))).select(*kept.columns, "_scored.toxicity", "_scored.toxic_spans")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of the learning folds."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    model = learn_toxicity(docs, labels.filter(learning_fold()))
    return score_toxicity(docs, model).select(
        "doc_id", (~learning_fold()).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans",
    )
