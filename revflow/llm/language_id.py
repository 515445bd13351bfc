"""Name the language of a text with character language models.

Every language gets an interpolated Kneser-Ney model over character 4-grams.
The models share one sorted array of n-gram hashes per order, with a column of
log-probabilities for each language, so that one binary search per character
serves all of them.  The language with the lowest cross-entropy per character
wins.  Texts that even the winner finds far stranger than the texts it was
calibrated on are rejected.
"""

from __future__ import annotations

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

ORDER = 4
DISCOUNT = 0.75
# Labelled texts per language that a model is fitted on, and as many again to calibrate it.
TEXTS_PER_LANGUAGE = 500
UNKNOWN = "und"
# A text is rejected from this many calibrated deviations above its language's usual cross-entropy.
# Of texts in a language that the models lack, 95 in 100 lie beyond 30; of texts in a known one, 99 in 100 lie below 13.
REJECT_AT = 25.0

_not_letters = re.compile(r"[\W\d_]+")
_mix = np.uint64(0x9E3779B97F4A7C15)


def letters(text: str | None) -> str:
    """Lower-case letters with single spaces between words; empty if there are none."""
    return _not_letters.sub(" ", (text or "").lower()).strip()


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position from ``order - 1`` on."""
    out = np.zeros(len(codes) - order + 1, np.uint64)
    for k in range(order):
        out = (out ^ codes[k : k + len(out)]) * _mix
        out ^= out >> np.uint64(29)
    return out


@dataclass
class LanguageModels:
    """Log-probabilities by n-gram hash for every language, one array per order."""

    languages: list[str]
    hashes: list[np.ndarray]  # by order, sorted
    logp: list[np.ndarray]  # by order: [n-gram, language]
    backoff: list[np.ndarray]  # by order: log weight left for unseen followers of the n-gram
    unseen: np.ndarray  # log-probability of a character no language has
    usual: np.ndarray | None = None  # by language: usual cross-entropy of its texts
    spread: np.ndarray | None = None  # by language: deviation of one character's share

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character under each language, and the characters scored.

        ``texts`` are as :func:`letters` gives them; an empty one scores zero.
        """
        pad = " " * (ORDER - 1)
        codes = _codes("".join([f"{pad}{t} " for t in texts]))
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        ends = np.cumsum(sizes + ORDER - 1)
        logp = np.zeros((len(codes), len(self.languages)), np.float32)
        todo = np.arange(ORDER - 1, len(codes))
        for order in range(ORDER, 0, -1):
            at, found = self._find(_hashes(codes, order)[todo - order + 1], order)
            logp[todo[found]] += self.logp[order - 1][at[found]]
            todo = todo[~found]
            if order > 1 and len(todo):
                at, found = self._find(_hashes(codes, order - 1)[todo - order + 1], order - 1)
                logp[todo[found]] += self.backoff[order - 2][at[found]]
        logp[todo] += self.unseen
        total = np.vstack([np.zeros(len(self.languages)), np.cumsum(logp, axis=0, dtype=np.float64)])
        return (total[ends - sizes] - total[ends]) / np.maximum(sizes, 1)[:, None], sizes - 1

    def _find(self, wanted: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        have = self.hashes[order - 1]
        at = np.minimum(np.searchsorted(have, wanted), len(have) - 1)
        return at, have[at] == wanted

    def deviation(self, entropy: np.ndarray, chars: np.ndarray, best: np.ndarray) -> np.ndarray:
        """How far each text's cross-entropy lies above what is usual for its language."""
        usual, spread = self.usual[best], self.spread[best]
        return (entropy[np.arange(len(best)), best] - usual) / (spread * (0.25 + 1 / np.sqrt(np.maximum(chars, 1))))


def gram_counts(texts: pd.Series) -> Counter:
    pad, counts = " " * (ORDER - 1), Counter()
    for text in map(letters, texts):
        if text:
            padded = f"{pad}{text} "
            counts.update([padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)])
    return counts


def fit_models(counts: pd.DataFrame) -> LanguageModels:
    """Kneser-Ney models from ``lang``, ``gram`` (``ORDER`` characters) and ``n``."""
    languages = sorted(counts["lang"].unique())
    grams, at = np.unique(counts["gram"].to_numpy(dtype=f"<U{ORDER}"), return_inverse=True)
    n = np.zeros((len(grams), len(languages)))
    np.add.at(n, (at, np.searchsorted(languages, counts["lang"])), counts["n"])
    levels = [(grams, n)]
    for order in range(ORDER - 1, 0, -1):  # lower orders count in how many places an n-gram can follow
        longer, seen = levels[0]
        ends = np.array([g[1:].ljust(order) if len(g) <= order else g[1:] for g in _padded(longer, order + 1)], f"<U{order}")
        starts = np.array([g[:-1] for g in _padded(longer, order + 1)], f"<U{order}")
        shorter = np.unique(np.concatenate([ends, starts]))
        places = np.zeros((len(shorter), len(languages)))
        np.add.at(places, np.searchsorted(shorter, ends), seen > 0)
        levels.insert(0, (shorter, places))
    alphabet = len(levels[0][0]) + 1
    lower = np.full((1, len(languages)), 1 / alphabet)
    tables, backoffs, weight = [], [], None
    for order, (level, seen) in enumerate(levels, 1):
        padded = _padded(level, order)
        if order == 1:
            prefix = suffix = np.zeros(len(level), np.int64)
            contexts = 1
        else:
            below = levels[order - 2][0]
            prefix = np.searchsorted(below, np.array([g[:-1] for g in padded], below.dtype))
            suffix = np.searchsorted(below, np.array([g[1:] for g in padded], below.dtype))
            contexts = len(below)
        total, kinds = np.zeros((contexts, len(languages))), np.zeros((contexts, len(languages)))
        np.add.at(total, prefix, seen)
        np.add.at(kinds, prefix, seen > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        p = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[prefix], 1) + weight[prefix] * lower[suffix]
        tables.append(p)
        backoffs.append(np.log(weight))
        lower = p
    hashes, logp, left = [], [], []
    for order, (level, _) in enumerate(levels, 1):
        keys = _hashes(_codes("".join(_padded(level, order))), order)[::order]
        by_key = np.argsort(keys)
        hashes.append(keys[by_key])
        logp.append(np.log(tables[order - 1])[by_key].astype(np.float32))
        left.append(backoffs[order][by_key].astype(np.float32) if order < ORDER else np.zeros((0, len(languages)), np.float32))
    return LanguageModels(languages, hashes, logp, left, (backoffs[0][0] - np.log(alphabet)).astype(np.float32))


def _padded(grams: np.ndarray, order: int) -> list[str]:
    return [str(g).ljust(order) for g in grams]


def steps(texts: list[str], characters: int = 250_000) -> Iterator[list[int]]:
    """Places of the texts that are not empty, about 250,000 characters at a time."""
    step, size = [], 0
    for i, text in enumerate(texts):
        if text:
            step.append(i)
            size += len(text)
            if size > characters:
                yield step
                step, size = [], 0
    if step:
        yield step


def learn_languages(
    docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModels | None:
    """Fit and calibrate the models on labelled ``docs``; None if no text has letters.

    Half of a bounded sample is counted, by Spark; the other half shows each
    language's usual cross-entropy.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = class_sample(rows.filter(F.col("text").rlike(r"\p{L}")), "lang", 2 * texts_per_language, "id")
    counted = F.crc32(F.concat(F.lit("count"), F.col("id").cast("string"))) % 2 == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = gram_counts(texts)
                yield pd.DataFrame({"lang": lang, "gram": list(found.keys()), "n": list(found.values())})

    gathered = (
        sample.filter(counted).select("lang", "text").mapInPandas(count, "lang string, gram string, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    if gathered.empty:  # a handful of texts: count them all
        found = sample.select("lang", "text").toPandas()
        parts = [pd.DataFrame({"lang": k, "gram": list(c), "n": list(c.values())}) for k, t in found.groupby("lang")["text"] if (c := gram_counts(t))]
        if not parts:
            return None
        gathered = pd.concat(parts)
    models = fit_models(gathered)
    held = docs.sparkSession.sparkContext.broadcast(models)

    def own_entropy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["lang"].isin(held.value.languages)]
            clean, own = [letters(t) for t in batch["text"]], np.searchsorted(held.value.languages, batch["lang"])
            for step in steps(clean):
                entropy, chars = held.value.cross_entropy([clean[i] for i in step])
                yield pd.DataFrame({"own": own[step], "ours": entropy[np.arange(len(step)), own[step]], "chars": chars})

    known = sample.filter(~counted).select("lang", "text").mapInPandas(own_entropy, "own int, ours double, chars long").toPandas()
    models.usual, models.spread = np.full(len(models.languages), 3.0), np.full(len(models.languages), 1.0)
    if len(known):
        own, ours, chars = (known[c].to_numpy() for c in ("own", "ours", "chars"))
        for k in range(len(models.languages)):
            if (own == k).any():
                models.usual[k] = np.median(ours[own == k])
                off = np.abs(ours[own == k] - models.usual[k]) / (0.25 + 1 / np.sqrt(np.maximum(chars[own == k], 1)))
                models.spread[k] = max(0.05, 1.5 * np.median(off))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected``.

    A text that is null or has no letter, or any text when there are no models,
    is ``und`` with score 0 and rejected.  Ties go to the first language by name.
    Earlier columns of these names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(models)
    added = ["lang_pred", "lang_score", "lang_rejected"]
    kept = docs.drop(*added)

    def name(texts: pd.Series) -> pd.DataFrame:
        models, out = held.value, pd.DataFrame({"lang_pred": UNKNOWN, "lang_score": 0.0, "lang_rejected": True}, index=range(len(texts)))
        said = texts.tolist()
        for some in steps(said) if models else []:
            clean = {i: found for i in some if (found := letters(said[i]))}
            if not clean:
                continue
            step = list(clean)
            entropy, chars = models.cross_entropy(list(clean.values()))
            best = entropy.argmin(axis=1)
            odds = np.exp((entropy.min(axis=1)[:, None] - entropy) * np.minimum(chars, 100)[:, None])
            out.loc[step, "lang_pred"] = np.array(models.languages, object)[best]
            out.loc[step, "lang_score"] = 1 / odds.sum(axis=1)
            out.loc[step, "lang_rejected"] = models.deviation(entropy, chars, best) > REJECT_AT
        return out

    # Declared nondeterministic, as a filter on its result would otherwise score every text a second time.
    scored = F.pandas_udf(name, "lang_pred string, lang_score double, lang_rejected boolean").asNondeterministic()
    return kept.withColumn("_named", scored(F.col(text_col))).select(*kept.columns, *[f"_named.{c}" for c in added])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of the learning folds."""
    docs = spark.read.parquet(table_path(root, "documents"))
    models = learn_languages(docs.filter(learning_fold()))
    named = identify_languages(docs.select("doc_id", "text"), models)
    return named.select(
        "doc_id", (~learning_fold()).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected"
    )
