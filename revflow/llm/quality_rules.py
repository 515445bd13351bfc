"""Quality rules for documents, compiled from a table of thresholds into one projection.

A rule compares a count of a text with a bound, or with a share of another
count, in whole numbers.  All counts and verdicts are built-in expressions over
a document's own row: nothing is shuffled, and no user function runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.sources.raw import table_path

SYMBOLS = "[#*$%&|<>]"
# Words in a repeated passage.
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "with", "on", "by", "as", "be", "this", "are", "at", "from",
    "der", "die", "und", "den", "von", "zu", "das", "sich", "mit", "auf", "des", "für", "ist", "nicht", "im", "dem", "ein", "eine",
    "de", "la", "le", "et", "les", "en", "un", "du", "une", "que", "est", "pour", "par", "dans", "qui", "sur", "au", "pas", "avec",
    "el", "y", "los", "las", "se", "del", "por", "con", "no", "una", "su", "para", "es", "al", "lo",
)


@dataclass(frozen=True)
class Rule:
    """``count`` must lie within the bounds.

    With ``of``, the bounds are per cent of that other count.  The rule judges
    only texts of at least ``from_words`` words, as shares say little about
    short ones.
    """

    name: str
    count: str
    of: str | None = None
    least: int | None = None
    most: int | None = None
    from_words: int = 0


# Texts that fail one of these are junk in any language.
BASE_RULES = (
    Rule("few_words", "n_words", least=10),
    Rule("repeated_passages", "n_repeat_words", of="n_words", most=20),
)

RULES = (
    Rule("short_words", "word_chars", of="n_words", least=200),
    Rule("long_words", "word_chars", of="n_words", most=2000),
    Rule("many_symbols", "n_symbols", of="n_words", most=15),
    Rule("repeated_lines", "n_dup_lines", of="n_lines", most=40),
    # Running text holds 20 to 50 per cent of them; lists of keywords hold none.
    Rule("few_stop_words", "n_stop_words", of="n_words", least=4, from_words=40),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside a window of ``WINDOW`` words that occurs at least twice in the text.

    Windows are compared by 64-bit hashes.  Only a text in which two are equal
    has them sorted with their places, so that equal ones lie side by side; the
    work grows as n log n with the words.
    """
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    keys = F.transform(starts, lambda i: F.xxhash64(*[words[i + k] for k in range(WINDOW)]))
    return _with(keys, lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), _covered_words(F.transform(found, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
    ).otherwise(F.lit(0)).cast("long"))


def _covered_words(windows: Column) -> Column:
    equal = lambda row, other: F.coalesce(row["key"] == other["key"], F.lit(False))
    repeated = _with(F.sort_array(windows), lambda rows: F.filter(
        rows, lambda row, i: F.when(i > 0, equal(row, F.get(rows, i - 1))).otherwise(F.lit(False)) | equal(row, F.get(rows, i + 1))
    ))
    covered = _with(F.sort_array(F.transform(repeated, lambda row: row["at"])), lambda at: F.transform(
        at, lambda start, i: F.when(i == 0, F.lit(WINDOW)).otherwise(F.least(F.lit(WINDOW), start - F.get(at, i - 1)))
    ))
    return F.aggregate(covered, F.lit(0), lambda total, n: total + n)


def text_counts(text: Column) -> Column:
    """A struct of the counts that rules can name; null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one),
    ``n_repeat_words`` (in repeated passages) and ``n_stop_words``.
    """
    text = F.coalesce(text, F.lit(""))
    of_words = _with(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda word: word.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    ))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = _with(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    ))
    return _with(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda of: F.struct(
        *[of["words"][name].alias(name) for name in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")],
        *[of["lines"][name].alias(name) for name in ("n_lines", "n_dup_lines")],
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    ))


def broken_rules(counts: Column, rules: Iterable[Rule]) -> Column:
    """Names of the rules that a text with these counts breaks, in table order."""
    names = []
    for rule in rules:
        # A bound in per cent is compared without dividing, so that nothing is rounded.
        count = counts[rule.count] * (100 if rule.of else 1)
        per = counts[rule.of] if rule.of else F.lit(1)
        low = count < rule.least * per if rule.least is not None else F.lit(False)
        high = count > rule.most * per if rule.most is not None else F.lit(False)
        names.append(F.when((low | high) & (counts["n_words"] >= rule.from_words), F.lit(rule.name)))
    return F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")


def judge_quality(docs: DataFrame, rules: Iterable[Rule] = (*BASE_RULES, *RULES), text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_counts`` and ``broken_rules``; texts that break no rule are worth keeping.

    Every row is judged alone and stays, repeated rows and null ids included.
    A null or empty text has no words and breaks the rule on few words.  Columns
    of these two names in ``docs`` are replaced.
    """
    counted = docs.withColumn("text_counts", text_counts(F.col(text_col)))
    return counted.withColumn("broken_rules", broken_rules(F.col("text_counts"), rules))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    judged = judge_quality(docs)
    base = [rule.name for rule in BASE_RULES]
    return judged.select(
        "doc_id", *[f"text_counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.arrays_overlap("broken_rules", F.array(*map(F.lit, base))).alias("base_failed"),
        (F.size("broken_rules") == 0).alias("kept"), "broken_rules",
    )
