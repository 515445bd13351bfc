"""Counts and verdicts of the quality rules, compared with a plain Python version."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from revflow.llm.quality_rules import BASE_RULES, Rule, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if found[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
    }


def test_counts_and_base_rules_equal_plain_python(spark):
    # Made-up texts: few different words, so that passages repeat, overlap and touch.
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "a", "a b c d e", "a b c d e f a b c d e", "a a a a a a", "x y \U0001f600 é\r\nx y", "|#| <b>\n<b>\n <b>"]
    texts += ["".join(rng.choice("abc") + rng.choice([" ", "  ", "\n", " "]) for _ in range(rng.randint(3, 90))) for _ in range(60)]
    docs = spark.createDataFrame([(None if i % 7 == 0 else i // 2, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, text_counts string")
    rows = judge_quality(docs, BASE_RULES).select("text", "text_counts.*", "broken_rules").collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_counts(row["text"])
        assert {name: row[name] for name in want} == want
        broken = {"few_words": want["n_words"] < 10, "repeated_passages": 100 * want["n_repeat_words"] > 20 * want["n_words"]}
        assert row["broken_rules"] == [name for name, is_broken in broken.items() if is_broken]


def test_shares_are_compared_exactly_and_only_from_enough_words(spark):
    rules = [Rule("symbols", "n_symbols", of="n_words", most=10, from_words=10)]
    texts = ["w " * 9 + "w#", "w " * 8 + "w# w#", "w# w#"]
    judged = judge_quality(spark.createDataFrame([(t,) for t in texts], "text string"), rules)
    assert [bool(r["broken_rules"]) for r in judged.orderBy(F.monotonically_increasing_id()).collect()] == [False, True, False]


def test_running_text_stays_and_junk_goes(spark):
    prose = "The house at the end of the road was built for a family that came from the coast and it is still in use. "
    junk = " | ".join(f"keyword{i}" for i in range(60))
    judged = judge_quality(spark.createDataFrame([(1, prose + "A second line tells of the garden."), (2, junk)], "id int, text string"))
    assert {r["id"]: not r["broken_rules"] for r in judged.collect()} == {1: True, 2: False}


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "text string")).collect() == []
