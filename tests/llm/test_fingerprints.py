"""Fingerprints against a plain winnowing of the same made-up texts."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from revflow.llm import fingerprints as fp

_SIGNS = "぀-ヿ一-鿿"


def plain_marks(text):
    """(upper 36 bits of the hash, word position) of every chosen gram, in text order."""
    def hashed(words):
        seed = 42
        for word in words:
            seed = xxhash.xxh64_intdigest(word.encode(), seed)
        return seed >> 28

    words = re.findall(rf"[{_SIGNS}]|[^\W_{_SIGNS}]+", text.lower())
    if not words:
        return [(hashed([text]), 0)] if text else []
    grams = [(hashed(words[k:k + fp.GRAM]), k) for k in range(max(1, len(words) - fp.GRAM + 1))]
    chosen = []
    for k in range(max(1, len(grams) - fp.WINDOW + 1)):
        mark = min(grams[k:k + fp.WINDOW], key=lambda gram: (gram[0], -gram[1]))
        if mark not in chosen:
            chosen.append(mark)
    return chosen


def plain_likeness(a, b):
    a, b = ({h for h, _ in plain_marks(t)} for t in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["one", "Two", "three", "fo-ur", "5", "日本", "かな", "été"]
    long = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(20)]
    return [*long, long[0], "again " * 40, "", None, "?!", "...", "a b c", "a b c d", "😀 smile at this"]


def test_marks_equal_plain_winnowing(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = fp.fingerprint(rows, name="m").select("id", fp.mark_hashes("m").alias("hashes"), fp.mark_positions("m").alias("at")).collect()
    for r in got:
        want = plain_marks(texts[r.id] or "")
        assert r.at == [at for _, at in want]
        assert r.hashes == list(dict.fromkeys(h for h, _ in want))


def test_a_shared_passage_always_shares_a_mark(spark):
    rng = random.Random(8)
    passage = [f"p{k}" for k in range(fp.GRAM + fp.WINDOW - 1)]
    mixed = lambda: " ".join([f"w{rng.random()}" for _ in range(rng.randint(0, 30))] + passage + [f"w{rng.random()}" for _ in range(rng.randint(0, 30))])
    pairs = spark.createDataFrame([(mixed(), mixed()) for _ in range(40)], "a string, b string")
    shared = F.size(F.array_intersect(fp.mark_hashes(fp.marks("a")), fp.mark_hashes(fp.marks("b"))))
    assert pairs.filter(shared == 0).count() == 0


@pytest.mark.parametrize("block_rows", [2000, 3])
def test_edits_and_successors_equal_a_plain_loop(spark, scratch, texts, monkeypatch, block_rows):
    monkeypatch.setattr(fp, "BLOCK_ROWS", block_rows)
    ids = random.Random(2).sample(range(1000), len(texts))
    docs = sorted(zip(ids, texts), reverse=True)
    spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, marks int").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in fp.edited_fingerprints(spark, scratch).collect()}
    assert len(got) == len(docs)
    for k, (doc_id, text) in enumerate(docs):
        text, after = text or "", docs[(k + 1) % len(docs)][1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == pytest.approx(plain_likeness(text, edited)) and r.near_next == pytest.approx(plain_likeness(text, after))
        assert (r.fingerprint == r.edited_fingerprint) == (plain_marks(text) == plain_marks(edited))


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert fp.edited_fingerprints(spark, scratch).count() == 0
