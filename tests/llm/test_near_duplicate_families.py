"""Large families of edited texts.  All texts are made up."""

import random

from revflow.llm import near_duplicates as nd


def _edited(words, edits, name):
    words = list(words)
    for k, at in enumerate(random.Random(name).sample(range(0, len(words), 6), edits)):
        words[at] = f"{name}x{k}"
    return " ".join(words)


def _brute_force(texts):
    shingles, names = [nd.Shingles()(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            if names[a] != names[b] and nd.aligned_similarity(shingles[a], shingles[b])[0] >= nd.SIMILARITY:
                low, high = sorted((names[a], names[b]))
                names = [low if n == high else n for n in names]
    return names


def test_texts_edited_apart_are_not_all_compared(spark, monkeypatch):
    base = [f"word{k}" for k in range(150)]
    texts = [_edited(base, 5, f"far{k}") for k in range(150)]  # too different from each other and from the original
    texts += [_edited(base, 1, f"near{k}") for k in range(30)]
    texts += [_edited(texts[k].split(), 1, f"again{k}") for k in range(20)]  # linked to one of the first only
    compared, compare = [], nd._compared
    monkeypatch.setattr(nd, "_compared", lambda pairs, docs: compared.append(pairs.count()) or compare(pairs, docs))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.class_id for r in nd.near_duplicate_classes(docs).orderBy("doc_id").collect()]
    assert got == _brute_force(texts)
    assert sum(compared) < 5 * len(texts)  # 7,644 of 19,900 pairs share a sketch with a hub


def test_an_id_with_several_texts_keeps_its_links(spark):
    base = [f"word{k}" for k in range(150)]
    rows = [(k, _edited(base, 5, f"far{k}")) for k in range(60)]
    rows += [(k, f"a second text of document {k}") for k in range(20, 40)] + [(k + 100, _edited(text.split(), 1, f"again{k}")) for k, text in rows[:40]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = dict(map(tuple, nd.near_duplicate_classes(docs).collect()))
    assert got == {k: k for k in range(60)} | {k + 100: k for k in range(40)}


def test_new_links_join_whole_components(spark):
    old = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "id long, component long")
    links = spark.createDataFrame([(2, 6), (3, 4), (4, 9), (8, 9)], "a long, b long")
    got = sorted(map(tuple, nd._linked(old, links).collect()))
    assert got == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 1), (6, 1), (8, 3), (9, 3)]
