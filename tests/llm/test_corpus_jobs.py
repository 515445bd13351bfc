"""The corpus jobs on small tables with odd rows.  All texts are made up."""

import hashlib

import pytest

import corpus_pipeline
from revflow.llm.decontamination import mark_contamination, phrase_candidates, phrase_windows
from revflow.llm.licenses import document_licenses, licence_texts, scan_licenses
from revflow.llm.near_duplicates import near_duplicate_classes
from revflow.llm.warc import header_field, read_records, write_archives

LONG = " ".join(f"term{k}" for k in range(60))


def test_near_duplicate_classes(spark):
    rows = [(1, LONG), (2, LONG.upper() + "!"), (3, LONG + " and more"), (4, None), (5, ""), (6, "other words here"), (7, "other words here"), (8, "?!"), (9, "?!"), (9, "?!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS component")
    got = sorted(map(tuple, near_duplicate_classes(docs).collect()))
    assert got == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 6), (8, 8), (9, 8), (9, 8)]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(1, LONG), (1, LONG), (None, LONG), (None, "other words here"), (None, "other words here"), (3, "a third text"), (2, "a third text"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, LONG), (None, "other words here"), (2, "a third text"), (4, None), (4, None)], key=str)


def test_contamination_counts_words_in_any_window(spark):
    items = spark.createDataFrame([("a", "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"), ("b", "Short one"), ("c", None), ("d", "...")], "item_id string, text string")
    rows = [(1, "x W1 w2,w3 w4 w5 w6 w7 w8 w9 w10 w11 y"), (2, "a short one short one"), (3, None), (4, "w1 w2 w3"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'z' AS term", "0 AS phrase")
    got = {r.doc_id: (r.contamination.n_words, r.contamination.n_hit, r.contamination.items) for r in mark_contamination(docs, items).collect()}
    assert got == {1: (13, 11, ["a"]), 2: (5, 4, ["b"]), 3: (0, 0, []), 4: (3, 0, []), 5: (0, 0, [])}
    near = spark.createDataFrame([(1, "w1 w2 w3 w4 w5 new w6 w7 w8 w9 w10 w11")], "doc_id long, text string")
    assert phrase_candidates(near, phrase_windows(items), slack=1).count() > 0


def test_archives_survive_openings_inside_pages(spark, scratch):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = ["é" * 60, "é" * 60, f"a{inner}b", None, "", inner * 3, "WARC/1.1\r\n" * 9, "x\r\n\r\n\r\n\r\n"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("*", "'u' AS url")
    write_archives(df.coalesce(1), f"{scratch}/archive")
    rows = read_records(spark, f"{scratch}/archive").select(header_field("WARC-Record-ID"), header_field("WARC-Type"), "payload_digest").collect()
    got = {int(r[0][10:-1]): (r[1], r[2]) for r in rows}
    digest = lambda k: hashlib.sha256((pages[k] or "").encode()).hexdigest()
    assert got.pop(1)[0] == "revisit"
    assert got == {k: ("response", digest(k)) for k in range(len(pages)) if k != 1}


def test_licence_comes_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/LICENSE", "Licensed under CC BY-NC 4.0."),
            ("a/b/c/y.py", "code"), ("z.py", None), (None, "Licensed under the Apache License, Version 2.0. " + LONG)]
    got = {r.path: (r.license, r.inherited) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/b/x.py"] == ("MIT", True) and got["a/b/c/y.py"] == ("CC-BY-NC-4.0", True)
    assert got["a/LICENSE"] == ("MIT", False) and got["z.py"] == (None, False)


def test_only_licence_files_pass_a_licence_on(spark, scratch):
    rows = [(1, "Released under the MIT License.", "s", "en", "a/note.txt"), (2, "A text of its own.", "s", "en", "a/b.txt"),
            (3, "Licensed under CC BY 4.0.", "s", "en", "c/LICENSE.md"), (4, "Another text.", "s", "en", "c/d/e.txt"), (5, "Released under the MIT License.", "s", "en", "c/d/license.py")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, path string")
    docs.write.parquet(f"{scratch}/paths/documents.parquet")
    docs.drop("path").write.parquet(f"{scratch}/plain/documents.parquet")
    found = lambda root: {r.doc_id: (r.license, r.inherited) for r in document_licenses(spark, root).collect()}
    own = {1: ("MIT", False), 2: (None, False), 3: ("CC-BY-4.0", False), 5: ("MIT", False)}
    assert found(f"{scratch}/paths") == {**own, 4: ("CC-BY-4.0", True)}
    assert found(f"{scratch}/plain") == {**own, 4: (None, False)}
    top = spark.createDataFrame([("LICENSE", "Released under the MIT License."), ("a/b.py", "code")], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(top).collect()} == {"LICENSE": "MIT", "a/b.py": "MIT"}


def test_full_licence_texts_are_known_and_passed_on(spark):
    texts = licence_texts()
    held = {name: f"Copyright (c) 2019 Jo Example\n\n{text}" for name, text in texts.items()}
    rows = [(f"{name}/{'LICENSE' if k % 2 else 'terms'}", text) for k, (name, text) in enumerate(held.items())] + [(f"{name}/src/a.py", "code") for name in texts]
    rows += [("own/note.txt", "We copy " + texts["MIT"][:300] + LONG * 3), ("own/a.py", "code")]
    got = {r.path: (r.license, r.inherited) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {p: v for p, v in got.items() if p.endswith("/src/a.py")} == {f"{name}/src/a.py": (name, True) for name in texts}
    assert all(got[path] == (path.split("/")[0], False) for path, text in rows if text in held.values())
    assert got["own/a.py"] == (None, False)


@pytest.fixture()
def small_corpus(spark, scratch):
    rows = [(k, f"the cat number n{k} sat on the mat with dog d{k * 7} and bird b{k * 3} in house h{k}", "en", "s", 0) for k in range(40)]
    rows += [(100, rows[0][1], "en", "s", 0), (101, None, None, None, None), (102, "%%% 123", "en", "s", 7)]
    rows += [(103, f"{rows[5][1]} mail jo@example.com about one two three four five six seven eight nine ten", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_pipeline_drops_what_each_stage_should(spark, small_corpus):
    packed = corpus_pipeline.run(spark, small_corpus)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(40))
