"""Rows without an id keep their right answer, and archives may hold any bytes.  All texts are made up."""

import hashlib
import os

from revflow.llm.decontamination import mark_contamination
from revflow.llm.near_duplicates import near_duplicate_classes
from revflow.llm.warc import END, OPENING, header_field, read_records, write_archives

PASSAGE = "one two three four five six seven eight nine ten"


def test_passages_are_found_in_documents_without_an_id(spark):
    rows = [(None, f"so {PASSAGE} it is"), (None, "a clean text of a few words"), (5, "clean too"), (5, PASSAGE)]
    marked = mark_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("q", PASSAGE)], "item_id string, text string"))
    assert {r["text"]: r["contamination"]["n_hit"] for r in marked.collect()} == {rows[0][1]: 10, rows[1][1]: 0, "clean too": 0, PASSAGE: 10}


def test_documents_without_an_id_join_the_class_of_their_words(spark):
    rows = [(None, PASSAGE), (4, PASSAGE.upper()), (None, "of its own"), (7, "another text")]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 4), (4, 4), (None, None), (7, 7)], key=str)


def test_a_page_without_an_id_breaks_no_archive(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a"), (None, "u", "b"), (3, None, "c"), (4, "u", None)], "page_id long, url string, html string").coalesce(1)
    write_archives(pages, f"{scratch}/pages")
    assert read_records(spark, f"{scratch}/pages").count() == 4


def test_payloads_in_other_encodings_are_read_as_they_are(spark, scratch):
    os.makedirs(f"{scratch}/raw")
    opening = OPENING.encode()
    payloads = [b"caf\xe9 \xff\xfe", b"\x80" * 9 + opening + b"\xe9 inside", b"plain"]
    with open(f"{scratch}/raw/a.warc", "wb") as file:
        for n, payload in enumerate(payloads):
            file.write(opening + f"WARC-Record-ID: {n}\r\nContent-Length: {len(payload)}".encode() + END.encode() + payload + END.encode())
    records = read_records(spark, f"{scratch}/raw").select(header_field("WARC-Record-ID").alias("n"), "payload_digest").collect()
    assert {int(r["n"]): r["payload_digest"] for r in records} == {n: hashlib.sha256(p).hexdigest() for n, p in enumerate(payloads)}
