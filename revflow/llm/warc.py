"""Write web pages to WARC archives and read the archives back in parallel.

An archive is read in pieces by many tasks, and a piece may begin anywhere.
The line that opens a record may also occur inside a page, so finding it does
not prove that a record starts there.  Each task therefore only proposes
candidates, with the offset at which each one's successor would have to start.
A candidate is a record if the chain of successors from the start of the file
reaches it, which pointer jumping settles in logarithmically many joins over
offsets alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revflow.functions.lookup import bounded_broadcast
from revflow.session import work_root, written_copy
from revflow.sources.raw import table_path

OPENING = "WARC/1.1\r\n"
END = "\r\n\r\n"
# Payloads below this many bytes are always stored, as a reference would save nothing.
LEAST_SHARED = 100
# Pages per archive file at most.
PAGES_PER_FILE = 50_000

_length = re.compile(rb"^Content-Length:[ \t]*([0-9]{1,18})[ \t]*\r?$", re.I | re.M)


def revisits(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    """``id``, ``first``: pages whose payload equals that of a page with a smaller id."""
    keyed = pages.select(
        F.col(id_col).alias("id"), F.sha2(F.coalesce(html_col, F.lit("")), 256).alias("digest"),
        F.octet_length(F.coalesce(html_col, F.lit(""))).alias("size"),
    ).filter(F.col("size") >= LEAST_SHARED)
    keyed = written_copy(keyed.select("id", "digest"), "payload-digests")
    first = keyed.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return keyed.join(first, "digest").filter("id > first").select("id", "first")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for each page below ``path``.

    Of the pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one
    with the smallest id is a ``response``; the others are ``revisit`` records
    that name it and carry no payload.  Null html is an empty payload, a null
    url an empty target.  Rows repeated whole give the response again.  Ids
    must be whole numbers or text without line breaks; a page without one is a
    response with an empty name.
    """
    shared = bounded_broadcast(written_copy(revisits(pages, id_col, html_col), "revisits"))
    page = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(url_col, F.lit("")), r"\s", "%20").alias("url"),
        page.alias("html"), F.sha2(page, 256).alias("digest"), F.octet_length(page).alias("size"),
    ).join(shared, "id", "left")
    again = F.col("first").isNotNull()
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">\r\n"))
    record = F.concat(
        F.lit(f"{OPENING}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), uri(F.col("id")),
        F.lit("WARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest",
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            F.regexp_replace(uri(F.col("first")), "\r\n", ""), F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.when(again, F.lit("0")).otherwise(F.col("size").cast("string")),
        F.lit(END), F.when(again, "").otherwise(F.col("html")),
    )
    # The text writer puts the end of a record behind every row, on any file system.
    rows.select(record.alias("record")).write.option("lineSep", END).option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut before every opening line, in file order within each split."""
    return (
        spark.read.option("lineSep", OPENING).text(path)
        .select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    )


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """One row per piece: where it lies in its split and what record it would open.

    ``step`` is the distance to the successor, null if the piece is no record.
    ``digest`` covers the payload if the piece holds all of it.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        where, at, number = None, 0, 0
        for batch in batches:
            rows = []
            for value, file, split in zip(batch["value"], batch["file"], batch["split"], strict=True):
                if (file, split) != where:
                    where, at, number = (file, split), 0, 0
                head, parted, body = value.partition(END.encode())
                m = _length.search(head) if parted else None
                step = digest = None
                size = len(value) + len(OPENING)
                if m:
                    length = int(m[1])
                    step = len(OPENING) + len(head) + len(END) + length + len(END)
                    digest = hashlib.sha256(body[:length]).hexdigest() if len(body) >= length else None
                rows.append((file, split, number, at, size, step, head.decode("utf-8", "replace") if m else None, digest))
                at += size
                number += 1
            yield pd.DataFrame(rows, columns=["file", "split", "number", "at", "size", "step", "head", "digest"]).astype({"step": "Int64"})

    return _pieces(spark, path).mapInPandas(
        read, "file string, split long, number long, at long, size long, step long, head string, digest string"
    )


def reachable(chain: DataFrame) -> DataFrame:
    """The candidates that the chain of successors reaches from the first record of each file.

    ``chain`` has ``file``, ``start`` and ``next``.  In every round, what a
    reached candidate points to is reached too, and all pointers double their
    length, so a file of n records takes about log2(n) rounds.
    """
    state = written_copy(chain.select("file", "start", "next", (F.col("start") == 0).alias("reached")), "record-chain")
    reached = -1
    while (now := state.filter("reached").count()) > reached:
        reached = now
        hit = state.filter("reached").select("file", F.col("next").alias("start")).distinct().withColumn("hit", F.lit(True))
        after = state.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        state = written_copy(
            state.join(hit, ["file", "start"], "left").join(after, ["file", "next"], "left").select(
                "file", "start", F.col("after").alias("next"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached")
            ),
            "record-chain",
        )
    return state.filter("reached").select("file", "start")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives below ``path``: ``file``, ``start``, ``header`` and
    ``payload_digest``, computed from the payload as it was read.

    Payloads are bytes in any encoding; headers are UTF-8.  Openings inside
    payloads are no records.  A folder without records gives no rows.
    """
    found = written_copy(_candidates(spark, path), "record-candidates")
    # A piece's offset in its file is that of its split, the sizes of all splits before it.
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = found.groupBy("file", "split").agg(F.sum("size").alias("bytes")).select(
        "file", "split", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base")
    )
    # The text before the first opening line is a piece too: it is empty, and record offsets count from its end.
    placed = found.join(splits, ["file", "split"]).withColumn("start", F.col("base") + F.col("at") - len(OPENING))
    chain = placed.filter("step is not null").select("file", "start", (F.col("start") + F.col("step")).alias("next"))
    real = reachable(chain)
    records = placed.join(real, ["file", "start"]).select("file", "start", F.col("head").alias("header"), "digest", "step")
    whole = records.filter("digest is not null").select("file", "start", "header", F.col("digest").alias("payload_digest"))
    parted = written_copy(records.filter("digest is null").select("file", "start", "header", "step"), "parted-records")
    if parted.isEmpty():
        return whole
    return whole.unionByName(_joined(spark, path, placed, parted))


def _joined(spark: SparkSession, path: str, placed: DataFrame, parted: DataFrame) -> DataFrame:
    """Records whose payload holds the opening line, put together from their pieces."""
    owner = F.last("opens", ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    starts = parted.select("file", "start", F.lit(True).alias("is_parted"))
    real = placed.join(starts, ["file", "start"], "left").withColumn("opens", F.when(F.col("is_parted"), F.col("start")))
    ends = parted.select("file", F.col("start").alias("opens"), "header", (F.col("start") + F.col("step")).alias("end"))
    needed = (
        real.select("file", "split", "number", "start", owner.alias("opens")).join(ends, ["file", "opens"]).filter("start < end")
    )
    needed = bounded_broadcast(written_copy(needed.select("file", "split", "number", "start", "opens"), "record-pieces"))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        where, n = None, 0
        for batch in batches:
            numbers = []
            for key in zip(batch["file"], batch["split"], strict=True):
                where, n = key, (n + 1 if key == where else 0)
                numbers.append(n)
            yield batch.assign(number=numbers)

    pieces = _pieces(spark, path).mapInPandas(number, "value binary, file string, split long, number long")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))), lambda p: p["value"].cast("string")), OPENING)
    joined = pieces.join(needed, ["file", "split", "number"]).groupBy("file", "opens").agg(text.alias("text"))
    body = F.expr("substring(cast(text AS binary), octet_length(header) + 5, step - octet_length(header) - 18)")
    return joined.withColumnRenamed("opens", "start").join(parted, ["file", "start"]).select(
        "file", "start", "header", F.sha2(body, 256).alias("payload_digest")
    )


def header_field(name: str) -> F.Column:
    """The value of a header field, null if it is missing."""
    value = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and list the records."""
    import uuid

    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    path = f"{work_root(spark)}/revflow/archives/{uuid.uuid4().hex}"
    write_archives(pages, path)
    records = read_records(spark, path)
    kind, page = header_field("WARC-Type"), lambda field: F.regexp_extract(header_field(field), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    again = kind == "revisit"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.coalesce(header_field("WARC-Payload-Length"), header_field("Content-Length")).cast("long").alias("payload_bytes"),
        F.when(again, F.substring(header_field("WARC-Payload-Digest"), 8, 64)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        kind.alias("record_type"),
        F.when(again, page("WARC-Refers-To")).alias("refers_to"),
    )
