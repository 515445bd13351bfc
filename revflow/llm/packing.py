"""Pack tokenised documents into training sequences of a fixed length.

Best-fit decreasing: a document longer than a window is first cut into full
windows, which need no search.  What is left over is placed longest first,
each piece into the open window with the least room that still holds it.  A
segment tree over the remaining capacities finds that window in a few steps.

Every task packs the documents it has read, block by block, so nothing is
shuffled and memory is bounded by a block.  A task that is run again reads the
same rows and gives the same sequences.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.sources.raw import table_path

WINDOW = 4096
# Tokens that one block holds at most before it is packed (4 bytes each), plus one document.
BLOCK_TOKENS = 12_000_000
# Distinct words whose ids a worker remembers.
CACHED_WORDS = 700_000


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, remembered by word.

    The vocabulary drops white space and never joins characters across it, so
    a text's ids are those of its words in turn.
    """

    # A Latin word with any marks behind it: both parts reach the merge table directly.
    _plain = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!\"#$%&()*+,\-./:;=>?@\[\\\]^_`{|}~]*)")

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        # Byte-level vocabularies write each byte as one printable character.
        self.as_printable = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
        self.direct = sys.byteorder == "little" and all(map(self._agrees, ("The", "élan", "Straße,")))

    def _agrees(self, word: str) -> bool:
        return self._merged(word) == self._encoded(word)

    def _encoded(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, word: str) -> bytes | None:
        if not (m := self._plain.fullmatch(word)):
            return None
        letters, marks = m.groups()
        return self._part(letters.lower()) + (self._part(marks) if marks else b"")

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            raw = part if part.isascii() else part.encode().decode("latin-1").translate(self.as_printable)
            ids = self.parts[part] = array("I", [t.id for t in self.merge(raw)]).tobytes()
        return ids

    def __call__(self, text: str) -> bytes:
        words, known = text.split(), self.known
        if len(known) > CACHED_WORDS:
            known.clear()
            self.parts.clear()
        for word in set(words).difference(known):
            ids = self._merged(word) if self.direct else None
            known[word] = self._encoded(word) if ids is None else ids
        return b"".join([known[word] for word in words])


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """Place pieces, longest first, into windows; returns the pieces' indexes by window.

    Equal lengths keep their order, and among equally full windows the latest
    is taken, so the result depends on the input alone.
    """
    size = 1 << window.bit_length()
    filled = bytearray(2 * size)  # segment tree: is any window open with a capacity below this node?
    by_room: dict[int, list[int]] = {}
    windows: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        need = lengths[i]
        node = size + need
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < size:
                    node = 2 * node if filled[2 * node] else 2 * node + 1
        if node > 1:
            room = node - size
            at = by_room[room].pop()
            if not by_room[room]:
                while node and not (node < size and (filled[2 * node] or filled[2 * node + 1])):
                    filled[node] = 0
                    node >>= 1
            windows[at].append(i)
        else:
            room, at = window, len(windows)
            windows.append([i])
        left = room - need
        if left:
            by_room.setdefault(left, []).append(at)
            node = size + left
            while node and not filled[node]:
                filled[node] = 1
                node >>= 1
    return windows


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``window`` tokens.

    One row per piece: ``id_col``, ``start`` (its document's tokens before it),
    ``length``, ``doc_tokens`` (of the whole document, with ``end_id``),
    ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian
    unsigned 32-bit).  A null or empty text has only ``end_id``.  Repeated rows
    are packed once each.  No rows give no sequences.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, base = WordEncoder(definition.value), TaskContext.get().partitionId() << 36
        held: list[tuple[object, int, bytes]] = []  # document, its tokens before the ids, the ids
        totals: list[int] = []
        made = tokens = 0

        def rows(sequences: list[list[tuple[int, int, int]]]) -> pd.DataFrame:
            nonlocal made
            out = []
            for pieces in sequences:
                offset = 0
                for i, start, length in pieces:
                    doc, before, ids = held[i]
                    out.append((doc, before + start, length, totals[i], base + made, offset, ids[4 * start : 4 * (start + length)]))
                    offset += length
                made += 1
            return pd.DataFrame(out, columns=["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        def block() -> pd.DataFrame:
            whole, rest = [], []
            for i, (_, _, ids) in enumerate(held):
                n = len(ids) // 4
                whole += [[(i, s, window)] for s in range(0, n - window + 1, window)]
                if n % window:
                    rest.append((i, n - n % window, n % window))
            packed = [[rest[k] for k in w] for w in best_fit([r[2] for r in rest], window)]
            return rows(whole + packed)

        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                ids = encode(text or "") + end
                held.append((doc, 0, ids))
                totals.append(len(ids) // 4)
                tokens += totals[-1]
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    held, totals, tokens = [], [], 0
        if held:
            yield block()

    kind = docs.schema[id_col].dataType.simpleString()
    packed = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInPandas(
        pack, f"doc {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
    return packed.withColumnRenamed("doc", id_col)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole ``documents`` table; pieces with a checksum of their ids."""
    docs = spark.read.parquet(table_path(root, "documents"))
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
