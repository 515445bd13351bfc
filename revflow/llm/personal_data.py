"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find well-formed mentions.  A skip-chain conditional random
field adds mentions that the patterns miss, such as a phone number that is
repeated without its country code.  Its nodes are the tokens of a text that
could be personal data.  Neighbouring tokens share a potential, and so do
distant tokens that write the same number or address, however far apart.
Loopy belief propagation then settles on labels that agree across the text.

The field is trained on the corpus itself: the patterns label its well-formed
mentions, and bare copies of them, written as people repeat them, show how much
a repetition says.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.sources.raw import table_path

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
# Texts with digits or an at sign that the field is trained on.
TRAINING_TEXTS = 3000
# Neighbours further apart than this many characters share no potential.
NEAR = 40
ROUNDS = 12

_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_local = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# Possessive forms of the patterns: the same matches, in time linear in the text.
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_card = re.compile(r"[0-9](?:[ -]?[0-9])++")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_digit = re.compile(r"[0-9]")
# Anything that might be personal data: runs of seven digits or more, loosely written, and addresses.
_number = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+")
_address = re.compile(r"(?<![^\s@<>,;])[^\s@<>,;]++@[^\s@<>,;]++")  # tried once for every run of characters
_split = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, end, kind


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = at = 0
    while (at := text.find("@", max(at, done))) >= 0:
        first = at
        while first > done and (text[first - 1].isascii() and (text[first - 1].isalnum() or text[first - 1] in "._%+-")):
            first -= 1
        m = _domain.match(text, at + 1) if first < at else None
        if m:
            done = m.end()
            yield first, done, 0
        at += 1


def pattern_spans(text: str) -> list[Span]:
    """Well-formed mentions, by start and then by kind."""
    found = list(_emails(text)) if "@" in text else []
    if _digit.search(text):
        for m in _ip.finditer(text):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
                found.append((*m.span(), 1))
        for m in _card.finditer(text):
            digits = _split.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), 2))
        for m in _phone.finditer(text) if "+" in text else ():
            if 9 <= len(_split.sub("", m[0])) <= 15:
                found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


@dataclass
class Token:
    start: int
    end: int
    key: str  # equal for tokens that write the same number or address
    features: tuple[int, ...]
    label: int = NONE


def _token(start: int, written: str) -> Token:
    if "@" in written:
        return Token(start, start + len(written), written.lower().strip("."), (0, 1))
    digits = _split.sub("", written)
    dotted = written.count(".") == 3 and len(_split.split(written)) == 4
    size = (7, 9, 10, 12, 14, 17, 20)
    key = digits if dotted or len(digits) >= 12 else digits[-10:]
    shape = [0, 2 + bisect_right(size, len(digits))]
    shape += [k for k, has in ((10, written[0] == "+"), (11, "(" in written), (12, dotted), (13, "-" in written), (14, 12 <= len(digits) <= 19 and luhn(digits))) if has]
    return Token(start, start + len(written), key, tuple(shape))


FEATURES = 15


def tokens_of(text: str) -> list[Token]:
    """The tokens that could be personal data, in text order; most texts have none."""
    found = [_token(m.start(), m[0]) for m in _number.finditer(text)] if _digit.search(text) else []
    if "@" in text:
        found += [_token(m.start(), m[0]) for m in _address.finditer(text)]
        found.sort(key=lambda t: t.start)
    return found


def edges_of(tokens: list[Token]) -> list[tuple[int, int, int]]:
    """Pairs that share a potential: 0 for neighbours, 1 for the next token of the same key.

    A key's tokens form a chain, so a token repeated n times costs n - 1 edges.
    """
    out, last = [], {}
    for i, token in enumerate(tokens):
        if i and token.start - tokens[i - 1].end <= NEAR:
            out.append((i - 1, i, 0))
        if token.key in last:
            out.append((last[token.key], i, 1))
        last[token.key] = i
    return out


@dataclass
class SkipChainField:
    """Weights of token features by label, and of label pairs for both kinds of edge."""

    node: np.ndarray  # [FEATURES, labels]
    edge: np.ndarray  # [2, labels, labels], symmetric

    def labels(self, tokens: list[Token], fixed: list[int]) -> list[int]:
        """The likeliest label of every token by loopy belief propagation.

        ``fixed`` holds labels that the patterns have settled, or -1.
        """
        own = np.array([self.node[list(t.features)].sum(axis=0) for t in tokens])
        for i, label in enumerate(fixed):
            if label >= 0:
                own[i] = -1e3
                own[i, label] = 0.0
        # A well-formed mention speaks to every token of its key at once, however many repetitions lie between.
        known: dict[str, list[int]] = {}
        for token, label in zip(tokens, fixed, strict=True):
            if label >= 0:
                known.setdefault(token.key, []).append(label)
        for i, token in enumerate(tokens):
            if fixed[i] < 0 and token.key in known:
                labels = known[token.key]
                own[i] += self.edge[1, max(sorted(set(labels)), key=labels.count)]
        edges = [e for e in edges_of(tokens) if e[2] == 0 or tokens[e[0]].key not in known]
        if edges:
            a, b, kind = (np.array(x) for x in zip(*edges, strict=True))
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            pair = np.concatenate([self.edge[kind]] * 2)
            back = np.roll(np.arange(2 * len(a)), len(a))
            sent = np.zeros((2 * len(a), NONE + 1))
            # Only repetitions without a well-formed mention are left as chains: they have no label to carry to the far end.
            for _ in range(max(ROUNDS, max(np.bincount(target)) and min(len(tokens), 200))):
                belief = own.copy()
                np.add.at(belief, target, sent)
                out = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
                out -= out.max(axis=1, keepdims=True)
                if np.abs(out - sent).max() < 1e-3:
                    break
                sent = (out + sent) / 2
            np.add.at(own, target, sent)
        return own.argmax(axis=1).tolist()


def _settled(tokens: list[Token], spans: list[Span]) -> list[int]:
    """The kind of the pattern that covers each token, or -1."""
    out, starts = [], [s[0] for s in spans]
    for token in tokens:
        near = spans[max(0, bisect_right(starts, token.end - 1) - 4) : bisect_right(starts, token.end - 1)]
        covers = [(min(e, token.end) - max(s, token.start), k) for s, e, k in near if e > token.start]
        out.append(max(covers)[1] if covers else -1)
    return out


def _bare(text: str, token: Token) -> Token | None:
    """A mention as it is repeated in passing: a phone number without its country code."""
    if token.label == KINDS.index("phone"):
        return _token(token.start, _split.sub("-", text[token.start : token.end].lstrip("+"))[-12:].strip("-"))
    return None


def fit_field(texts: list[str], steps: int = 300) -> SkipChainField:
    """Pseudo-likelihood: each token's label given its neighbours' labels."""
    rows, labels, around = [], [], []  # features; label; counts of the neighbours' labels by edge
    for text in texts:
        tokens = tokens_of(text)
        if not tokens:
            continue
        for token, label in zip(tokens, _settled(tokens, pattern_spans(text)), strict=True):
            token.label = NONE if label < 0 else label
        known = {t.key: t.label for t in tokens if t.label != NONE}
        bare = []
        for token in tokens:
            token.label = known.get(token.key, NONE)
            if copy := _bare(text, token):
                copy.start = copy.end = len(text) + (len(bare) + 1) * 10 * NEAR
                copy.label = token.label
                stray = Token(copy.start + 5 * NEAR, copy.start + 5 * NEAR, f"stray {len(bare)}", copy.features)
                bare += [copy, stray]  # the same writing without a partner is no mention
        tokens += bare
        near = np.zeros((len(tokens), 2, NONE + 1))
        for a, b, kind in edges_of(tokens):
            near[a, kind, tokens[b].label] += 1
            near[b, kind, tokens[a].label] += 1
        shape = np.zeros((len(tokens), FEATURES))
        for i, token in enumerate(tokens):
            shape[i, list(token.features)] = 1
        rows.append(shape)
        around.append(near)
        labels += [t.label for t in tokens]
    size = NONE + 1
    node, edge = np.zeros((FEATURES, size)), np.zeros((2, size, size))
    if not rows:
        node[0, NONE] = 1.0
        return SkipChainField(node, edge)
    x, near, y = np.concatenate(rows), np.concatenate(around), np.eye(size)[labels]
    for _ in range(steps):
        score = x @ node + np.einsum("nkl,klm->nm", near, edge)
        score = np.exp(score - score.max(axis=1, keepdims=True))
        miss = y - score / score.sum(axis=1, keepdims=True)
        node += 4.0 * (x.T @ miss / len(x) - 1e-4 * node)
        slope = np.einsum("nkl,nm->klm", near, miss) / len(x)
        edge += 4.0 * ((slope + slope.transpose(0, 2, 1)) / 2 - 1e-4 * edge)
    return SkipChainField(node, edge)


def learn_field(docs: DataFrame, texts: int = TRAINING_TEXTS, id_col: str = "doc_id", text_col: str = "text") -> SkipChainField:
    """Train on a bounded sample of the texts that hold a long number or an address."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").rlike(r"@|[0-9]{4}"))
    share = F.least(F.lit(1.0), texts / F.greatest(F.count(F.lit(1)), F.lit(1)))
    least = rows.agg(share.alias("share")).first()["share"]
    drawn = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("field")), F.lit(1 << 30)) < F.lit(int(least * (1 << 30)))
    found = rows.filter(drawn).toPandas().sort_values("id")
    return fit_field(list(found["text"]))


def find_spans(text: str, field: SkipChainField) -> list[Span]:
    """All mentions in a text: those of the patterns, and those that the field adds."""
    base = pattern_spans(text)
    tokens = tokens_of(text)
    if not tokens:
        return base
    settled = _settled(tokens, base)
    if -1 not in settled:
        return base
    more = [
        (t.start, t.end, label)
        for t, was, label in zip(tokens, settled, field.labels(tokens, settled), strict=True)
        if was < 0 and label != NONE
    ]
    return sorted([*base, *more], key=lambda s: (s[0], s[2]))


def mark_personal_data(docs: DataFrame, field: SkipChainField, text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: start, end (code points, exclusive), kind, and
    whether a pattern found it.  A null or empty text has none.  An earlier column
    of that name is replaced."""
    held = docs.sparkSession.sparkContext.broadcast(field)

    def mark(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            spans = find_spans(text, held.value) if text else []
            base = set(pattern_spans(text)) if spans else set()
            out.append([{"start": s, "end": e, "kind": KINDS[k], "by_pattern": (s, e, k) in base} for s, e, k in spans])
        return pd.Series(out)

    marked = F.pandas_udf(mark, "array<struct<start: int, end: int, kind: string, by_pattern: boolean>>")
    return docs.drop("personal_data").withColumn("personal_data", marked(F.col(text_col)))


def mask_personal_data(docs: DataFrame, field: SkipChainField, text_col: str = "text") -> DataFrame:
    """``docs`` with every mention in the text replaced by its kind, as in ``<email>``.

    Mentions that overlap are replaced together, by the first one's kind.
    """
    held = docs.sparkSession.sparkContext.broadcast(field)

    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for start, end, kind in find_spans(text, held.value) if text else []:
                if start >= at:
                    parts += [text[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_col, F.pandas_udf(mask, "string")(F.col(text_col)))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest of the well-formed mentions, and all mentions of every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    marked = mark_personal_data(docs, learn_field(docs)).select("doc_id", "personal_data")
    base = F.filter("personal_data", lambda s: s["by_pattern"])
    of_kind = lambda kind: lambda s: s["kind"] == kind  # a second parameter would be the element's index
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return marked.select(
        "doc_id",
        *[F.size(F.filter(base, of_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("personal_data")).alias("spans"),
    )
