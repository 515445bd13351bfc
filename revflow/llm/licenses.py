"""Find the licence that every file of a collection is under.

Statements of a file (its sentences and header lines) are compared with
licence templates by the cosine of sparse TF-IDF vectors, and whole files with
whole licence texts.  A file that states no licence takes that of the nearest
directory above it with a licence file: one named so, such as LICENSE or
COPYING, or one that holds a licence's full text.

Term weights of statements come from all statements of the collection that
could concern a licence, so a name that everybody mentions weighs little.  Those
of whole texts come from the licence texts, so that a file's match does not
depend on the files around it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revflow.functions.lookup import bounded_broadcast
from revflow.session import written_copy
from revflow.sources.raw import table_path

# Cosine from which a statement is taken to name a licence.
LEAST_COSINE = 0.6
# Cosine from which a whole file is taken to be a licence's text: other names and years of the holders leave more, other licences mostly less.
LEAST_TEXT_COSINE = 0.87
# Full texts by SPDX identifier.  They serve comparison only: holders are left out, and the wording need not be the official one to the letter.
TEXTS = Path(__file__).parent / "licence_texts"
# Names of licence files, as LICENSE, COPYING.LESSER, LICENSE-APACHE-2.0.txt or MIT-LICENSE; license.py and lists of other parties' licences are none.
LICENCE_FILE = (
    r"(?i)(?:^|/)(?:(?:mit|isc|bsd|apache|[al]?gpl|mpl|cc0)[-_.])?(?:(?:un)?licen[cs]e|copying)"
    r"(?:[-_][^/.]*(?:\.[0-9]+)*)?(?:\.(?:txt|md|markdown|rst|html?|mit|isc|bsd|apache|[al]?gpl|mpl|lesser))?$"
)

# Usual statements of common licences by SPDX identifier: notices, titles and telling sentences.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright, CC0 1.0 Universal public domain dedication."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "All rights reserved."),
]
# Every template has one of these word beginnings or phrases, so a statement without them matches none well.
_HINTS = r"(?i)licen[cs]|copyright|public domain|rights reserved|permission is hereby|redistribution and use|spdx"
# Statements end with a line, or with a mark before white space and a new sentence.
_ENDS = r"\s*\n\s*|(?<=[.!?;])\s+(?=\p{Lu})"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def _vectors(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    return rows.select(*keys, F.explode(_terms(F.col(text))).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("uses"))


def licence_statements(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_COSINE) -> DataFrame:
    """``statement``, ``license`` and ``cosine`` of every distinct statement that names a licence.

    ``files`` has ``path`` and ``text``.  Equal statements are compared once,
    however many files repeat them.
    """
    spark = files.sparkSession
    said = files.filter(F.col("text").rlike(_HINTS)).select(F.explode(F.split("text", _ENDS)).alias("statement")).filter(F.col("statement").rlike(_HINTS))
    said = said.groupBy("statement").agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.xxhash64("statement"))
    said = written_copy(said, "licence-statements")
    form = spark.createDataFrame([(k, *t) for k, t in enumerate(templates)], "template int, license string, said string")
    heard, known = _vectors(said, ["id", "n"], "statement"), _vectors(form, ["template", "license"], "said")
    # Smoothed inverse document frequency over all statements; templates count once each, so their terms are all known.
    total = said.agg((F.coalesce(F.sum("n"), F.lit(0)) + len(templates)).alias("total"))
    spread = heard.select("term", "n").unionByName(known.select("term", F.lit(1).cast("long").alias("n"))).groupBy("term").agg(F.sum("n").alias("in"))
    weight = spread.join(F.broadcast(total)).select("term", (F.log((F.col("total") + 1) / (F.col("in") + 1)) + 1).alias("idf"))
    weight = written_copy(weight, "licence-terms")

    def normed(vectors: DataFrame, keys: list[str], value: str) -> DataFrame:
        scaled = vectors.join(weight, "term").withColumn(value, F.col("uses") * F.col("idf"))
        norm = scaled.groupBy(*keys).agg(F.sqrt(F.sum(F.col(value) ** 2)).alias("norm"))
        return scaled.join(norm, keys).select(*keys, "term", (F.col(value) / F.col("norm")).alias(value))

    ours = normed(heard.drop("n"), ["id"], "x")
    theirs = bounded_broadcast(written_copy(normed(known, ["template", "license"], "y"), "licence-templates"))
    cosine = ours.join(theirs, "term").groupBy("id", "template", "license").agg(F.sum(F.col("x") * F.col("y")).alias("cosine"))
    best = cosine.filter(F.col("cosine") >= least).groupBy("id").agg(F.max(F.struct("cosine", -F.col("template"), "license")).alias("best"))
    return said.join(best, "id").select("statement", F.col("best.license").alias("license"), F.col("best.cosine").alias("cosine"))


def licence_texts() -> dict[str, str]:
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(TEXTS.glob("*.txt"))}


def full_licences(files: DataFrame, least: float = LEAST_TEXT_COSINE) -> DataFrame:
    """``text_hash``, ``license`` and ``cosine`` of every distinct text that is a licence's full text.

    ``files`` has ``text``.
    """
    uses = {name: Counter(t for t in re.split(r"[\W_]+", text.lower()) if t) for name, text in licence_texts().items()}
    spread = Counter(term for terms in uses.values() for term in terms)
    idf = {term: math.log((len(uses) + 1) / (n + 1)) + 1 for term, n in spread.items()}
    unknown = math.log(len(uses) + 1) + 1
    norms = [math.sqrt(sum((n * idf[t]) ** 2 for t, n in terms.items())) for terms in uses.values()]
    rows = [(t, w, [terms[t] * w / norm for terms, norm in zip(uses.values(), norms, strict=True)]) for t, w in idf.items()]
    known = files.sparkSession.createDataFrame(rows, "term string, idf double, shares array<double>")
    # Every licence text has one of the hints.  Copies of a text add up to a multiple of its vector, which has the same direction.
    terms = files.filter(F.col("text").rlike(_HINTS)).select(F.xxhash64("text").alias("text_hash"), F.explode(_terms(F.col("text"))).alias("term"))
    counted = terms.groupBy("text_hash", "term").agg(F.count(F.lit(1)).alias("uses")).join(F.broadcast(known), "term", "left")
    weight = F.col("uses") * F.coalesce("idf", F.lit(unknown))
    sums = counted.groupBy("text_hash").agg(
        F.sqrt(F.sum(weight**2)).alias("norm"), *[F.sum(weight * F.col("shares")[k]).alias(f"shared{k}") for k in range(len(uses))]
    )
    best = F.greatest(*[F.struct((F.col(f"shared{k}") / F.col("norm")).alias("cosine"), F.lit(name).alias("license")) for k, name in enumerate(uses)])
    return sums.select("text_hash", best.alias("best")).filter(F.col("best.cosine") >= least).select("text_hash", "best.license", "best.cosine")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", id_col: str = "path") -> DataFrame:
    """The licence of every file: ``id_col``, ``path``, ``license``, ``cosine``, ``inherited`` and ``license_dir``.

    A full licence text counts first, then the file's own statement that is
    closest to a template; equal ones by the licence's name.  Without any, the file takes the licence of the
    nearest directory above it that has a licence file (of several, those named
    so before others, then the first by path) and ``inherited`` is true.  Null and empty texts state nothing; a null path has
    no directory.  What stays without a licence has nulls.
    """
    rows = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.coalesce(text_col, F.lit("")).alias("text"))
    named = licence_statements(rows)
    said = rows.filter(F.col("text").rlike(_HINTS)).select("id", "path", F.explode(F.split("text", _ENDS)).alias("statement"))
    said = said.filter(F.col("statement").rlike(_HINTS)).join(bounded_broadcast(written_copy(named, "licences-named")), "statement")
    whole = bounded_broadcast(written_copy(full_licences(rows), "licence-texts"))
    texts = rows.filter(F.col("text").rlike(_HINTS)).select("id", "path", F.xxhash64("text").alias("text_hash")).join(whole, "text_hash")
    named = said.select("id", "path", F.lit(False).alias("whole"), "license", "cosine")
    named = named.unionByName(texts.select("id", "path", F.lit(True).alias("whole"), "license", "cosine"))
    own = named.groupBy("id", "path").agg(F.max_by(F.struct("license", "cosine", "whole"), F.struct("whole", "cosine", "license")).alias("own"))
    own = written_copy(own, "own-licences")
    folder = lambda path: F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    is_named = F.col("path").rlike(LICENCE_FILE)
    granted = own.filter(is_named | F.col("own.whole")).groupBy(folder(F.col("path")).alias("above")).agg(
        F.min_by(F.col("own.license"), F.struct(~is_named, "path")).alias("granted")
    )
    # Directories are few beside files: each looks for its nearest ancestor once.  Depth 0 is the top, where paths have no slash.
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    folders = rows.select(folder(F.col("path")).alias("folder")).filter("folder is not null").distinct()
    nearest = folders.select("folder", F.inline(ancestors)).join(granted, "above").groupBy("folder").agg(
        F.max_by(F.struct(F.col("above").alias("license_dir"), "granted"), "depth").alias("from")
    )
    nearest = bounded_broadcast(written_copy(nearest, "directory-licences"))
    found = rows.select("id", "path", folder(F.col("path")).alias("folder")).join(bounded_broadcast(own.select("id", "own").dropDuplicates(["id"])), "id", "left").join(nearest, "folder", "left")
    return found.select(
        F.col("id").alias(id_col), *([] if id_col == "path" else ["path"]),
        F.coalesce("own.license", "from.granted").alias("license"), F.col("own.cosine").alias("cosine"),
        (F.col("own").isNull() & F.col("from").isNotNull()).alias("inherited"),
        F.when(F.col("own").isNull(), F.col("from.license_dir")).alias("license_dir"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every document.

    Documents inherit only if the table has their file paths in ``path``:
    sharing a source or a language puts no document under another's licence.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    path = F.col("path") if "path" in docs.columns else F.lit(None)
    return scan_licenses(docs.select("doc_id", path.cast("string").alias("path"), "text"), id_col="doc_id")
