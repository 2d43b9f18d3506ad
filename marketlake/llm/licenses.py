"""Known licence texts, recognised by the digest of their canonical form.

Copies of a licence differ in case, line breaks, punctuation, the copyright
line and spelling ("licence", "recognise").  The canonical form takes those
differences away, and the digest of a whole text is then looked up among those of
the known licences: full texts, and the one-sentence notices by which documents
name a licence.  Each document is looked up as a whole and line by line, so a
notice below an article is found too.  A text that merely quotes part of a
licence has another digest and doesn't match.  AGPL-3.0 and the Creative Commons
licences other than CC0-1.0 and CC-BY-SA-4.0 are known by their notices only;
their full texts can be given as ``known``.

A null or empty text matches nothing.  Repeated rows match each; null ids are
carried through; an empty table gives an empty result.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Licences that notices name, by identifier.
NAMES = {
    "0BSD": "BSD Zero Clause License",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "Unlicense": "Unlicense",
    "Zlib": "zlib License",
}
# How a notice begins, with or without "the" before the name.
OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "Published under", "Available under",
    "This work is licensed under", "This software is licensed under", "This project is licensed under",
]

# Ends the terms of licences that go on with advice on how to apply them; copies often stop here.
TERMS_END = "END OF TERMS AND CONDITIONS"
COPYRIGHT_LINE = r"(?im)^\W*(?:(?:copyright|\(c\)|©)\s*(?:\(c\)|©|\d{4}|[<\[]y(?:ear|yyy))[^\n]*|all rights reserved\W*)$"
# Letters that one spelling has and the other lacks, and letters written as "s" or otherwise.
EXTRA_LETTER = r"(?<=o)u(?=rs?\b|red\b|rable)|(?<=dg)e(?=ment)|(?<=http)s(?=:)"
SAME_AS_S = r"(?<=licen)c(?=e)|(?<=i)z(?=e|ing|ation)"


def canonical_lines(text: Column) -> Column:
    """The canonical form of a text, one space between words, line breaks kept."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    plain = F.regexp_replace(F.regexp_replace(plain, EXTRA_LETTER, ""), SAME_AS_S, "s")
    return F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")


def canonical_text(lines: Column) -> Column:
    """Canonical lines joined to one line."""
    return F.trim(F.regexp_replace(lines, r"[ \n]+", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences that come with the library: ``license`` and ``text``."""
    texts = [
        (entry.name.removesuffix(".txt"), entry.read_text("utf-8"))
        for entry in sorted(files("marketlake.llm").joinpath("license_texts").iterdir(), key=lambda e: e.name)
    ]
    texts += [(key, text[: text.index(TERMS_END)] + TERMS_END) for key, text in texts if TERMS_END in text]
    notices = [(key, f"{opening} {the}{name}") for key, name in NAMES.items() for opening in OPENINGS for the in ("", "the ")]
    return spark.createDataFrame(texts + notices, "license string, text string")


def find_licenses(
    docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Matches of documents with known licences: ``id_col``, ``license`` and ``line``.

    ``line`` is the number of the matching line, from 1, or null where the whole
    text matches.  ``known`` is a short list of ``license`` and ``text``; it is
    broadcast.
    """
    if known is None:
        known = known_licenses(docs.sparkSession)
    digests = (
        known.select("license", F.sha2(canonical_text(canonical_lines("text")), 256).alias("digest"))
        .groupBy("digest").agg(F.min("license").alias("license"))
    )
    lines = docs.select(F.col(id_col).alias("id"), F.split(canonical_lines(F.col(text_col)), "\n").alias("lines"))
    whole = F.array(canonical_text(F.array_join("lines", " ")))
    parts = lines.select(
        "id", F.posexplode(F.when(F.size("lines") > 1, F.concat(whole, "lines")).otherwise(whole)).alias("line", "part")
    )
    return (
        parts.where(F.trim("part") != "").withColumn("digest", F.sha2(F.trim("part"), 256))
        .join(F.broadcast(digests), "digest")
        .select(F.col("id").alias(id_col), "license", F.when(F.col("line") > 0, F.col("line")).alias("line"))
    )
