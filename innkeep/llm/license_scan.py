"""Licence notices in documents, by their likeness to licence templates.

Every line and every paragraph of a text is normalised to words and compared with templates by the
Dice coefficient of their sets of word pairs. Two sets can only be alike if their sizes are, so
each template is listed under the sizes it can match, and passages meet templates in an equi-join
on the size. Passages with too few word pairs that any template has are left out before. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICE = 0.8
BROADCAST_BYTES = 16 << 20  # most that templates may take to be sent to every task

LEAST_WORDS = 10  # shorter paragraphs of a licence text are headings, which other texts have too


def paragraphs_of_licences() -> list[tuple[str, str]]:
    """Licence and text of every paragraph of the licence texts in the folder licences.

    List items that are printed with or without blank lines between them stand there in both forms,
    and what two licences share stands under one of them.
    """
    files = sorted((Path(__file__).parent / "licences").glob("*.txt"))
    found = [(file.stem, part) for file in files for part in re.split(r"\n\s*\n", file.read_text("utf-8"))]
    return [(licence, part) for licence, part in found if len(re.findall(r"\w+", part)) >= LEAST_WORDS]


# Notices by which texts are put under a licence, as their publishers word them, and full texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((licence, f"This program is free software{mark} you can redistribute it and/or modify it under the terms of the GNU "
                f"{kind}General Public License as published by the Free Software Foundation, either version {version} of the "
                "License, or (at your option) any later version.")
      for licence, mark, kind, version in [("GPL-2.0", ";", "", "2"), ("GPL-3.0", ":", "", "3"), ("LGPL-2.1", ";", "Lesser ", "2.1"),
                                           ("LGPL-3.0", ":", "Lesser ", "3"), ("AGPL-3.0", ":", "Affero ", "3")]),
    *paragraphs_of_licences(),
]


def normalised(text: str) -> Column:
    """Letters and digits in lower case; line breaks stay, anything else between words is a space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]++", " ")


def with_word_pairs(texts: DataFrame, column: str, name: str) -> DataFrame:
    """``texts`` with the distinct pairs of neighbouring words of a normalised ``column``, hashed."""
    texts = texts.withColumn("words", F.split(F.trim(column, F.lit(" \n")), "[ \n]+"))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda one, two: F.when(two.isNotNull(), F.xxhash64(one, two)))
    return texts.withColumn(name, F.array_compact(F.array_distinct(pairs))).drop("words")


def find_licences(docs: DataFrame, templates: DataFrame, least: float = DICE, most_sent: int = BROADCAST_BYTES) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that are like a template (licence, text).

    Returns doc_id, passage (normalised), licence and dice: the most alike template of each passage with a
    coefficient of at least ``least``, the first licence by name among equals. A passage is a line,
    or a paragraph of several lines between blank ones. Null and empty texts, and passages of one
    word, match nothing. Rows that are repeated, and equal passages of a document, give one row.
    Templates of up to ``most_sent`` bytes go to every task; for more of them passages are shuffled.
    """
    known = templates.where("licence IS NOT NULL").select("licence", normalised("text").alias("text"))
    known = with_word_pairs(known, "text", "template").select("licence", "template").where(F.size("template") > 0)
    own = F.size("template")
    # 2 * shared / (a + b) >= least, with shared <= min(a, b), bounds a by b.
    low, high = F.ceil(own * (least / (2 - least)) - 1e-9), F.floor(own * ((2 - least) / least) + 1e-9)
    known = known.withColumn("key", F.xxhash64("template"))
    sizes = known.select("key", F.explode(F.sequence(low.cast("int"), high.cast("int"))).alias("size")).distinct()
    few = known.agg(F.coalesce(F.sum(24 * own + 64), F.lit(0))).first()[0] <= most_sent
    pairs_known = F.size("pairs")
    if few:
        known, sizes = F.broadcast(known), F.broadcast(sizes)
        listed = ", ".join(f"{row[0]}L" for row in known.select(F.explode("template")).distinct().collect())
        pairs_known = F.expr(f"size(filter(pairs, pair -> pair IN ({listed or 'NULL'})))")

    texts = docs.select("doc_id", normalised("text").alias("text"))
    paragraphs = F.filter(F.split("text", r"\n\s*\n"), lambda p: F.contains(p, F.lit("\n")))
    passages = texts.select("doc_id", F.explode_outer(F.concat(F.split("text", "\n"), paragraphs)).alias("passage"))
    passages = with_word_pairs(passages.withColumn("passage", F.trim("passage")), "passage", "pairs")
    # A size that is never null: else the join adds a filter that works out the pairs again.
    possible = pairs_known >= F.size("pairs") * (least / (2 - least)) - 1e-9
    passages = passages.withColumn("size", F.when(possible, F.size("pairs")).otherwise(0))
    shared = F.size(F.array_intersect("pairs", "template"))
    alike = passages.join(sizes, "size").join(known, "key").select(
        "doc_id", "passage", "licence", (2 * shared / (F.size("pairs") + F.size("template"))).alias("dice")
    )
    best = F.min(F.struct((-F.col("dice")).alias("unlike"), "licence")).alias("best")
    return alike.where(F.col("dice") >= least).groupBy("doc_id", "passage").agg(best).select(
        "doc_id", "passage", "best.licence", (-F.col("best.unlike")).alias("dice")
    )
