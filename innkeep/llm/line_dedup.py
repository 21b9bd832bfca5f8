"""Removal of passages that repeat across documents, by overlapping windows of three lines.

Every run of three consecutive lines is hashed. A window that occurs more than once anywhere keeps
its first occurrence, in order of doc_id and position; later ones are removed, and removed windows
may overlap.

A line ends at a line break. A long line also ends at a word of 7 to 9 characters once it has more
than ``LEAST`` words, and after ``LEAST + MOST + 1`` words at the latest. So the words themselves,
not their place in the line, decide where it ends: a repeated passage falls into the same lines
soon after its start, wherever that is. What stays of it is the words before the first and after
the last line that both texts share, about 12 in all. A passage of 55 words goes uncut in two of a
hundred cases, and a longer one less often.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
LEAST, MOST = 3, 11
GAP = r"[^\S\n]++(?=\S)"  # the space between two words of a line
# A line with the white space after it; blank lines belong to the line before.
LINE = rf"\s*+(?:\S++{GAP}){{0,{LEAST}}}+(?:(?:\S{{1,6}}+|\S{{10,}}+){GAP}){{0,{MOST}}}+\S++[^\S\n]*+(?:\n\s*+)?+"


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated windows cut out of ``text``.

    Needs doc_id and text; all columns are returned under their names, one row for each input
    row, and removed_lines is added: how many lines were cut. Lines are compared without the white
    space around them. A null text stays null; empty texts, and those of fewer than three lines,
    have no window and stay as they are. A row with a null doc_id is never cut. Of rows that share a
    doc_id, each keeps its own text; a window that they have at the same place counts as one
    occurrence. Texts that consist of repeated windows only become empty.
    """
    hashed = docs.select(F.col("doc_id").alias("doc"), _hashes(_lines(F.col("text"))).alias("h"))
    window = F.transform(F.slice("h", WINDOW, F.lit(1 << 30)), lambda _, i: F.struct(
        i.alias("place"), F.xxhash64(*_three("h", i)).alias("one"), F.hash(*_three("h", i)).alias("two")
    ))
    # Unlike explode, explode_outer doesn't hash all lines a second time to see if there are any.
    windows = hashed.select("doc", F.explode_outer(window).alias("w"))
    windows = windows.where("w IS NOT NULL").select("doc", "w.place", "w.one", "w.two")
    first = windows.groupBy("one", "two").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n"))
    repeated = first.where("n > 1").select("one", "two", "first")
    later = windows.join(repeated, ["one", "two"]).where(F.struct("doc", "place") != F.col("first"))
    found = later.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("place", "two"))).alias("found"))
    rows = docs.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id") == F.col("doc"), "left")
    rows = _with_cuts(rows.select("row", "found"))
    # zip_with takes "cut" as an argument. Named inside a function, it could be worked out for every line.
    text = F.array_join(F.zip_with("lines", "cut", lambda line, cut: F.when(~cut, line)), "")
    return rows.select(
        *(
            F.when(F.col("found").isNull(), F.col("row.text")).otherwise(text).alias("text")
            if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        ),
        F.when(F.col("found").isNull(), 0).otherwise(F.size(F.filter("cut", lambda cut: cut))).alias("removed_lines"),
    )


def _lines(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(0))


def _hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(F.trim(line, F.lit(" \t\n\r"))))


def _three(hashes: str, place: Column) -> list[Column]:
    """The hashes of the lines of the window at ``place``."""
    return [F.get(hashes, place + i) for i in range(WINDOW)]


def _with_cuts(rows: DataFrame) -> DataFrame:
    """``rows`` (row, found) with the lines of each text that has repeated windows, and for each line
    whether one of them holds it."""
    text = F.when(F.col("found").isNotNull(), F.col("row.text"))
    rows = rows.select("row", "found", _lines(text).alias("lines"))
    rows = rows.select("row", "found", "lines", _hashes(F.col("lines")).alias("h"))
    # A row that shares its doc_id with others has only those windows that are in its own text.
    own = F.filter("found", lambda w: F.hash(*_three("h", w.place)) == w.two)
    rows = rows.select("row", "found", "lines", F.transform(own, lambda w: w.place).alias("places"))
    rows = rows.select("row", "found", "lines", _marked("places", F.size("lines")).alias("starts"))
    return rows.select("row", "found", "lines", _near("starts", WINDOW).alias("cut"))


def _marked(places: str, size: Column) -> Column:
    """``size`` values, true at the sorted ``places``."""
    upto = F.transform(places, lambda place, i: F.concat(
        F.array_repeat(F.lit(False), place - F.coalesce(F.get(places, i - 1), F.lit(-1)) - 1), F.array(F.lit(True))
    ))
    rest = F.array_repeat(F.lit(False), size - 1 - F.coalesce(F.get(places, F.size(places) - 1), F.lit(-1)))
    return F.concat(F.flatten(upto), rest)


def _near(marks: str, width: int) -> Column:
    """For each of the ``marks``, whether it or one of the ``width`` - 1 before it is true.

    The column is named twice here. Spark would work out one that is named once, inside the
    function, again for every element.
    """
    return F.transform(marks, lambda _, i: F.array_contains(
        F.slice(marks, F.greatest(i - width + 2, F.lit(1)), F.least(i + 1, F.lit(width))), True
    ))
