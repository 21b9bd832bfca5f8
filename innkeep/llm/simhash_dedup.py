"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint, and documents link when few bits differ. With at most 4
differing bits, at least 4 of the 8 fingerprint bytes are equal at their positions. The index
therefore lists fingerprints under three positional bytes at a time, for a choice of position
triples of which every 4 positions hold at least one. Pairs that meet in a list are tallied by
their equal bytes; those with the guaranteed number are verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from innkeep.llm.graph import connected_components
from innkeep.llm.words import shingles_of, slices, words_of
from innkeep.session import checkpoint_root

BYTES = 8
MOST_BITS = 4  # the index guarantees every pair up to this distance
# Positions in three groups. Triples inside a group, or with two positions of a group and one of
# the next, meet every set of four positions.
GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
SEED = 42


def triples() -> list[tuple[int, int, int]]:
    group = {position: g for g, members in enumerate(GROUPS) for position in members}
    kept = []
    for triple in combinations(range(BYTES), 3):
        tally = [sum(group[p] == g for p in triple) for g in range(len(GROUPS))]
        if 3 in tally or any(tally[g] == 2 and tally[(g + 1) % len(GROUPS)] == 1 for g in range(len(GROUPS))):
            kept.append(triple)
    return kept


def fingerprint(text: str | None, size: int) -> int:
    """Bit by bit the majority over the XXH64 values of the text's word shingles, as a signed
    64-bit number; a tie gives 0, and so does a text without words."""
    shingles = shingles_of(words_of(text), size)
    votes, block = np.zeros(64, np.int64), 1 << 16
    for start in range(0, len(shingles), block):
        part = shingles[start : start + block]
        values = np.fromiter(map(xxh64_intdigest, part, repeat(SEED)), np.uint64, len(part))
        votes += np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(shingles), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """(doc_id, fingerprint BIGINT) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = [fingerprint(text, size) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def near_links(prints: DataFrame, most_bits: int = MOST_BITS, crowd: int = 1000) -> DataFrame:
    """Links between fingerprints that differ in at most ``most_bits`` (up to 4) bits.

    ``prints`` has distinct fingerprints with an id: (id, fingerprint). Returns (a, b) ids that
    connect exactly what the pairs within the distance connect. Lists of up to ``crowd``
    fingerprints give their pairs, each pair from the first list it shares. Longer lists would
    give too many: their members meet at the values within half the distance of them instead,
    which two fingerprints share exactly when they are near enough, and link to the smallest
    member there. That takes a fixed number of rows for each fingerprint.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    lists = prints.select("id", "fingerprint", F.explode(F.array(*(
        F.struct(F.lit(n).alias("triple"), _packed("fingerprint", triple).alias("key")) for n, triple in enumerate(triples())
    ))).alias("x")).select("id", "fingerprint", "x.triple", "x.key")
    crowded = lists.groupBy("triple", "key").count().where(F.col("count") > crowd).select("triple", "key")
    crowded = crowded.checkpoint()
    usual = lists.join(crowded, ["triple", "key"], "left_anti")
    one, two = usual.alias("one"), usual.alias("two")
    differ = F.col("one.fingerprint").bitwiseXOR(F.col("two.fingerprint"))
    equal_bytes = sum((_packed(differ, [p]) == 0).cast("int") for p in range(BYTES))
    first_shared = F.coalesce(*(F.when(_packed(differ, t) == 0, F.lit(n)) for n, t in enumerate(triples())))
    pairs = one.join(
        two,
        (F.col("one.triple") == F.col("two.triple"))
        & (F.col("one.key") == F.col("two.key"))
        & (F.col("one.fingerprint") < F.col("two.fingerprint"))
        & (equal_bytes >= BYTES - most_bits)
        & (F.bit_count(differ) <= most_bits)
        & (F.col("one.triple") == first_shared),  # if that list is crowded, the pair links there
    ).select(F.col("one.id").alias("a"), F.col("two.id").alias("b"))
    return pairs.union(_meetings(lists.join(crowded, ["triple", "key"], "left_semi"), most_bits)).distinct()


def _meetings(members: DataFrame, most_bits: int) -> DataFrame:
    """Links of fingerprints to the smallest id that shares a value half way. For an odd distance
    one side reaches a bit further, and only values with a member on the near side count."""
    near, far = most_bits // 2, most_bits - most_bits // 2
    masks = [sum(1 << bit for bit in bits) for n in range(far + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    reached = members.select("id", "fingerprint").distinct().select(
        "id", F.explode(F.transform(F.lit(signed), lambda mask: F.struct(
            F.col("fingerprint").bitwiseXOR(mask).alias("value"), (F.bit_count(mask) <= near).alias("near")
        ))).alias("x")
    ).select("id", "x.value", "x.near")
    hubs = reached.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("id"))).alias("hub"), F.count("*").alias("n"))
    return reached.join(hubs.where("n > 1 AND hub IS NOT NULL"), "value").where("id != hub").select(
        F.col("hub").alias("a"), F.col("id").alias("b")
    )


def _packed(value: Column | str, positions: tuple[int, ...] | list[int]) -> Column:
    """The bytes of ``value`` at ``positions``, the others zero."""
    mask = sum(255 << 8 * p for p in positions)
    return (F.col(value) if isinstance(value, str) else value).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def near_duplicates(docs: DataFrame, size: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Returns one row for
    each input row: doc_id, fingerprint (16 lower-case hexadecimal digits) and component_id, the
    smallest doc_id reachable. Null, empty and blank texts have fingerprint zero and link with
    each other. Equal texts fall together before any pair is formed. A null doc_id never names a
    group. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, size).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    components = connected_components(near_links(distinct.where("id IS NOT NULL"), most_bits))
    named = distinct.join(components, distinct["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
