"""Benchmark passages in documents.

Each benchmark item is compared with windows of its own length in words. A window and an item have
a SimHash over their word shingles; eight byte-sized blocks of the fingerprint, each within two
bits, guarantee that no item within ``RADIUS`` bits is missed. What they propose is verified by the
exact similarity of the two weighted sets of shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from innkeep.llm.words import shingles_of, words_of

SIZE = 5
SIMILARITY = 0.8
RADIUS = 23  # with eight blocks, one of them differs in at most 23 // 8 = 2 bits
MATCHES = "array<struct<item_id:bigint,similarity:double,first_word:int,n_words:int>>"
PART_BYTES = 8_000_000  # of benchmark text that a task holds at a time


def votes_of(shingles: list[bytes]) -> np.ndarray:
    """One row for each shingle: +1 where its hash has a bit set, else -1."""
    values = np.fromiter(map(xxh64_intdigest, shingles), np.uint64, len(shingles))
    return 2 * np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64).astype(np.int32) - 1


def prints_of(votes: np.ndarray) -> np.ndarray:
    """A fingerprint for each row of summed votes."""
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64)[:, 0]


def similarity(one: Counter, two: Counter) -> float:
    """Shared weight over joint weight, where a shingle weighs as often as it occurs."""
    shared = sum((one & two).values())
    return shared / (one.total() + two.total() - shared)


class BenchmarkIndex:
    """The items of one part of the benchmark, by length and by shingle."""

    def __init__(self, items: list[tuple[int, str]], size: int, least: float):
        self.least = least
        self.items: list[tuple[int, int, int, Counter]] = []  # id, words, shingle size, weights
        self.having: dict[int, dict[bytes, set[int]]] = defaultdict(dict)  # by shingle size
        prints = []
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            own = min(size, len(words))
            shingles = shingles_of(words, own)
            for shingle in shingles:
                self.having[own].setdefault(shingle, set()).add(len(self.items))
            self.items.append((item_id, len(words), own, Counter(shingles)))
            prints.append(prints_of(votes_of(shingles).sum(0, keepdims=True))[0])
        self.prints = np.array(prints, np.uint64)

    def matches(self, text: str | None) -> list[dict]:
        """The best window of each item found in ``text``."""
        words = words_of(text)
        found: list[dict] = []
        for size, having in self.having.items():
            shingles = shingles_of(words, size) if len(words) >= size else []
            at = np.flatnonzero(np.fromiter(map(having.__contains__, shingles), bool, len(shingles)))
            if len(at):  # elsewhere no window shares a shingle with any item
                found += self._match(shingles, at, size, set().union(*(having[shingles[i]] for i in at)))
        return found

    def _match(self, shingles: list[bytes], at: np.ndarray, size: int, wanted: set[int]) -> list[dict]:
        by_length = defaultdict(list)
        for item in wanted:
            by_length[min(self.items[item][1] - size + 1, len(shingles))].append(item)
        found = []
        for length, items in by_length.items():
            for first, last in _stretches(at, length, len(shingles)):
                part = shingles[first : last + length]
                summed = np.vstack([np.zeros((1, 64), np.int32), votes_of(part).cumsum(0, dtype=np.int32)])
                prints = prints_of(summed[length:] - summed[:-length])
                found += self._verified(part, first, length, size, prints, np.array(items))
        best = {}
        for match in found:
            if match["item_id"] not in best or match["similarity"] > best[match["item_id"]]["similarity"]:
                best[match["item_id"]] = match
        return list(best.values())

    def _verified(self, part, first, length, size, prints, items) -> list[dict]:
        differ = prints[:, None] ^ self.prints[items][None]
        blocks = np.bitwise_count(differ.view(np.uint8).reshape(*differ.shape, 8)).min(-1) <= RADIUS // 8
        window, item = np.nonzero(blocks & (np.bitwise_count(differ) <= RADIUS))
        found = []
        for w, i in zip(window.tolist(), items[item].tolist()):
            alike = similarity(Counter(part[w : w + length]), self.items[i][3])
            if alike >= self.least:
                found.append({"item_id": self.items[i][0], "similarity": alike, "first_word": first + w, "n_words": length + size - 1})
        return found


def _stretches(at: np.ndarray, length: int, count: int) -> list[tuple[int, int]]:
    """First and last start of the windows of ``length`` shingles that hold one of ``at``, with
    overlapping ranges merged."""
    merged: list[tuple[int, int]] = []
    for hit in at.tolist():
        low, high = max(0, hit - length + 1), min(hit, count - length)
        if merged and low <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], high)
        else:
            merged.append((low, high))
    return merged


def with_matches(docs: DataFrame, benchmark: DataFrame, column: str = "matches", size: int = SIZE, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with an array of benchmark matches in ``column``: item_id, similarity, first_word
    and n_words of the best window of each item.

    Words are compared with A-Z in lower case. An item of fewer than ``size`` words is compared as
    a whole; a text shorter than an item is one window. Null and empty texts match nothing, nor do
    null and empty items. Repeated items match alike. The benchmark is split into parts of a
    bounded size, and tasks hold one part at a time, however large it grows.
    """
    benchmark = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    total = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + total // PART_BYTES
    found = []
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        items = docs.sparkSession.sparkContext.broadcast([(row.item_id, row.text) for row in rows])
        found.append(_matcher(items, size, least)("text"))
    return docs.withColumn(column, F.concat(*found))


def _matcher(items, size: int, least: float):
    built: list[BenchmarkIndex] = []

    @F.arrow_udf(MATCHES)
    def match(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(BenchmarkIndex(items.value, size, least))
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        return pa.array((built[0].matches(text.as_py()) for text in texts), kind)

    return match


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, similarity,
    first_word and n_words."""
    found = with_matches(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
