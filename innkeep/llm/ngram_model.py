"""Interpolated modified Kneser-Ney bigram model for scoring texts.

Spark counts word pairs over all training texts. The counts are stored as arrays sorted by hash,
one file for each range of hashes, which workers map into memory: scoring reads the pages it needs
and no worker holds the model. Words are known by their 64-bit hash.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from innkeep.llm.words import slices, words_of

END, START = 1, 2  # tokens after and before a text
SLOT_BITS = 8  # a file for each value of a hash's top bits
COMBINED = 3 << 20  # pairs that a task combines before they are shuffled
PAIR_FIELDS = ["n"]
# Occurrences of a word; how many words come before it; how many come after it, and of those how
# many once, twice, three and four times.
WORD_FIELDS = ["seen", "before", "after", "once", "twice", "thrice", "four"]
STORED_FIELDS = WORD_FIELDS[:5]


@dataclass(frozen=True)
class Totals:
    """Sums over the training texts: tokens, distinct words and distinct pairs, and how many pairs
    occur, and words follow others, exactly 1, 2, 3 and 4 times."""

    tokens: int
    words: int
    pairs: int
    pair_counts: tuple[int, ...]
    before_counts: tuple[int, ...]


@dataclass(frozen=True)
class Model:
    folder: str
    totals: Totals


def tokens_of(text: str | None) -> np.ndarray:
    """START, the hashes of the text's words, END."""
    words = words_of(text)
    return np.fromiter((START, *map(xxh64_intdigest, words), END), np.uint64, len(words) + 2)


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A hash of each pair. Its top bits, the slot, follow the first word, so that pairs shuffled
    together share it and compress well; four bits of the second word spread frequent first words
    over 16 slots."""
    slot = before >> np.uint64(64 - SLOT_BITS) ^ after >> np.uint64(60)
    mixed = (before << np.uint64(21) | before >> np.uint64(43)) ^ after
    return slot << np.uint64(64 - SLOT_BITS) | mixed & np.uint64((1 << 64 - SLOT_BITS) - 1)


def discounts(counts: tuple[int, ...]) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4.
    Where too few counts are known, half of each count up to 1.5."""
    one, two, three, four = counts
    if not (one and two and three):
        return np.array([0, 0.5, 1, 1.5])
    y = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three], 0, [0, 1, 2, 3])


def train(docs: DataFrame, folder: str) -> Model:
    """Counts the pairs of all texts and writes the model to ``folder``, which every worker can
    reach. A null text counts as empty. Tasks that run again write the same files."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in slices(batches, "text"):
            waiting += [tokens_of(text) for text in batch["text"].to_pylist()]
            if sum(map(len, waiting)) >= COMBINED:
                yield _combined(waiting)
                waiting = []
        if waiting:
            yield _combined(waiting)

    pairs = docs.select("text").mapInArrow(count, "slot bigint, before bigint, after bigint, n bigint").repartition("slot")
    mixed = F.shiftleft("before", 21).bitwiseOR(F.shiftrightunsigned("before", 43)).bitwiseXOR(F.col("after"))
    key = F.shiftleft("slot", 64 - SLOT_BITS).bitwiseOR(mixed.bitwiseAND(F.lit((1 << 64 - SLOT_BITS) - 1)))
    pairs = pairs.withColumn("key", key).groupBy("slot", "key", "before", "after")
    pairs = pairs.agg(F.sum("n").alias("n")).sortWithinPartitions("slot", F.col("key").bitwiseXOR(F.lit(-(1 << 63))))
    sides = pairs.mapInArrow(
        lambda batches: _sides(_stored(_stored(batches, folder, "single", []), folder, "pairs", PAIR_FIELDS)),
        "key bigint, " + ", ".join(f"{name} bigint" for name in WORD_FIELDS),
    )
    words = sides.withColumn("slot", F.shiftrightunsigned("key", 64 - SLOT_BITS)).repartition("slot").groupBy("slot", "key").agg(*(F.sum(name).alias(name) for name in WORD_FIELDS))
    words = words.sortWithinPartitions("slot", F.col("key").bitwiseXOR(F.lit(-(1 << 63))))
    parts = words.mapInArrow(
        lambda batches: _summed(_stored(batches, folder, "words", STORED_FIELDS)), ", ".join(f"s{i} bigint" for i in range(11))
    )
    sums = [int(x or 0) for x in parts.agg(*(F.sum(c) for c in parts.columns)).first()]
    return Model(folder, Totals(*sums[:3], tuple(sums[3:7]), tuple(sums[7:])))


def _combined(texts: list[np.ndarray]) -> pa.RecordBatch:
    joined = np.concatenate(texts)
    inside = joined[:-1] != END
    before, after = joined[:-1][inside], joined[1:][inside]
    keys, at, n = np.unique(pair_keys(before, after), return_index=True, return_counts=True)
    slots = keys >> np.uint64(64 - SLOT_BITS)
    order = np.lexsort((before[at], slots))
    columns = [slots[order].view(np.int64), before[at][order].view(np.int64), after[at][order].view(np.int64), n[order]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "before", "after", "n"])


def _stored(batches: Iterator[pa.RecordBatch], folder: str, kind: str, fields: list[str]) -> Iterator[pa.RecordBatch]:
    """Passes sorted batches on after appending them to the file of their slot. A file gets its name
    when it is complete. Most pairs occur once: those are stored without a count."""
    system, path = _place(folder)
    system.create_dir(path, recursive=True)
    slot, streams, suffix = None, [], uuid.uuid4().hex

    def close() -> None:
        for name, stream in zip(["key", *fields], streams):
            stream.close()
            system.move(f"{path}/{kind}-{slot}-{name}.{suffix}", f"{path}/{kind}-{slot}-{name}")

    for batch in batches:
        slots = batch["slot"].to_numpy()
        edges = np.flatnonzero(np.diff(slots)) + 1
        for start, end in zip([0, *edges], [*edges, len(slots)]):
            if start == end:
                continue
            if slots[start] != slot:
                close()
                slot = int(slots[start])
                streams = [system.open_output_stream(f"{path}/{kind}-{slot}-{name}.{suffix}") for name in ["key", *fields]]
            part = batch.slice(start, end - start)
            if kind != "words":
                part = part.filter(pc.equal(part["n"], 1) if kind == "single" else pc.greater(part["n"], 1))
            for name, stream in zip(["key", *fields], streams):
                values = part[name].to_numpy()
                stream.write(values.tobytes() if name == "key" else values.astype(np.float32).tobytes())
        yield batch
    close()


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the pairs say of their words, combined before it is shuffled."""
    waiting: list[tuple[np.ndarray, ...]] = []

    def combined() -> pa.RecordBatch:
        before, after, n = (np.concatenate(c) for c in zip(*waiting))
        keys, at = np.unique(np.concatenate([before, after]), return_inverse=True)
        first, second = at[: len(before)], at[len(before) :]

        def tally(where: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(where, weights, len(keys)).astype(np.int64)

        columns = [keys, tally(second, n), tally(second), tally(first), *(tally(first[n == k]) for k in (1, 2, 3, 4))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", *WORD_FIELDS])

    for batch in batches:
        waiting.append(tuple(batch[c].to_numpy() for c in ("before", "after", "n")))
        if sum(len(w[0]) for w in waiting) >= COMBINED:
            yield combined()
            waiting = []
    if waiting:
        yield combined()


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = {name: batch[name].to_numpy() for name in WORD_FIELDS}
        sums = [column["seen"].sum(), (column["seen"] > 0).sum(), column["before"].sum()]
        sums += [column[name].sum() for name in ("once", "twice", "thrice", "four")]
        sums += [(column["before"] == k).sum() for k in (1, 2, 3, 4)]
        yield pa.RecordBatch.from_arrays([pa.array([int(s)]) for s in sums], [f"s{i}" for i in range(11)])


def _place(folder: str) -> tuple[pafs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(folder)


class Arrays:
    """The stored arrays of one kind, mapped into memory slot by slot as they are needed."""

    def __init__(self, folder: str, kind: str, fields: list[str]):
        self.system, self.path = _place(folder)
        self.kind, self.fields, self.slots = kind, fields, {}

    def _map(self, name: str, dtype: type) -> np.ndarray:
        path = f"{self.path}/{name}"
        if self.system.get_file_info(path).size in (None, 0):
            return np.array([], dtype)
        if isinstance(self.system, pafs.LocalFileSystem):
            return np.memmap(path, dtype, "r")
        with tempfile.NamedTemporaryFile() as copy, self.system.open_input_stream(path) as stream:
            while block := stream.read(1 << 20):  # the mapping outlives the name
                copy.write(block)
            copy.flush()
            return np.memmap(copy.name, dtype, "r")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """A row of fields for each of the sorted, distinct ``keys``; zeros for unknown ones."""
        return self._look_up(keys)[1:]

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self._look_up(keys)[0] > 0

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros((1 + len(self.fields), len(keys)))
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(int)
        edges = np.searchsorted(slots, np.arange((1 << SLOT_BITS) + 1))
        for slot in np.unique(slots).tolist():
            if slot not in self.slots:
                self.slots[slot] = [
                    self._map(f"{self.kind}-{slot}-{name}", np.uint64 if name == "key" else np.float32) for name in ["key", *self.fields]
                ]
            known, *values = self.slots[slot]
            if not len(known):
                continue
            wanted = keys[edges[slot] : edges[slot + 1]]
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[at] == wanted
            out[0, edges[slot] : edges[slot + 1]] = hit
            for row, value in enumerate(values, 1):
                out[row, edges[slot] : edges[slot + 1]] = np.where(hit, value[at], 0)
        return out


class Scorer:
    def __init__(self, model: Model):
        self.totals = model.totals
        self.single = Arrays(model.folder, "single", [])
        self.pairs, self.words = Arrays(model.folder, "pairs", PAIR_FIELDS), Arrays(model.folder, "words", STORED_FIELDS)
        self.of_pairs, self.of_words = discounts(self.totals.pair_counts), discounts(self.totals.before_counts)
        one, two, *_ = self.totals.before_counts
        self.spare = self.of_words[1:] @ [one, two, self.totals.words - one - two]  # mass left for every word alike

    def score(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text: tokens, known tokens, log10 probability by single words with 0.1 added to
        each count, and log10 probability by the model."""
        tokens = [tokens_of(text) for text in texts]
        joined = np.concatenate(tokens)
        distinct, at = np.unique(joined, return_inverse=True)
        seen, before, after, once, twice = self.words.find(distinct)
        ends = np.searchsorted(distinct, END)
        context = np.where(distinct == START, seen[ends], seen)
        inside = joined[:-1] != END
        first, second = at[:-1][inside], at[1:][inside]
        keys, where = np.unique(pair_keys(distinct[first], distinct[second]), return_inverse=True)
        n = np.where(self.single.has(keys), 1, self.pairs.find(keys)[0])[where]

        total = self.totals
        if total.pairs:
            single = before - self.of_words[np.minimum(before, 3).astype(int)] + self.spare / (total.words + 1)
            single = single / total.pairs
        else:
            single = np.ones(len(distinct))
        left = np.column_stack([once, twice, after - once - twice]) @ self.of_pairs[1:]
        own = n - self.of_pairs[np.minimum(n, 3).astype(int)]
        known = context[first] > 0
        model = np.where(known, (own + left[first] * single[second]) / np.where(known, context[first], 1), single[second])
        base = np.log10((seen + 0.1) / (total.tokens + 0.1 * (total.words + 1)))[second]
        starts = np.cumsum([0, *(len(t) - 1 for t in tokens[:-1])])
        columns = np.ones(len(second), int), (seen[second] > 0).astype(int), base, np.log10(model)
        return [np.add.reduceat(column, starts) for column in columns]


@lru_cache(maxsize=1)
def load_scorer(model: Model) -> Scorer:
    """The model, opened once by each worker process."""
    return Scorer(model)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every whole text.

    Tokens are the words and one end. ``n_known`` counts those that the training texts have.
    ``base_score`` is the log10 probability by single words, each count raised by 0.1; ``score`` is
    the model's. A null text counts as empty. Other columns are ignored.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = load_scorer(model)
        for batch in slices(batches, "text"):
            columns = scorer.score(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in columns)], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    )
