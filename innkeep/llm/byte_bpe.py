"""Byte-level BPE encoding and decoding with a rank file.

A text is cut by the split pattern, and each piece is encoded on its own: of all neighbouring
tokens whose bytes together are in the vocabulary, the pair of lowest rank merges first, the
leftmost of equal ones. A segment tree over the piece's byte positions holds that pair: a leaf
has the rank of the pair that starts there, a node the smaller of its children, so each merge
reads the root and updates three leaves and their ancestors. Pieces of like length are merged
side by side, one numpy row each.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.words import slices

# Contractions, letters, numbers and other signs, each with a leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No piece reaches over a single space between two other signs, so texts can be cut there.
CHUNKS = re.compile(r"\s*\S+(?:(?! \S)\s+\S*)*|\s+").findall
NO_PAIR = np.iinfo(np.int64).max
MOST_KNOWN = 500_000  # encoded chunks that a worker remembers
ROWS = 4096  # pieces merged side by side


class ByteBpe:
    """The ranks of one vocabulary, with encoding to and decoding from little-endian unsigned
    32-bit ids."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.find = regex.compile(pattern).findall
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        )
        self.pairs, self.merged = np.array([*pairs, (NO_PAIR, NO_PAIR)], np.int64).T.copy()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        cut = [CHUNKS(text) if text else [] for text in texts]
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        new = list(set().union(*cut) - self.known.keys())
        found = [self.find(chunk) for chunk in new]
        pieces = list(set().union(*found))
        ids = dict(zip(pieces, self.merge([piece.encode("utf-8", "replace") for piece in pieces])))
        self.known.update((chunk, b"".join([ids[p] for p in own])) for chunk, own in zip(new, found))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece."""
        out: list[bytes] = [b""] * len(pieces)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        start = 0
        while start < len(order):
            width = max(2, 1 << (len(pieces[order[start]]) - 1).bit_length())
            end = start
            while end < len(order) and end - start < max(1, ROWS * 16 // width) and len(pieces[order[end]]) <= width:
                end += 1
            group = order[start:end]
            for i, ids in zip(group, self._merge_rows([pieces[i] for i in group], width)):
                out[i] = ids
            start = end
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NO_PAIR if it isn't one; a token of -1 stands for none."""
        wanted = np.where((left < 0) | (right < 0), NO_PAIR - 1, left << 32 | right)
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.merged[at], NO_PAIR)

    def _merge_rows(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        """``width`` is a power of two; no piece is longer."""
        count = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        inside = np.arange(width) < lengths[:, None]
        token = np.full((count, width + 1), -1, np.int64)  # the last column stands for the end
        token[:, :width][inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (count, 1))
        after = np.minimum(after, width)
        before = np.tile(np.arange(-1, width), (count, 1))  # -1 is the end as well
        tree = np.full((count, 2 * width), NO_PAIR)
        tree[:, width:] = self._leaf(self._ranks(token[:, :-1], token[:, 1:]), np.arange(width), width)
        for level in range(width.bit_length() - 2, -1, -1):
            a = 1 << level
            tree[:, a : 2 * a] = np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2])
        live = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            nxt = after[live, gone]
            token[live, at], token[live, gone] = rank, -1
            after[live, at], before[live, nxt] = nxt, at
            prior = before[live, at]
            first = self._leaf(self._ranks(token[live, prior], rank), prior, width)
            self._update(tree, live, at, self._leaf(self._ranks(rank, token[live, nxt]), at, width))
            self._update(tree, live, gone, np.full(len(live), NO_PAIR))
            has = prior >= 0
            self._update(tree, live[has], prior[has], first[has])
            live = live[tree[live, 1] != NO_PAIR]
        ids = token[:, :-1]
        kept = ids >= 0
        data, ends = ids[kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.sum(1))
        return (data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))

    @staticmethod
    def _leaf(rank: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and position in one number, so that the smallest is the leftmost of lowest rank."""
        return np.where(rank == NO_PAIR, NO_PAIR, np.where(rank == NO_PAIR, 0, rank) * width + at)

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
        node = at + tree.shape[1] // 2
        tree[rows, node] = value
        for _ in range(tree.shape[1].bit_length() - 2):
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


@lru_cache(maxsize=1)
def load_ranks(rank_file: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The vocabulary, read once by each worker process."""
    return ByteBpe(rank_file, pattern)


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: the ids of the whole text as little-endian unsigned
    32-bit numbers. A null text counts as empty and has no ids. Other columns are ignored.
    ``rank_file`` must be readable under this path on every worker. ``pattern`` may not join signs
    over a single space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(rank_file, pattern)
        for batch in slices(batches, "text"):
            ids = bpe.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, decoded) for every row of (doc_id, ids): the bytes that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(rank_file)
        for batch in slices(batches, "ids"):
            decoded = [bpe.decode(ids or b"") for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(decoded, pa.binary())], ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, decoded binary")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of the ids and of the bytes decoded from them, for every
    text. Ids and bytes stay inside the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(rank_file)
        for batch in slices(batches, "text"):
            ids = bpe.encode(batch["text"].to_pylist())
            columns = {
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": pa.array([sha256(x).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([sha256(bpe.decode(x)).hexdigest() for x in ids], pa.string()),
            }
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns.values()], ["doc_id", *columns])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
