"""Words and word shingles of a text, as bytes, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc


def words_of(text: str | None) -> list[bytes]:
    """The maximal runs of characters outside U+0020 and U+0009 to U+000D, A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def shingles_of(words: list[bytes], size: int) -> list[bytes]:
    """Every run of ``size`` words joined by spaces, repeats included; the whole sequence when
    there are fewer words, nothing when there are none."""
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, length: end + 1 + length))
    starts = [0, *(end + 1 for end in ends)]
    return [line[a:b] for a, b in zip(starts, ends[size - 1 :])]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that the text in ``column`` stays near ``most_bytes`` each; a longer
    single text forms a slice of its own."""
    for batch in batches:
        start = size = 0
        for row, length in enumerate(pc.binary_length(batch[column]).to_pylist()):
            size += length or 0
            if size >= most_bytes:
                yield batch.slice(start, row + 1 - start)
                start, size = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)
