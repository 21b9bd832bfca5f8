"""Token counts of whole texts under a tokenizer file, huge texts included.

A huge text is encoded in chunks that overlap. Both encodings of an overlap are compared by their
offsets: where each has a token end at the same white space, the text before and after it is
encoded independently, so the chunks are spliced there. An overlap without such a boundary is
widened.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.words import slices

CHUNK_BYTES = 1 << 15
OVERLAP_BYTES = 1 << 9
MOST_KNOWN = 400_000  # encoded words that a worker remembers
SPACE = b" \t\n\r\x0b\x0c"


class TokenCounter:
    """Counts tokens as the tokenizers library encodes them, without added special tokens.

    The tokenizer must drop white space and encode what stands between it on its own, as
    vocabularies with word ends do. The library then encodes each distinct word once.
    """

    def __init__(self, tokenizer_file: str, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[bytes, int] = {}

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        new = list(words - self.known.keys())
        encoded = self.tokenizer.encode_batch([word.decode("utf-8", "replace") for word in new], add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded)))

    def count(self, texts: list[bytes]) -> list[int]:
        words = [text.split() if len(text) <= self.chunk else [] for text in texts]
        self.learn(set().union(*words))
        counts = [sum(map(self.known.__getitem__, own)) for own in words]
        return [n if len(text) <= self.chunk else self.count_huge(text) for text, n in zip(texts, counts)]

    def encode(self, part: bytes) -> tuple[list[int], list[int]]:
        """Offsets at which a word of ``part`` ends, and the number of tokens up to each."""
        words = part.split()
        self.learn(set(words))
        ends, at = [], 0
        for word in words:
            at = part.index(word, at) + len(word)
            ends.append(at)
        return ends, list(accumulate(map(self.known.__getitem__, words)))

    def count_huge(self, text: bytes) -> int:
        """Chunk by chunk: what is encoded at a time stays bounded while the text has white space."""
        total, start, stop = 0, 0, self.chunk
        ends, upto = self.encode(text[:stop])
        while stop < len(text):
            overlap = self.overlap
            while True:
                begin = max(start, stop - overlap)
                after = min(len(text), begin + self.chunk + overlap)
                next_ends, next_upto = self.encode(text[begin:after])
                if (cut := self.boundary(text, ends, start, next_ends, begin, stop)) is not None or begin == start:
                    break
                overlap *= 2
            if cut is None:  # no white space since ``start``: one longer chunk takes the place of both
                self_stop = min(len(text), start + 2 * (stop - start))
                ends, upto = self.encode(text[start:self_stop])
                stop = self_stop
                continue
            total += upto[bisect_right(ends, cut - start) - 1]
            skip = bisect_right(next_ends, cut - begin)
            base = next_upto[skip - 1]
            ends = [end - (cut - begin) for end in next_ends[skip:]]
            upto = [n - base for n in next_upto[skip:]]
            start, stop = cut, after
        return total + (upto[-1] if upto else 0)

    @staticmethod
    def boundary(text: bytes, ends: list[int], start: int, next_ends: list[int], begin: int, stop: int) -> int | None:
        """The last offset in the overlap where both chunks end a word before white space. The
        second chunk may begin inside a word, so its first end doesn't count."""
        whole = {begin + end for end in next_ends[0 if begin == 0 or text[begin - 1] in SPACE else 1 :]}
        common = (start + end for end in reversed(ends) if start + end > begin)
        return next((end for end in common if end in whole and end < stop and text[end] in SPACE), None)


@lru_cache(maxsize=1)
def load_counter(tokenizer_file: str) -> TokenCounter:
    """The tokenizer, read once by each worker process."""
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for every row.

    A null text counts as empty: no bytes, no tokens. Other columns are ignored.
    ``tokenizer_file`` must be readable under this path on every worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(tokenizer_file)
        for batch in slices(batches, "text"):
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            columns = [pa.array([len(t) for t in texts], pa.int64()), pa.array(counter.count(texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
