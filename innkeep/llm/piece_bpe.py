"""SentencePiece encoding and decoding for models of the merge type.

Such a model joins the two neighbouring pieces whose union scores best, over and over. The same
pieces are found here without working through the merges of a text: an Aho-Corasick automaton
gives the longest piece that starts at each position, and pieces are laid one after the other. A
piece may follow another if merging the text of the two alone gives back the two. If no piece
fits, the last one is taken up again and a shorter one is tried. The merged pieces of a text up to
some position are unique, so a position from which the text can't go on is marked as failed and
never tried again.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space inside pieces
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall  # with the spaces before them
# Within a word, letters and other signs stand apart.
PARTS = regex.compile(rf"{SPACE}*+(?:\p{{L}}++|[^\p{{L}}{SPACE}]++)|{SPACE}++").findall
MOST_KNOWN = 500_000  # encoded words, and as many parts of words, that a worker remembers
LONGEST_KNOWN = 64  # characters of the longest among them
WORST = float("-inf")  # the score of what is no piece

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class PieceBpe:
    """The vocabulary of one model, with encoding to and decoding from little-endian unsigned
    32-bit ids."""

    def __init__(self, model_file: str):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        everything = [(i, model.id_to_piece(i)) for i in range(model.vocab_size())]
        own = [(i, p) for i, p in everything if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.score = {piece: model.get_score(i) for i, piece in own}.get
        byte_ids = {int(piece[1:-1], 16): i for i, piece in everything if model.is_byte(i)}
        of_bytes = [pack("<I", byte_ids.get(b, model.unk_id())) for b in range(256)]
        self.ids = _Ids({piece: pack("<I", i) for i, piece in own}, of_bytes)
        self.begin, self.end = pack("<I", model.bos_id()), pack("<I", model.eos_id())
        self.spaced = np.array([piece.startswith(SPACE) for _, piece in everything])
        self.shown = np.array([not model.is_control(i) for i, _ in everything])
        self.bytes = [piece.replace(SPACE, " ").encode() for _, piece in everything]
        for b, i in byte_ids.items():
            self.bytes[i] = bytes([b])
        for i, _ in everything:
            if model.is_control(i) or model.is_unknown(i):
                self.bytes[i] = model.decode([i]).encode()
        # Pieces are stored from back to front: where one ends in a reversed text, it starts in the text.
        self.automaton = ahocorasick.Automaton()
        for _, piece in own:
            self.automaton.add_word(piece[::-1], piece)
        self.automaton.make_automaton()
        # Where no piece has two neighbours that a cut parts, nothing merges over the cuts.
        apart = all(len(PARTS(piece)) == 1 for _, piece in own)
        self.words = WORDS if apart else lambda text: [text]
        self.parts = _Known(lambda part: b"".join(map(self.ids.__getitem__, self.pieces(part))))
        self.known = _Known(self._joined) if apart else self.parts
        self.fitting = lru_cache(1 << 20)(self._fitting)
        self.shorter = lru_cache(1 << 16)(self._shorter)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, between those for its begin and end."""
        words = self.words(self.model.normalize(text)) if text else []
        return b"".join([self.begin, *map(self.known.__getitem__, words), self.end])

    def _joined(self, word: str) -> bytes:
        """The ids of a word, part by part. Most words are a single part: letters after one space."""
        return self.parts[word] if word[1:].isalpha() and word[0] == SPACE else b"".join(map(self.parts.__getitem__, PARTS(word)))

    def decode(self, ids: bytes) -> str:
        """The text of the ids, without the space that encoding puts in front. Bytes that aren't
        UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids, "<u4")
        numbers = numbers[self.shown[numbers]]
        text = b"".join(map(self.bytes.__getitem__, numbers.tolist())).decode("utf-8", "each_byte")
        return text[1:] if len(numbers) and self.spaced[numbers[0]] else text

    def pieces(self, text: str) -> list[str]:
        """The pieces of a normalised text. Characters that the vocabulary lacks stand alone."""
        # Of the pieces that end at one place of the reversed text, the automaton gives the longest first.
        longest = dict(reversed(list(self.automaton.iter(text[::-1]))))
        fitting, shorter, top = self.fitting, self.shorter, len(text) - 1
        failed = bytearray(len(text) + 1)
        found, last, at = [], "", 0
        piece = longest.get(top) or text[:1]
        while at <= top:
            piece = fitting(last, piece)
            while piece and failed[at + len(piece)]:
                piece = fitting(last, shorter(piece))
            if piece:
                found.append(last)
                at += len(piece)
                last, piece = piece, longest.get(top - at) or text[at : at + 1]
            else:
                failed[at] = 1
                at -= len(last)
                piece, last = shorter(last), found.pop()
        return [*found[1:], last] if text else []

    def _shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` starts with, other than itself; empty if there is none."""
        return next((piece[:end] for end in range(len(piece) - 1, 0, -1) if end == 1 or piece[:end] in self.ids), "")

    def _fitting(self, last: str, piece: str) -> str:
        """The longest beginning of ``piece``, itself included, that may follow ``last``: merging the
        text of the two leaves them as they are. Empty if there is none. ``last`` is empty at the start."""
        while piece and (last and last + piece in self.ids or self._merged(last + piece) != [last, piece][not last :]):
            piece = self.shorter(piece)
        return piece

    def _merged(self, text: str) -> list[str]:
        """A short text, merged pair by pair: the best score first, the leftmost of equal ones."""
        parts = list(text)
        scores = [self.score(both, WORST) for both in map("".join, zip(parts, parts[1:]))]
        while scores and (best := max(scores)) > WORST:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = self.score(parts[i - 1] + parts[i], WORST)
            if i < len(scores):
                scores[i] = self.score(parts[i] + parts[i + 1], WORST)
        return parts


class _Known(dict):
    """The ids of each text, worked out when first asked for. Those of short texts are remembered."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= LONGEST_KNOWN:
            if len(self) >= MOST_KNOWN:
                self.clear()
            self[text] = ids
        return ids


class _Ids(dict):
    """The ids of each piece; those of its bytes if the vocabulary lacks it."""

    def __init__(self, own: dict[str, bytes], of_bytes: list[bytes]):
        super().__init__(own)
        self.of_bytes = of_bytes

    def __missing__(self, piece: str) -> bytes:
        return b"".join(self.of_bytes[b] for b in piece.encode())


@lru_cache(maxsize=1)
def load_model(model_file: str) -> PieceBpe:
    """The vocabulary, read once by each worker process."""
    return PieceBpe(model_file)


def encoded(text: Column, model_file: str) -> Column:
    """The ids of each whole text, begin and end included, as little-endian unsigned 32-bit numbers.
    A null text counts as empty: it has a begin and an end. ``model_file`` must be readable under
    this path on every worker."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        model = load_model(model_file)
        return pa.array((model.encode(text.as_py()) for text in texts), pa.binary())

    return encode(text)


def decoded(ids: Column, model_file: str) -> Column:
    """The text that the ids stand for. Null stays null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        model = load_model(model_file)
        return pa.array((model.decode(own.as_py()) if own.is_valid else None for own in ids), pa.string())

    return decode(ids)
