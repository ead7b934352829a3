"""Encoding texts with a ``tokenizers`` vocabulary, piece by piece.

No token of a vocabulary spans the places at which texts are cut here, so
each distinct piece is encoded once and looked up afterwards.  Pieces of
plain Latin text, nearly all of them, are split by the vocabulary's own
pattern and go straight to the library's merging step, which spares its cost
per call; any other piece passes through the whole library.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Pieces kept by a lookup, some 80 MB; beyond that it starts anew.
MOST_PIECES = 400_000
#: Longer pieces are encoded each time and not kept.
LONGEST_KEPT = 100
#: Latin letters and signs without combining marks; sigma, special names and rarer scripts are left to the library.
PLAIN = re.compile(r"[\t-\r -;=-~\xa1-ɏ]*")
#: The split patterns of the two vocabularies.
BYTE_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LOWER_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it prints, else the next free one from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = _byte_letters()


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """The JSON text of vocabulary ``name`` in ``folder`` (by default ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer_of(vocabulary: str) -> Tokenizer:
    """The tokenizer stated by a vocabulary's JSON text, loaded once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(vocabulary)


class PieceLookup(dict):
    """Maps a piece of text to what ``value`` makes of its token ids; values of parts add up."""

    def __init__(self, tokenizer: Tokenizer, value: Callable[[list[int]], object]):
        super().__init__()
        self.tokenizer, self.merge, self.value = tokenizer, tokenizer.model.tokenize, value
        self.lower = tokenizer.normalizer is not None

    def ids(self, piece: str) -> list[int]:
        """The token ids of ``piece``, as the library gives them."""
        if not PLAIN.fullmatch(piece):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        words = LOWER_WORDS.findall(piece.lower()) if self.lower else BYTE_WORDS.findall(piece)
        return [t.id for w in words for t in self.merge(w.encode().decode("latin-1").translate(BYTE_LETTERS))]

    def __missing__(self, piece: str) -> object:
        if piece[-1:] in (".", ",") and piece[-2:-1].isalnum() and piece.isascii():
            value = self[piece[:-1]] + self[piece[-1]]  # an ASCII word's tokens end before a full stop or comma
        else:
            value = self.value(self.ids(piece))
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = value
        return value


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return array("I", ids).tobytes() if sys.byteorder == "little" else b"".join(i.to_bytes(4, "little") for i in ids)


@lru_cache(maxsize=2)
def piece_lookup(vocabulary: str, value: Callable[[list[int]], object]) -> PieceLookup:
    """The lookup of a vocabulary, kept by a worker from one task to the next."""
    return PieceLookup(tokenizer_of(vocabulary), value)


#: White space and the characters after it.  A byte-level vocabulary never joins a character to white space behind it.
#: The four separators are white space to Python, but not to the vocabulary's split rule.
SPACED_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def spaced_pieces(text: str) -> list[str]:
    """``text`` cut before each run of white space; joined, the pieces give the text."""
    return SPACED_PIECE.findall(text)


def plain_pieces(text: str) -> list[str]:
    """``text`` cut at spaces and line ends, for vocabularies that drop white space."""
    return text.replace("\n", " ").split(" ")
