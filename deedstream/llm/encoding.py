"""Token ids of whole texts, at the speed of a dictionary.

Byte-level and word-end BPE vocabularies never merge across a place where a space
follows a character that isn't white space. A text is cut there, and the tokenizers
library encodes each distinct piece once per worker process.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

_CUT = re.compile(r"(?<=\S) ")
_SPACE_AFTER_WHITE_SPACE = re.compile(r"\s ")
WORD = re.compile(r"( ?)(\w+)([.,;:!?]?)")
MOST_PIECES = 600_000

# Byte-level vocabularies write a byte as one character: itself where it prints,
# otherwise the next free one from 256 on.
_PRINTS = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTS)}


_BYTES = {chr(c): bytes([b]) for b, c in BYTE_CHARACTERS.items()}


def word_merger(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The same merges in a faster loop, for one word at a time.

    It needs ids that follow the order of the merges, as trained vocabularies have. A
    mark for the end of a word, where there is one, becomes a zero byte.
    """
    ranks, ending = {}, tokenizer.model.end_of_word_suffix
    for token, rank in tokenizer.get_vocab(with_added_tokens=False).items():
        ends = bool(ending) and token.endswith(ending) and token != ending
        characters = token[: -len(ending)] if ends else token
        ranks[b"".join(_BYTES.get(c) or c.encode("latin-1", "ignore") for c in characters) + b"\0" * ends] = rank
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Cut a text; every piece but the first lacks the space that stood before it."""
    if _SPACE_AFTER_WHITE_SPACE.search(text):
        return _CUT.split(text)
    return text.split(" ")


class PieceCache(dict):
    """Piece -> bytes made from it, forgotten when it holds ``MOST_PIECES``.

    Long pieces aren't kept, so memory stays bounded whatever the texts hold.
    """

    def __init__(self, make, before: str):
        self.make, self.before = make, before

    def __missing__(self, piece: str) -> bytes:
        made = self.make(self.before + piece)
        if len(piece) <= 64:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = made
        return made


class TextEncoder:
    """Encodes texts with a tokenizer file, without begin, end or added special tokens.

    Special strings inside a text get their own ids, as the library does by default.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.merges = self.tokenizer.normalizer, word_merger(self.tokenizer)
        self.lowers = bool(self.normalizer) and self.normalizer.normalize_str("A") == "a"
        # Whether a word keeps the space before it, and what marks its end.
        self.space = " " * (len(self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0]) - 1)
        self.ending = "\0" if self.tokenizer.model.end_of_word_suffix else ""
        self.line_break, *marks = (self.tokenizer.encode(c).ids for c in "\n.,;:!?")
        self.marks = dict(zip(".,;:!?", marks))
        self.first = PieceCache(self._encode, "")
        self.later = PieceCache(self._encode, " ")

    def _encode(self, text: str) -> bytes:
        ids = self._word_ids(text)
        if ids is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def _word_ids(self, text: str) -> list[int] | None:
        """Ids of words of letters with a mark after them, one to a line, from the merges."""
        ids: list[int] = []
        for k, line in enumerate(text.split("\n")):
            found = WORD.fullmatch(line)
            if not found:
                return None
            space, word, mark = found.groups()
            if word.isascii():
                word = word.lower() if self.lowers else word
            elif self.normalizer:
                word = self.normalizer.normalize_str(word)
            if not word.isalpha() or space and k:
                return None
            if k:
                ids += self.line_break
            ids += self.merges.encode_ordinary((self.space if space else "") + word + self.ending)
            if mark:
                ids += self.marks[mark]
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null text."""
        if not text:
            return b""
        head, *tail = pieces(text)
        return self.first[head] + b"".join(map(self.later.__getitem__, tail))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and worker process."""
    return TextEncoder(path)
