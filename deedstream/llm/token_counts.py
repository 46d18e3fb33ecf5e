"""Exact token counts at every prefix of a text, by dynamic programming.

A prefix's encoding ends in exactly one token ``t``: the one that the model leaves
unmerged after the last token of the prefix without ``t``. So the count at a prefix is
the count before ``t`` plus one. Counts are kept as steps from one character to the
next, one signed byte each; sums of them answer how many tokens a cut text has, and
where to cut it for a budget, without encoding anything again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedstream.llm.encoding import WORD, PieceCache, TextEncoder, pieces

_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


class PrefixCounter:
    """Counts the tokens of every prefix with a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        encoder = TextEncoder(path)
        self.tokenizer, self.merges = encoder.tokenizer, encoder.merges
        self.vocabulary = {t for t in self.merges.token_byte_values()}
        # The lengths of the longer tokens that end in the same three bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.vocabulary:
            if len(token) > 2:
                lengths.setdefault(token[-3:], set()).add(len(token))
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items()}
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.solved: dict[bytes, tuple[int, bytes, bytes]] = {b"": (0, b"", b"")}
        self.stays: dict[tuple[bytes, bytes], bool] = {}
        self.first = PieceCache(self._steps, "")
        self.later = PieceCache(self._steps, " ")

    def _apart(self, before: bytes, token: bytes) -> bool:
        """Whether the merges leave the two tokens as they are when they meet."""
        known = self.stays.get((before, token))
        if known is None:
            if len(self.stays) >= 1_000_000:
                self.stays.clear()
            tokens = self.merges._encode_single_piece(before + token)
            known = len(tokens) == (2 if before else 1) and self.merges.decode_single_token_bytes(tokens[-1]) == token
            self.stays[before, token] = known
        return known

    def _ending(self, word: bytes, end: int, solved: dict, key: Callable) -> tuple[int, bytes]:
        """How many tokens ``word[:end]`` has, and the last of them."""
        for length in (*self.lengths.get(word[max(0, end - 3) : end], ()), 2, 1):
            if length <= end and (token := word[end - length : end]) in self.vocabulary:
                count, last = solved[key(end - length)][:2]
                if self._apart(last, token):
                    return count + 1, token
        raise ValueError(f"the vocabulary lacks the byte {word[end - 1]}")

    def _word_steps(self, word: bytes) -> bytes:
        """How the count changes at each byte of a word that the tokenizer encodes by itself.

        Words share the solved prefixes, so a new word costs only its new ending.
        """
        solved = self.solved
        if word in solved:
            return solved[word][2]
        if len(word) > 64:  # shares nothing, and its prefixes are known by their length
            solved, steps = {0: (0, b"")}, bytearray()
            for end in range(1, len(word) + 1):
                solved[end] = self._ending(word, end, solved, int)
                steps.append((solved[end][0] - solved[end - 1][0]) & 255)
            return bytes(steps)
        if len(solved) >= 1_000_000:
            solved.clear()
            solved[b""] = (0, b"", b"")
        known = len(word) - 1
        while word[:known] not in solved:
            known -= 1
        before, _, steps = solved[word[:known]]
        for end in range(known + 1, len(word) + 1):
            count, token = self._ending(word, end, solved, lambda start: word[:start])
            steps += bytes([(count - before) & 255])
            solved[word[:end]] = count, token, steps
            before = count
        return steps

    def _word(self, word: bytes) -> list[int]:
        """The counts at each byte of such a word."""
        return list(accumulate((step ^ 128) - 128 for step in self._word_steps(word)))

    def _parts(self, text: str) -> list[str]:
        """The words that the tokenizer encodes each by itself."""
        parts = []
        for k, line in enumerate(text.split("\n")):
            simple = WORD.fullmatch(line)
            if not simple or not simple[2].isalpha() or simple[1] and k:
                break
            parts += ["\n"] * (k > 0) + [simple[1] + simple[2]] + [simple[3]] * bool(simple[3])
        else:
            return parts
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _plain(self, text: str) -> list[int]:
        """The counts at each character of a text whose special strings are mere text.

        A word is cut by itself whatever stands before it, so only its own prefixes need
        counting. Two kinds of words are cut otherwise while they are incomplete.
        """
        counts, before, last, last_size = [], 0, "", 0
        for part in self._parts(text):
            if part[0] == "'" and part[1:].isalpha():  # a contraction such as 'll
                found = [len(self.tokenizer.encode(part[:k], add_special_tokens=False).ids) for k in range(1, len(part) + 1)]
            else:
                found = self._word(part.encode())
                if len(found) > len(part):  # keep the counts at whole characters
                    found = [found[k - 1] for k in accumulate(len(c.encode()) for c in part)]
            counts += [before + k for k in found] if before else found
            # The last white space of a run belongs to the run until a word follows it.
            if last and _WHITE_SPACE.match(part):
                counts[-len(part)] = before - last_size + self._word((last + part[0]).encode())[-1]
            before += found[-1]
            last, last_size = (part, found[-1]) if _WHITE_SPACE.fullmatch(part) else ("", 0)
        return counts

    def _steps(self, text: str) -> bytes:
        simple = text.isascii() and WORD.fullmatch(text)
        if simple and simple[2].isalpha():  # most pieces are a word and perhaps a mark
            return self._word_steps((simple[1] + simple[2]).encode()) + self._word_steps(simple[3].encode())
        counts, before, start = [], 0, 0
        for special in self.special.finditer(text):
            # Until its last character, a special string is text like any other.
            found = self._plain(text[start : special.end() - 1])
            counts += [before + k for k in found]
            before += 1 + (found[special.start() - start - 1] if special.start() > start else 0)
            counts.append(before)
            start = special.end()
        counts += [before + k for k in self._plain(text[start:])] if start else self._plain(text)
        return bytes([(b - a) & 255 for a, b in zip([0, *counts], counts)])

    def steps(self, text: str | None) -> bytes:
        """A signed byte per character: how the count changes when it is added."""
        if not text:
            return b""
        head, *tail = pieces(text)
        return self.first[head] + b"".join(map(self.later.__getitem__, tail))


def tokens_of_prefix(steps: bytes, characters: int) -> int:
    """How many tokens the first ``characters`` of the text have."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """How many characters the longest prefix of at most ``budget`` tokens has."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter for each file and worker process."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, keep_steps: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, fits_chars, steps`` for every document.

    ``fits_chars`` is how much of the text, in characters, stays within ``limit``
    tokens; ``steps`` holds the counts at every prefix (see the functions above) and
    is null without ``keep_steps``. Null and empty texts have no bytes and no tokens.
    Repeated rows and ids give a row each. ``tokenizer`` is a byte-level BPE file.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = part.column(1).to_pylist()
                steps = [counter.steps(t) for t in texts]
                tokens = [tokens_of_prefix(s, len(s)) for s in steps]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                        pa.array(tokens, pa.int64()),
                        pa.array([n > limit for n in tokens]),
                        pa.array([longest_prefix(s, limit) if n > limit else len(s) for s, n in zip(steps, tokens)], pa.int64()),
                        pa.array(steps if keep_steps else [None] * len(steps), pa.binary()),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit", "fits_chars", "steps"],
                )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, fits_chars bigint, steps binary"
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(count, schema)
