"""Token counts, the token store and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from deedstream.llm.encoding import tokenizer_file
from deedstream.llm.packing import _exchange, best_fit, improve, pack_documents
from deedstream.llm.token_counts import count_tokens, longest_prefix, prefix_counter, tokens_of_prefix
from deedstream.llm.token_store import read_token_store, summarize_token_store, write_token_store
from tests.llm.rows import documents, odd_rows

TEXTS = [
    "Hello, world! It's 3.14 – they'll've  two  spaces \n\n and\ttabs ",
    "naïve café 東京タワー 🙂👩‍👩‍👧 x y z", "a<|endoftext|>b <|startoftext|> c", "ﬁn ǅ İstanbul ß ΑΣ", "'s 's'S don't",
    "éclair ́ alone", "under_score __init__ a_b", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "ÀB ÇD word\nword\nword.", "½ ² ٣ Ⅷ 12a a12", "​ zero ﻿ width",
]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    return tokenizer_file(request.param)


def all_rows():
    return odd_rows() + [(100 + k, t) for k, t in enumerate(TEXTS)]


def test_counts_at_every_prefix(spark):
    path, rows = tokenizer_file("byte_bpe_50k.json"), all_rows()
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    found = count_tokens(documents(spark, rows), path, limit=20).collect()
    wanted = [(i or 0, len((t or "").encode()), count(t or ""), count(t or "") > 20) for i, t in rows]
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in found) == sorted(wanted)
    steps = {r["doc_id"]: r for r in found}
    for k, text in enumerate(TEXTS):
        row = steps[100 + k]
        counts = [count(text[:n]) for n in range(len(text) + 1)]
        assert [tokens_of_prefix(row["steps"], n) for n in range(len(text) + 1)] == counts, text
        fits = max(n for n, c in enumerate(counts) if c <= 20)
        assert longest_prefix(row["steps"], 20) == fits == row["fits_chars"]
    assert count_tokens(documents(spark, []), path).collect() == []


def test_counts_where_what_follows_decides_the_cut():
    counter, draw = prefix_counter(tokenizer_file("byte_bpe_50k.json")), random.Random(4)
    parts = ["'", "'ll", "'S", "don't", " ", "  ", "\n", "\n\n", "\t", "a", "The", "12", "!!", "<|endoftext|>", "<|endof", "|>", "東京", "é", "🙂", "\u3000", "\xa0", "\x1c"]
    for _ in range(1500):
        text = "".join(draw.choices(parts, k=draw.randint(1, 9)))
        wanted = [len(counter.tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        steps = counter.steps(text)
        assert [tokens_of_prefix(steps, k) for k in range(len(text) + 1)] == wanted, text


@pytest.mark.parametrize("text", ["東京タワーは高いです。\n\n" * 8000, "ab\t\tcd'll\n" * 10_000, "x" * 100_000, " " * 100_000])
def test_long_texts_without_words_take_linear_time(text):
    counter = prefix_counter(tokenizer_file("byte_bpe_50k.json"))
    began = time.monotonic()
    steps = counter.steps(text)
    assert time.monotonic() - began < 20  # encoding every prefix would take hours
    assert tokens_of_prefix(steps, len(text)) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_store_round_trip(spark, tmp_path, vocabulary):
    library, folder = Tokenizer.from_file(vocabulary), f"{tmp_path}/store"
    rows = all_rows()
    write_token_store(documents(spark, rows), folder, vocabulary)
    found = summarize_token_store(spark, folder).orderBy("start").collect()
    ids = [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found]).tolist()[:-1]]
    wanted = [(i or 0, crc(library.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows]
    assert sorted((r["doc_id"] or 0, r["ids_crc32"]) for r in found) == sorted(wanted)
    one = read_token_store(spark, folder).where("doc_id = 100").collect()
    assert [r["ids"] for r in one] == [library.encode(TEXTS[0], add_special_tokens=False).ids + [1]]


def test_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), f"{tmp_path}/none", tokenizer_file("word_bpe_49k.json"))
    assert summarize_token_store(spark, f"{tmp_path}/none").collect() == []


def test_packing_places_every_token_once(spark):
    path, rows = tokenizer_file("byte_bpe_50k.json"), all_rows()
    library = Tokenizer.from_file(path)
    found = pack_documents(documents(spark, rows), path).collect()
    places = defaultdict(list)
    for r in found:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in places.values():
        held.sort()
        assert [a for a, _ in held] == [0, *np.cumsum([n for _, n in held]).tolist()[:-1]]
        assert sum(n for _, n in held) <= 1024
    total = sum(r["length"] for r in found)
    assert len(places) == -(-total // 1024)
    wanted = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        edges = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        wanted += [(doc_id or 0, k, a, b - a, crc(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted((r["doc_id"] or 0, r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == sorted(wanted)
    assert pack_documents(documents(spark, []), path).collect() == []


def test_swaps_empty_a_bin():
    lengths = [6, 3, 5, 2, 4]  # 4 for 3 fills the first sequence, then 3 moves to the second
    assert sorted(map(sorted, improve([[0, 1], [2, 3], [4]], lengths, 10))) == [[0, 4], [1, 2, 3]]
    assert sorted(i for b in best_fit(lengths, 10) for i in b) == list(range(5))


def test_pairs_are_exchanged_between_bins_of_many_short_items():
    # Only two items of 3 for one of 5 fill the second bin, which has room for 1.
    lengths = [3] * 50 + [5] * 50
    give, back = _exchange(list(range(50)), list(range(50, 100)), 1, lengths)
    assert [lengths[i] for i in give] == [3, 3] and [lengths[i] for i in back] == [5]


def test_vocabulary_folder_is_a_parameter():
    assert tokenizer_file("a.json", "/folder") == os.path.join("/folder", "a.json")
