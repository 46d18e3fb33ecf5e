"""Conversations as token ids with a mask over what the assistant says.

A conversation is rendered whole as ``<|im_start|>role<|im_sep|>text<|im_end|>`` for
every turn and encoded once. The tokens' character offsets are sorted, as are the
turns, so two binary searches find the tokens of each assistant text.

Control strings inside a role or text get a backslash between ``<`` and ``|``, one more
than stood there, so they never read as control and come back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL)
CHAT_SCHEMA = "conv_id bigint, formatted string, input_ids array<int>, loss_runs array<struct<first:int,last:int>>"


def escape(text: str) -> str:
    """A text in which no control string can be read."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where each assistant text stands in it."""
    formatted, place, spans = [], 0, []
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == "assistant":
            spans.append((place + len(head), place + len(head) + len(body)))
        formatted += [head, body, END]
        place += len(head) + len(body) + len(END)
    return "".join(formatted), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@lru_cache(maxsize=2)
def chat_tokenizer(path: str) -> Tokenizer:
    """The tokenizer with a token of its own for each control string."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(c, special=True, normalized=False) for c in (START, SEPARATOR, END)])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """``CHAT_SCHEMA``: a row per conversation, its turns in order.

    ``loss_runs`` are the runs of ``input_ids`` (``last`` excluded) that spell assistant
    texts. Null roles and texts are empty; turns that repeat a number stand in the order
    of role and text, null turns first. ``tokenizer`` is a byte-level BPE file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = chat_tokenizer(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 200):
                part, rows = batch.slice(first, 200), []
                for turns in part.column("turns").to_pylist():
                    formatted, spans = render([(t["role"], t["text"]) for t in turns])
                    encoding = library.encode(formatted, add_special_tokens=False)
                    begins = np.array([a for a, _ in encoding.offsets])
                    runs = np.searchsorted(begins, np.array(spans).reshape(-1, 2)).tolist()
                    rows.append((formatted, encoding.ids, [{"first": a, "last": b} for a, b in runs]))
                run = pa.struct([("first", pa.int32()), ("last", pa.int32())])
                kinds = (pa.string(), pa.list_(pa.int32()), pa.list_(run))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *columns], ["conv_id", "formatted", "input_ids", "loss_runs"])

    role, text = (F.coalesce(turns[c], F.lit("")).alias(c) for c in ("role", "text"))
    ordered = F.sort_array(F.collect_list(F.struct(turns["turn"].alias("turn"), role, text))).alias("turns")
    grouped = turns.groupBy(turns["conv_id"].cast("bigint").alias("conv_id")).agg(ordered)
    return grouped.mapInArrow(encode, CHAT_SCHEMA)


def summarize_conversations(spark: SparkSession, folder: str, tokenizer: str) -> DataFrame:
    """Digests of formatted conversations, read back from a Parquet ``folder``.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the text that the masked ids spell.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = chat_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = parse(row["formatted"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                runs = [row["input_ids"][r["first"] : r["last"]] for r in row["loss_runs"]]
                loss = "".join(unescape(library.decode(ids, skip_special_tokens=False)) for ids in runs)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (said, loss)]
                rows.append((row["conv_id"], len(turns), digests[0], len(loss), digests[1], len(row["formatted"])))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return spark.read.schema(CHAT_SCHEMA).parquet(folder).mapInArrow(digest, schema)
