"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedstream.llm.decontaminate import find_contamination
from deedstream.llm.embedding_dedup import link_embeddings
from deedstream.llm.encoding import tokenizer_file
from deedstream.llm.filter_audit import audit_orders, count_failures
from deedstream.llm.line_dedup import dedup_lines
from deedstream.llm.main_text import extract_main_text
from deedstream.llm.near_dedup import link_near_duplicates
from deedstream.llm.packing import pack_documents
from deedstream.llm.prefix_trie import prefix_trie
from deedstream.llm.quality import classify_quality
from deedstream.llm.token_counts import count_tokens
from deedstream.llm.token_store import summarize_token_store, write_token_store
from deedstream.llm.toxicity import classify_toxicity
from deedstream.session import new_folder
from deedstream.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 1024."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without repeated lines."""
    return dedup_lines(read_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return classify_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids, and check the files by reading them back."""
    store = new_folder(spark, "tokens")
    write_token_store(read_table(spark, folder, "documents"), store, tokenizer_file("word_bpe_49k.json"))
    return summarize_token_store(spark, store)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, how much of it fits 1024 tokens, and the
    token counts at all its prefixes."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return link_near_duplicates(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings and the one of each that stays."""
    return link_embeddings(read_table(spark, folder, "embeddings"))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct start of the conversations, with what sharing it saves."""
    return prefix_trie(read_table(spark, folder, "conversations"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes, step by step, in every order of the five."""
    return audit_orders(count_failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))
