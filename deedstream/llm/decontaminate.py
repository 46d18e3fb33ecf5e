"""Benchmark passages in a corpus, also where their numbers and names were changed.

Texts become templates: lower-case words in which numbers, units after numbers, and
names (capitalised words inside a sentence) are typed placeholders. A word that is
capitalised where a sentence begins may be a name or not, so it is tried as both. Hashes
of template windows are joined with those of the benchmark. Where enough of an item's
windows occur in a document, the values behind the placeholders are compared: a question
with new values still puts one value for each old one. Different old values may become
equal. Windows of hardly anything but numbers and names say nothing, since any other run of
them has the same template, so they don't count.

Everything is DataFrame expressions. Word windows are long columns, never texts, and
only the few documents with hits are read a second time for their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstream.llm.storage import materialize

# Units of measure and money that may follow a number.
UNITS = (
    "km|m|cm|mm|mi|miles?|feet|foot|ft|inch(?:es)?|yards?|kg|g|mg|lbs?|pounds?|ounces?|oz|tons?|l|ml|lit(?:er|re)s?|gallons?|"
    "s|sec(?:onds?)?|min(?:utes?)?|h|hours?|days?|weeks?|months?|years?|kmh|mph|dollars?|cents?|euros?|percent"
)
NUMBER, UNIT, NAME, START = "\u0001", "\u0002", "\u0003", "\u0004"
SHORTEST = 5
# Words that a window must hold beside its slots.
LITERALS = 3
# A window hash table of up to so many rows (16 MB) is sent to every executor.
BROADCAST_ROWS = 1_000_000


def template_words(text: Column, names: bool = True) -> Column:
    """The words of a text, in lower case; a slot's word has its type's mark before it.

    ``START`` marks capitalised words that don't follow a word or comma: names or not.
    """
    text = F.coalesce(text, F.lit(""))
    if names:
        text = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{M}\p{N}_])", START)
        text = F.regexp_replace(text, rf"{START}(?<=[\p{{Ll}}\d,;] {START})", NAME)
    text = F.regexp_replace(text, rf"(?<=\d) ?(?=(?:{UNITS})\b)", f" {UNIT}")
    text = F.regexp_replace(text, r"(?<![\p{L}\d])(?=\d)", f" {NUMBER}")
    text = F.regexp_replace(text, r"(?<=\d)[.,:](?=\d)", "_")
    words = F.split(F.lower(text), "[^\\p{L}\\p{M}\\p{N}_\u0001-\u0004]+")
    return F.filter(words, lambda w: w != "")


def _is_slot(word: Column) -> Column:
    return word < START


def _starts_as(words: Column, mark: str) -> Column:
    """The words with another mark, or none, in place of ``START``."""
    return F.transform(words, lambda w: F.when(w.startswith(START), F.concat(F.lit(mark), F.substring(w, 2, 1 << 30))).otherwise(w))


def _windows(words: Column, width: int, names_first: bool = False) -> Column:
    """A hash for every run of ``width`` words, slots by their type alone.

    Words marked with ``START`` count as names or, by default, as they are.
    """

    def kind(word: Column) -> Column:
        first = F.lit(NAME) if names_first else F.substring(word, 2, 1 << 30)
        return F.when(_is_slot(word), F.substring(word, 1, 1)).when(word.startswith(START), first).otherwise(word)

    kinds = F.transform(words, lambda w: F.xxhash64(kind(w)))
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
    # The outer transform, over one array, keeps the hashes from being made for every window.
    return F.transform(F.array(kinds), lambda k: F.transform(starts, lambda i: F.xxhash64(*[k[i + j] for j in range(width)])))[0]


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 8, share: float = 0.5) -> DataFrame:
    """``doc_id, item_id, matched_windows, item_windows, reworded`` for each leaked item.

    An item is found if at least ``share`` of its windows of ``width`` words occur in the
    document and its slots are filled consistently in one place; ``reworded`` tells that
    values were changed there. Windows with fewer than three words beside their slots don't
    count; an item that has no others, such as a list of numbers, is found with its own
    values only. An item of fewer words than ``width`` is one window; one under five words is
    found where it is a whole sentence or line. Null and empty texts match nothing.
    Rows that repeat a document's id count as one document.
    """
    # An item's first word can be a name within a document, as can the first of any sentence,
    # and a copy can be in one case.
    texts = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").alias("item_text")).where("item_text is not null")
    forms = [template_words(F.col("item_text")), template_words(F.concat(F.lit("a "), "item_text")), template_words(F.lower("item_text"), names=False)]
    forms[1] = F.slice(forms[1], 2, 1 << 30)
    forms = [*[_starts_as(words, "") for words in forms], _starts_as(forms[0], NAME)]
    short = _find_short(docs, texts.where(F.size(forms[2]) < SHORTEST))
    items = texts.select("item_id", F.posexplode(F.array(*forms)).alias("form", "item_words")).where(F.size("item_words") >= SHORTEST)
    items = materialize(items, "items")
    widths = [r[0] for r in items.select(F.least(F.size("item_words"), F.lit(width))).distinct().collect()]  # SHORTEST to width

    def windows(rows: DataFrame, words: str, by: list[str], w: int) -> DataFrame:
        return rows.select(*by, F.posexplode(_windows(F.col(words), w)).alias("at", "window"))

    asked = None
    for w in sorted(widths):
        own = items.where(F.least(F.size("item_words"), F.lit(width)) == w)
        own = windows(own, "item_words", ["item_id", "form"], w).withColumn("width", F.lit(w))
        asked = own if asked is None else asked.union(own)
    if asked is None:
        return short
    asked = asked.join(items, ["item_id", "form"])
    literals = F.size(F.filter(F.slice("item_words", F.col("at") + 1, F.col("width")), lambda w: ~_is_slot(w)))
    telling = F.max(literals).over(Window.partitionBy("item_id", "form")) >= LITERALS
    asked = asked.select("item_id", "form", F.col("at").alias("item_at"), "window", "width", telling.alias("telling"), literals.alias("literals"))
    asked = materialize(asked.where(~F.col("telling") | (F.col("literals") >= LITERALS)).drop("literals"), "windows")
    hashes = asked.select("window", "width").distinct()
    hashes = F.broadcast(hashes) if asked.count() <= BROADCAST_ROWS else hashes

    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), template_words(docs["text"]).alias("words"))
    hits = None
    for w in sorted(widths):
        # Windows with the first words of sentences as they are, then with names in their place.
        both = F.concat(*[_windows(F.col("words"), w, names_first) for names_first in (False, True)])
        own = rows.select("doc_id", (F.size("words") - w + 1).alias("n"), F.posexplode(both).alias("at", "window"))
        own = own.withColumn("width", F.lit(w)).join(hashes, ["window", "width"], "left_semi")
        own = own.select("window", "width", "doc_id", (F.col("at") % F.col("n")).alias("at")).distinct()
        hits = own if hits is None else hits.union(own)
    hits = materialize(hits, "hits").join(asked, ["window", "width"])
    hits = hits.select("doc_id", "item_id", "form", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), "width")

    sizes = asked.groupBy("item_id", "form").agg(F.count("*").alias("item_windows"), F.first("telling").alias("telling"))
    found = hits.groupBy("doc_id", "item_id", "form").agg(F.count_distinct("item_at").alias("matched_windows"))
    found = found.join(sizes, ["item_id", "form"]).where(F.col("matched_windows") >= share * F.col("item_windows"))
    places = hits.groupBy("doc_id", "item_id", "form", "shift").agg(F.min("item_at").alias("first"), F.max(F.col("item_at") + F.col("width")).alias("last"))
    places = materialize(places.join(found, ["doc_id", "item_id", "form"]), "places").join(items, ["item_id", "form"])

    # The same stretch of the item and of the document, word by word.
    hit = places.select(F.col("doc_id").alias("hit_id")).distinct()
    again = docs.join(hit, docs["doc_id"].cast("bigint").eqNullSafe(hit["hit_id"]), "left_semi")
    again = again.select(docs["doc_id"].cast("bigint").alias("hit_id"), template_words(docs["text"]).alias("words"))
    pairs = places.join(again, F.col("doc_id").eqNullSafe(F.col("hit_id")))
    length = F.col("last") - F.col("first")
    ours, theirs = F.slice("item_words", F.col("first") + 1, length), F.slice("words", F.col("first") + F.col("shift") + 1, length)
    theirs = F.when(F.col("form") == len(forms) - 1, _starts_as(theirs, NAME)).otherwise(_starts_as(theirs, ""))
    slots = F.filter(F.arrays_zip(ours.alias("ours"), theirs.alias("theirs")), lambda p: _is_slot(p["ours"]) & _is_slot(p["theirs"]))
    pairs = pairs.where(F.col("first") + F.col("shift") + length <= F.size("words")).withColumn("slots", F.array_distinct(slots))
    consistent = pairs.where(F.size(F.array_distinct(F.col("slots")["ours"])) == F.size("slots"))
    reworded = F.exists("slots", lambda p: p["ours"] != p["theirs"])
    consistent = consistent.where(F.col("telling") | ~reworded)
    # The form that matches best tells whether values were changed.
    best = F.min(F.struct((-F.col("matched_windows")).alias("order"), reworded.alias("reworded")))["reworded"]
    found = consistent.groupBy("doc_id", "item_id").agg(
        F.max("matched_windows").alias("matched_windows"), F.max("item_windows").alias("item_windows"), best.alias("reworded")
    )
    return found.union(short)


def _find_short(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items of a few words that are a whole sentence or line of a document, case aside."""
    def plain(text: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))

    items = materialize(items.select("item_id", plain(F.col("item_text")).alias("said"), F.char_length("item_text").alias("size")).where("said != ''"), "short")
    longest = items.agg(F.max("size")).first()[0]
    if longest is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, matched_windows bigint, item_windows bigint, reworded boolean")
    parts = F.filter(F.split(docs["text"], r"(?<=[.!?])\s+|\s*\n\s*"), lambda p: F.char_length(p) <= longest + 2)
    said = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), F.explode(F.array_distinct(F.transform(parts, plain))).alias("said"))
    one = F.lit(1).cast("bigint")
    return said.join(items, "said").select("doc_id", "item_id", one.alias("matched_windows"), one.alias("item_windows"), F.lit(False).alias("reworded")).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 8, share: float = 0.5) -> DataFrame:
    """The documents, all columns kept, in which no benchmark item is found.

    Texts are told apart by a hash, so documents without an id, or with one that others
    have too, are judged by their own text.
    """
    by_text = docs.select(F.xxhash64(docs["text"]).alias("doc_id"), docs["text"])
    found = find_contamination(by_text, benchmark, width, share).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["found_id"], "left_anti")
