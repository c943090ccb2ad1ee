"""Removal of benchmark passages from training text.

Words are runs of lower-cased letters, digits and non-ASCII characters.  A benchmark item gives
its windows of ten consecutive words; an item of fewer words is one window.  The windows form a
hash table that is broadcast after a check of its size (a larger one is joined by shuffle), every
window of every document is looked up in it by hash, and hits are verified word by word.

Defined cases: a null or wordless text has no words and no hits; wordless or null items match
nothing; repeated rows each get their result; an empty benchmark contaminates nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window.
WINDOW = 10
#: Largest number of distinct benchmark windows that is broadcast (about 200 bytes each).
BROADCAST_WINDOWS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str = "text") -> Column:
    """Array of words; empty for null."""
    separators = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(lowered, separators), lambda w: w != "")


def _windows(length: int) -> Column:
    """Start, length and hash of every window of ``length`` words in column ``words``."""
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return F.when(F.size("words") >= length, F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.lit(length).alias("length"),
        F.xxhash64(F.slice("words", i, length)).alias("hash")))).otherwise(F.array())


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: hash, window (its words) and the items that hold it."""
    items = benchmark.select("item_id", words().alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    return (
        items.select("item_id", "words", length.alias("length"), starts.alias("start"))
        .groupBy(F.expr("slice(words, start, length)").alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
        .select(F.xxhash64("window").alias("hash"), "window", "items")
    )


def _found_by_broadcast(listed: DataFrame, table: DataFrame, windows: Column) -> DataFrame:
    """A row for each document (start 0, size) and each of its windows that the table holds (start, length, items)."""
    return (
        listed.select("doc_id", "text_hash", "words", windows.alias("windows"))
        # The outer form, though no array is empty: for the plain one Spark adds a filter on the array's size,
        # moves it below and so splits the text again for every window.
        .select("doc_id", "text_hash", "words", F.explode_outer("windows").alias("at"))
        .select("doc_id", "text_hash", "words", "at.*")
        .join(F.broadcast(table), "hash", "left")
        .where((F.col("start") == 0) | (F.expr("slice(words, start, length)") == F.col("window")))
        .select("doc_id", "text_hash", "start", "length", "items",
                F.when(F.col("start") == 0, F.size("words")).alias("size"))
    )


def _found_by_shuffle(listed: DataFrame, table: DataFrame, windows: Column) -> DataFrame:
    """The same for a table too large to broadcast: each window travels with its own words only."""
    at = listed.select("doc_id", "text_hash", "words", windows.alias("windows")).select(
        "doc_id", "text_hash", "words", F.explode_outer("windows").alias("at")).select(
        "doc_id", "text_hash", "at.*", F.expr("slice(words, at.start, at.length)").alias("own"))
    hits = at.where("start > 0").join(table, "hash").where("own = window").select(
        "doc_id", "text_hash", "start", "length", "items", F.lit(None).cast("int").alias("size"))
    return hits.unionByName(listed.select(
        "doc_id", "text_hash", F.lit(0).alias("start"), F.lit(0).alias("length"),
        F.lit(None).cast(table.schema["items"].dataType).alias("items"), F.size("words").alias("size")))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, spans of hit words, the items found, and the text's hash.

    ``hits`` holds (start, length) in words, counted from 1.
    """
    table = benchmark_windows(benchmark, window).cache()
    lengths = [r[0] for r in table.select(F.size("window").alias("length")).distinct().collect()]  # at most ``window``
    listed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words().alias("words"))
    find = _found_by_broadcast if table.count() <= BROADCAST_WINDOWS else _found_by_shuffle
    # A first element without a hash stands for the document itself, so one pass keeps documents without hits.
    itself = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit(None).cast("long").alias("hash")))
    found = find(listed, table, F.concat(itself, *[_windows(n) for n in lengths]))
    return (
        found.groupBy("doc_id", "text_hash").agg(
            F.max("size").cast("long").alias("n_words"), F.count("size").alias("copies"),
            F.collect_set(F.when(F.col("start") > 0, F.struct("start", "length"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        # Rows repeated with the same doc_id and text were counted once; give each its result.
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy", "copies")
    )


def report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    hit_words = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return find_passages(docs, benchmark, window).select(
        "doc_id", "n_words", F.size(F.array_distinct(hit_words)).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def remove_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, all columns kept."""
    found = find_passages(docs, benchmark, window).where(F.size("hits") > 0).select(
        F.xxhash64("doc_id", "text_hash").alias("_found_key")).distinct()
    key = F.xxhash64("doc_id", F.xxhash64("text"))
    return docs.withColumn("_found_key", key).join(found, "_found_key", "left_anti").select(*docs.columns)


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents; the words of benchmark windows are cut from those that hold any.

    The text of a document with hits is rebuilt from what lies between its removed words; the
    others stay as they are.
    """
    found = find_passages(docs, benchmark, window).where(F.size("hits") > 0).select(
        F.xxhash64("doc_id", "text_hash").alias("_found_key"),
        F.array_distinct(F.flatten(F.transform(
            "hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))).alias("_cut")).distinct()
    # Each piece is one word with the separators after it; the first may be separators only.
    pieces = F.regexp_extract_all("text", F.lit(
        r"(^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*)"))
    lead = F.when(F.col("text").rlike(r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), 0).otherwise(1)
    kept = F.expr("filter(_pieces, (p, i) -> not array_contains(_cut, i + _lead))")
    return (
        docs.withColumn("_found_key", F.xxhash64("doc_id", F.xxhash64("text"))).join(found, "_found_key", "left")
        .withColumn("_pieces", F.when(F.col("_cut").isNotNull(), pieces)).withColumn("_lead", lead)
        .withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "")))
        .select(*docs.columns)
    )
