"""Phrases whose words belong together, mined shard by shard and then counted in the whole corpus.

A phrase with enough occurrences in a language has its share of them in at least one shard.  So every
shard is mined for phrases that reach the support lowered in proportion to its words.  What is found in
no shard is dropped; of all others the counts in all shards are added up.  A phrase can't be more
frequent than its parts, so longer phrases are looked for only where all their shorter ones are left.

Phrases are counted by hashes of 64 bits.  Only those that reach the support get their words back, each
from the texts of the one shard where it is rarest, so the rows with words grow with the number of such
phrases and not also with the number of tasks that meet them.

A shard is a fixed part of the documents, spread over many tasks.  Between passes only bitmaps of at
most ``FILTER_BITS`` travel to the tasks; if one gets full, more phrases are counted, but none is lost.

Defined cases: a null text has no words; a null language is ``und``; repeated rows count each time; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.joins import small_side
from quarry.functions.ranking import top_per_group
from quarry.llm.batches import in_small_batches
from quarry.sources.tables import write_output

#: Parts of the corpus that are mined on their own.
SHARDS = 8
#: Largest size of the bitmap of phrases that are left (16 MB).
FILTER_BITS = 2**27
#: Phrases that end at these characters or at a line's end aren't continued.
BREAKS = b".,;:!?\n\x0b\x0c\r"

_GAP = b"\xff"  # occurs in no UTF-8 text
_TO_GAPS = bytes.maketrans(BREAKS, _GAP * len(BREAKS))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Hashes in one row on their way to Spark, those that a task holds to count them together (32 MB), and phrases it holds.
_CHUNK, _HELD, _NAMED = 100_000, 4_000_000, 400_000


def _words(texts: pd.Series) -> tuple[list[bytes], np.ndarray]:
    """Lower-cased words of all texts in a row, with a gap wherever phrases end, and their hashes."""
    joined = _GAP.join(text.encode("utf-8", "surrogatepass") for text in texts).lower().translate(_TO_GAPS)
    words = joined.replace(_GAP, b" " + _GAP + b" ").split()
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bitmap has the last bits of each key."""
    at = keys & np.uint64(64 * len(bits) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _phrases(codes: np.ndarray, longest: int, filters: Sequence[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length the places where a phrase starts whose parts all pass their filters, and its hash there."""
    keys, possible = codes, codes != np.uint64(xxhash.xxh3_64_intdigest(_GAP))
    for length in range(1, longest + 1):
        if length > 1:
            keys = keys[:-1] * _FACTOR + codes[length - 1:]
            possible = possible[:-1] & possible[1:]
        places = np.flatnonzero(possible)
        if length <= len(filters):
            places = places[_holds(filters[length - 1], keys[places])]
            possible = np.zeros(len(keys), bool)
            possible[places] = True
        yield length, places, keys[places]


def _packed_counts(held: dict[tuple[str, int, int], list[np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Counts of the held hashes, many to a row; nothing is held afterwards."""
    while held:
        (lang, shard, length), found = held.popitem()
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        for i in range(0, len(keys), _CHUNK):
            yield pd.DataFrame({"lang": [lang], "shard": [shard], "length": [length],
                                "keys": [keys[i:i + _CHUNK]], "counts": [counts[i:i + _CHUNK]]})


def _count_in_shards(texts: DataFrame, lengths: range, filters: Sequence[np.ndarray]) -> DataFrame:
    """Occurrences of every phrase of the given lengths: lang, shard, length, key (its hash) and n."""
    known = texts.sparkSession.sparkContext.broadcast(list(filters))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = defaultdict(list), 0
        for frame in frames:
            for (lang, shard), part in frame.groupby(["lang", "shard"]):
                _, codes = _words(part["text"])
                for length, _, found in _phrases(codes, lengths[-1], known.value):
                    if length in lengths:
                        held[lang, shard, length].append(found.view(np.int64))
                        size += len(found)
            if size > _HELD:
                yield from _packed_counts(held)
                size = 0
        yield from _packed_counts(held)

    packed = texts.mapInPandas(count, "lang string, shard int, length int, keys array<long>, counts array<long>")
    counts = packed.select("lang", "shard", "length", F.explode(F.arrays_zip("keys", "counts")).alias("p")).select(
        "lang", "shard", "length", F.col("p.keys").alias("key"), F.col("p.counts").alias("n"))
    # All shards of a phrase meet in one place, so that adding them up needs no second shuffle.
    return counts.repartition("lang", "length", "key").groupBy("lang", "shard", "length", "key").agg(F.sum("n").alias("n"))


def _frequent(local: DataFrame, shares: DataFrame, support: int) -> DataFrame:
    """lang, length, key and n of the phrases that are locally frequent somewhere and reach the support, and the
    shard where each is rarest."""
    return local.join(small_side(shares), ["lang", "shard"]).groupBy("lang", "length", "key").agg(
        F.sum("n").alias("n"), F.max(F.col("n") >= F.col("local_support")).alias("mined"), F.min_by("shard", "n").alias("shard")
    ).where(F.col("mined") & (F.col("n") >= support)).drop("mined")


def _bitmap(keys: DataFrame) -> np.ndarray:
    """The last bits of all keys as a bitmap of 64-bit words; at least 16 bits for each key, up to the limit."""
    size = min(FILTER_BITS, max(64, 1 << (16 * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(size - 1))
    rows = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")).toPandas()
    bitmap = np.zeros(size // 64, np.uint64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _name(texts: DataFrame, longest: int, filters: Sequence[np.ndarray], origins: Sequence[np.ndarray]) -> DataFrame:
    """lang, length, key and phrase of all phrases that pass the filters, from the shards that ``origins`` has for them.

    A phrase has a row for each task that meets it in its shard.  Some phrases that aren't frequent are named too.
    """
    known = texts.sparkSession.sparkContext.broadcast((list(filters), list(origins)))

    def name(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, named_here = known.value
        names: dict[tuple[str, int, int], str] = {}
        for frame in frames:
            for (lang, shard), part in frame.groupby(["lang", "shard"]):
                words, codes = _words(part["text"])
                for length, places, found in _phrases(codes, longest, left):
                    here = _holds(named_here[length - 1], found ^ np.uint64(shard))
                    keys, first = np.unique(found[here].view(np.int64), return_index=True)
                    for key, start in zip(keys.tolist(), places[here][first].tolist(), strict=True):
                        if (lang, length, key) not in names:
                            names[lang, length, key] = b" ".join(words[start:start + length]).decode("utf-8", "surrogatepass")
            if len(names) > _NAMED:
                yield _named(names)
                names = {}
        if names:
            yield _named(names)

    return texts.mapInPandas(name, "lang string, length int, key long, phrase string")


def _named(names: dict[tuple[str, int, int], str]) -> pd.DataFrame:
    langs, lengths, keys = zip(*names, strict=True)
    return pd.DataFrame({"lang": langs, "length": lengths, "key": keys, "phrase": list(names.values())})


def count_phrases(docs: DataFrame, support: int = 30, longest: int = 4, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``support`` occurrences in their language, and the
    number of words of each language."""
    spark = docs.sparkSession
    texts = in_small_batches(docs).where(F.col("text").isNotNull()).select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"))
    words = write_output(spark, _count_in_shards(texts, range(1, 2), []), "collocations", "words")
    sizes = words.groupBy("lang", "shard").agg(F.sum("n").alias("words"))
    totals = write_output(spark, sizes.groupBy("lang").agg(F.sum("words").alias("total")), "collocations", "totals")
    lowered = sizes.join(totals, "lang").withColumn("local_support", F.expr(f"({support} * words + total - 1) div total"))
    shares = write_output(spark, lowered.drop("words", "total"), "collocations", "shares")

    frequent, filters, origins = [], [], []
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if len(lengths):
            local = _count_in_shards(texts, lengths, filters) if filters else words
            frequent.append(write_output(spark, _frequent(local, shares, support), "collocations", "frequent"))
            found = [frequent[-1].where(F.col("length") == length) for length in lengths]
            filters += [_bitmap(keys) for keys in found]
            origins += [_bitmap(keys.select(F.col("key").bitwiseXOR(F.col("shard")).alias("key"))) for keys in found]
    counted = reduce(DataFrame.unionByName, frequent).drop("shard")
    named = _name(texts, longest, filters, origins).join(counted, ["lang", "length", "key"])
    return write_output(spark, named.distinct().select("lang", "phrase", "length", "n"), "collocations", "phrases"), totals


def collocations(docs: DataFrame, top: int = 2000, support: int = 30, longest: int = 4, covered: float = 0.8) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a``, ``l`` and ``r`` count the phrase and its two parts at the cut where these tell least about each
    other; the score is 1,000,000 times the Dice coefficient there.  ``n`` counts the language's words.
    Phrases that mostly occur inside one longer phrase (at least the share ``covered``) are left out.
    """
    counts, totals = count_phrases(docs, support, longest)
    phrases = counts.where("length > 1").withColumn("words", F.split("phrase", " "))
    inside = phrases.where("length > 2").select("lang", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, length - 1), k -> transform(sequence(1, length - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = phrases.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < round(100 * covered) * F.col("n")))
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, length - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("left_part"),
        F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("right_part"))
    left = counts.select("lang", F.col("phrase").alias("left_part"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right_part"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "left_part"]).join(right, ["lang", "right_part"]).withColumn(
        "score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")).select(
        "lang", "phrase", "a", "at.score", "at.l", "at.r")
    ranked = top_per_group(weakest, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
