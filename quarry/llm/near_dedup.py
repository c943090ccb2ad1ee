"""Near-duplicate groups by b-bit MinHash.

A document is the set of its distinct word shingles.  Each set gets many minima under different
hash functions; bands of minima name the buckets in which similar documents meet, and the low bits
of all minima are packed into a short signature.  Documents with equal sets collapse into one class
first.  Within a bucket every class is compared with one only, the likely origin of the others; pairs
whose signatures agree too little, after correction for chance agreement, are dropped and the rest is
confirmed on the full sets.  Confirmed links give components.  Classes that share a bucket but still
lie in different components are then compared with each other, so no link between groups is lost.
Only those meet that have a rare shingle in common, or enough frequent ones to link without any.

With 32 bands of 5 minima a pair of similarity 0.8 misses every bucket once in 300,000 times.

Defined cases: a null text or one without words has no set, is linked with nothing and stays; a text
with fewer words than a shingle has one shingle; an empty table gives an empty result; rows repeated
under one doc_id get the same component; a null doc_id stands for a group only if all of its are null.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import in_small_batches
from quarry.sources.tables import write_output

BANDS, ROWS = 32, 5
#: Minima in a signature; the first of them also make up the bands.
MINIMA = 320
#: Low bits kept of each minimum; the packed signature holds 32 minima in 64 bits.
LOW_BITS = 2
#: Estimates at a similarity of 0.8 spread by 0.027; one in 50,000 falls this far below it.
MARGIN = 0.11

#: A shingle is rare if no more classes have it.
RARE = 8

_random = np.random.default_rng(20240229)
_SCALE = _random.integers(0, 2**63, MINIMA, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_SHIFT = _random.integers(0, 2**63, MINIMA, dtype=np.uint64)[:, None]
_PLACES = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 256
#: Texts are hashed in parts of about this many bytes, each up to the end of a word.
_PART = re.compile(rb"(?s).{1,262144}[^\x20\x09-\x0D]*")


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and fold)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest part of a text so far needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, length: int) -> None:
        if len(cls.up) < length:
            size = 1 << length.bit_length()
            inverse = pow(_BASE, -1, 2**64)
            cls.up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])
            cls.down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, inverse, np.uint64)])


def _word_hashes(part: bytes) -> np.ndarray:
    data = np.frombuffer(part, np.uint8)
    in_word = np.r_[False, (data != 32) & ((data < 9) | (data > 13)), False]
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    _Powers.reach(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * _Powers.up[:len(data)], dtype=np.uint64)]
    return _mixed((sums[ends] - sums[starts]) * _Powers.down[starts])


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``size`` lower-cased words."""
    parts = [_word_hashes(part[0]) for part in _PART.finditer(text.encode("utf-8", "surrogatepass").lower())]
    words = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    if not len(words):
        return words
    width = min(size, len(words))
    sets = sum(words[i:len(words) - width + 1 + i] * _PLACES[i] for i in range(width))
    return np.unique(_mixed(sets + np.uint64(width)))


def minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of a set under every hash function."""
    lowest = np.full(len(_SCALE), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(values), _BLOCK):
        np.minimum(lowest, (values[i:i + _BLOCK] * _SCALE + _SHIFT).min(axis=1), out=lowest)
    return lowest


def _signature(text: str | None, size: int) -> tuple[int, bytes | None, list[int], list[int]]:
    """Number of shingles, fingerprint of their set, bucket of each band, packed low bits."""
    values = shingles(text or "", size)
    if not len(values):
        return 0, None, [], []
    lowest = minima(values)
    bands = _mixed((lowest[:BANDS * ROWS].reshape(BANDS, ROWS) * _PLACES[:ROWS]).sum(axis=1, dtype=np.uint64)
                   + np.arange(BANDS, dtype=np.uint64))
    low = _mixed(lowest) & np.uint64(2**LOW_BITS - 1)
    packed = (low.reshape(-1, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(LOW_BITS))).sum(axis=1, dtype=np.uint64)
    fingerprint = hashlib.blake2b(values.tobytes(), digest_size=16).digest()
    return len(values), fingerprint, bands.view(np.int64).tolist(), packed.view(np.int64).tolist()


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, node (fingerprint of the set; null without words), bands, bits."""
    def sign(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_signature(text, size) for text in texts], columns=["n_shingles", "node", "bands", "bits"])

    udf = F.pandas_udf(sign, "n_shingles long, node binary, bands array<long>, bits array<long>")
    return in_small_batches(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), udf("text").alias("s")).select(
        "doc_id", "text_hash", "s.*")


def estimated(a: str, b: str) -> Column:
    """Similarity that two packed signatures suggest, corrected for minima that agree by chance."""
    differing = F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, d) -> "
                       f"n + cast(bit_count((d | shiftrightunsigned(d, 1)) & {0x5555555555555555}L) as int))")
    chance = 2.0**-LOW_BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _renamed(*columns: str) -> list[Column]:
    return [F.col(c).alias(f"other_{c}") for c in columns]


def _as_pairs(met: DataFrame) -> DataFrame:
    return met.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()


def _may_link(threshold: float) -> Column:
    """Whether two classes can reach the threshold at all, and their signatures suggest it.

    The intersection is at most the smaller number of shingles that other classes have too.
    """
    most = F.least("common", "other_common")
    possible = 100 * most >= round(100 * threshold) * (F.col("size") + F.col("other_size") - most)
    return possible & (estimated("bits", "other_bits") >= threshold - MARGIN)


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of an undirected graph (a, b).

    Every round links the larger neighbours of a node, then the smaller ones, to the smallest it
    knows, until all nodes of a component point at one.  Each round is written, so a lost executor
    costs no more than the current one.
    """
    spark = edges.sparkSession
    state = None
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = write_output(spark, smaller.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct(),
                             "components", "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                roots.select("node", F.col("node").alias("component")))
        state = now


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    percent = round(100 * threshold)
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")
    )


def _pairs_apart(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different components that may link, of classes that share a bucket.

    Copies of one origin share its shingles, which are frequent, and differ in rare ones.  Pairs
    without a common rare shingle must reach the threshold by frequent ones alone, which few
    classes have enough of.  All others meet at a rare shingle, where at most ``RARE`` classes do;
    as they share many, the first few of each class in a common order are enough to find them.
    """
    spark, percent = members.sparkSession, round(100 * threshold)
    nodes = members.select("node", "bits", "size", "common", "component").distinct()
    listed = sets.select("node", "shingles").join(nodes.select("node"), "node").select(
        "node", F.explode("shingles").alias("shingle"))
    shared = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    split = write_output(spark, listed.join(shared, "shingle").groupBy("node").agg(
        F.count_if(F.col("classes") > RARE).alias("frequent"),
        F.sort_array(F.collect_list(F.when(F.col("classes") <= RARE, F.col("shingle")))).alias("rare")),
        "near-dedup", "rare-shingles")

    def meet(rows: DataFrame, place: str) -> DataFrame:
        others = rows.select(F.col(place).alias("other_place"), *_renamed("node", "bits", "size", "common", "component"))
        return _as_pairs(rows.join(others, (F.col(place) == F.col("other_place"))
                                   & (F.col("component") < F.col("other_component")) & _may_link(threshold)))

    by_frequent = members.drop("common").join(split.select("node", F.col("frequent").alias("common")), "node").where(
        100 * F.col("common") >= percent * F.col("size"))
    needed = F.greatest(F.lit(1), F.ceil(percent * F.col("size") / 100) - F.col("frequent"))
    first = F.greatest(F.lit(0), F.size("rare") - needed + 1).cast("int")
    by_rare = nodes.join(split, "node").withColumn("shingle", F.explode(F.slice("rare", F.lit(1), first)))
    return meet(by_frequent, "bucket").unionAll(meet(by_rare, "shingle")).distinct()


def group_near_copies(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, component_id (smallest doc_id), keeper.

    ``keeper`` marks the document of each component that stays.
    """
    spark = docs.sparkSession
    signed = write_output(spark, signatures(docs, size), "near-dedup", "signatures")
    nulls_last = F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"
    classes = signed.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min(F.struct(*nulls_last, "bands", "bits")).alias("c")).select("node", "c.doc_id", "c.text_hash", "c.bands", "c.bits")
    in_bands = classes.select("node", F.explode("bands").alias("bucket"))
    crowded = in_bands.groupBy("bucket").count().where("count > 1").select("bucket")
    met = write_output(spark, in_bands.join(crowded, "bucket"), "near-dedup", "buckets")

    def shingle_sets(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, size).view(np.int64) for text in texts], dtype=object)

    to_read = classes.select("node", F.col("doc_id").alias("read_id"), "text_hash", "bits").join(
        met.select("node").distinct(), "node")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    sets = write_output(spark, (
        keyed.join(to_read, F.col("doc_id").eqNullSafe(F.col("read_id")) & (F.col("hash") == F.col("text_hash")))
        .dropDuplicates(["node"])
        .select("node", "bits", F.pandas_udf(shingle_sets, "array<long>")("text").alias("shingles"))
    ), "near-dedup", "sets")
    # Shingles that no other class has can't be in any intersection.
    own = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n")).where("n = 1").groupBy("node").count())
    nodes = sets.select("node", "bits", F.size("shingles").alias("size")).join(own, "node", "left").select(
        "node", "bits", "size", (F.col("size") - F.coalesce("count", F.lit(0))).alias("common"))
    met = write_output(spark, met.join(nodes, "node"), "near-dedup", "members")

    # The class with the smallest share of shingles of its own is the likely origin of a bucket's others.
    origin = met.groupBy("bucket").agg(F.max(F.struct(
        F.col("common") / F.col("size"), *_renamed("node", "bits", "size", "common"))).alias("o")).select("bucket", "o.*")
    pairs = met.join(origin, "bucket").where((F.col("node") != F.col("other_node")) & _may_link(threshold))
    links = write_output(spark, _confirmed(_as_pairs(pairs), sets, threshold), "near-dedup", "links")
    groups = components(links)

    # What can't link at all needs no partner; the rest of each bucket that holds several components meets.
    labelled = met.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    labelled = write_output(spark, labelled.where(100 * F.col("common") >= round(100 * threshold) * F.col("size"))
                            .join(apart.select("bucket"), "bucket"), "near-dedup", "apart")
    late_links = write_output(spark, _confirmed(_pairs_apart(labelled, sets, threshold), sets, threshold),
                              "near-dedup", "late-links")
    if not late_links.isEmpty():
        groups = components(links.unionAll(late_links))

    rows = signed.select("doc_id", "text_hash", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = rows.where(F.col("component").isNotNull()).groupBy("component").agg(
        F.min(F.struct(*nulls_last)).alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("smallest").isNull(), F.col("doc_id")).otherwise(F.col("smallest.doc_id")).alias("component_id"),
        (F.col("smallest").isNull() | F.struct(*nulls_last).eqNullSafe(F.col("smallest"))).alias("keeper"))


def drop_near_copies(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents with one left of each group, all columns kept."""
    gone = group_near_copies(docs, size, threshold).where(~F.col("keeper")).select(
        F.xxhash64("doc_id", "text_hash").alias("_gone")).distinct()
    return docs.withColumn("_gone", F.xxhash64("doc_id", F.xxhash64("text"))).join(gone, "_gone", "left_anti").select(
        *docs.columns)
