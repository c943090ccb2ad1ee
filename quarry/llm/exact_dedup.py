"""Exact deduplication over an extendible-hash index kept in shared files.

Texts are equal when they match after every run of ASCII white space is replaced by one space.
Building the index groups rows by hash *and* full text: copies collapse before the shuffle,
texts whose hashes collide are compared byte by byte and chained as separate entries.  The
entries are stored by bucket; a directory maps leading hash bits to buckets and doubles
whenever a bucket would hold too many entries.  Each bucket file covers one range of hashes
and is sorted by hash, so a later batch can be looked up against the buckets it touches.

Defined cases: a null text counts as empty; of equal texts the smallest doc_id stays (a null
doc_id only if all are null); an empty table gives an empty index and result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import write_output

#: Most leading hash bits a directory may use: bounds the counts brought to the driver.
MAX_DEPTH = 20


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def grow_directory(loads: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int, int]]:
    """Split overfull buckets, doubling the directory as needed.

    ``loads`` holds the number of entries per value of the leading ``depth`` hash bits.  Returns
    (bucket, first slot, end slot) in slots of that depth.  A bucket splits in halves until it
    holds at most ``capacity`` entries or covers one slot.
    """
    slots = sorted(loads)
    buckets, open_ranges = [], [(0, 1 << depth, slots)]
    while open_ranges:
        first, end, inside = open_ranges.pop()
        if end - first == 1 or sum(loads[s] for s in inside) <= capacity:
            buckets.append((first, end))
            continue
        middle = (first + end) // 2
        open_ranges.append((first, middle, [s for s in inside if s < middle]))
        open_ranges.append((middle, end, [s for s in inside if s >= middle]))
    return [(i, first, end) for i, (first, end) in enumerate(sorted(buckets))]


def build_index(docs: DataFrame, capacity: int = 200_000) -> DataFrame:
    """Index entries, one per distinct text: hash, digest, keep_id, group_size, chain, bucket.

    ``chain`` is 0 but for texts whose 64-bit hashes collide.
    """
    spark = docs.sparkSession
    text = docs.select("doc_id", normalised().alias("text"))
    entries = write_output(spark, (
        text.groupBy(F.xxhash64("text").alias("hash"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
    ), "exact-dedup", "entries")

    total = entries.count()
    depth = min(MAX_DEPTH, max(1, math.ceil(math.log2(max(total, 1) / capacity + 1)) + 3))
    slot = F.shiftrightunsigned("hash", 64 - depth)
    loads = dict(entries.groupBy(slot.alias("slot")).count().collect())
    directory = grow_directory(loads, depth, capacity)
    slots = spark.createDataFrame(
        [(s, bucket) for bucket, first, end in directory for s in range(first, end)], "slot long, bucket int")
    placed = entries.withColumn("slot", slot).join(F.broadcast(slots), "slot").drop("slot")
    # Colliding texts follow one another in their bucket; rank tells them apart.
    chained = placed.groupBy("bucket", "hash").agg(
        F.array_sort(F.collect_list(F.struct("digest", "keep_id", "group_size"))).alias("chain_entries"))
    return write_output(spark, (
        chained.repartition(len(directory), "bucket").sortWithinPartitions("bucket", "hash")
        .select("bucket", "hash", F.posexplode("chain_entries").alias("chain", "entry"))
        .select("bucket", "hash", "chain", "entry.*")
    ), "exact-dedup", "index", partition_by=["bucket"])


def mark_copies(docs: DataFrame, capacity: int = 200_000) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text)."""
    index = build_index(docs, capacity).select("digest", "keep_id", "group_size")
    rows = docs.select("doc_id", F.sha2(normalised(), 256).alias("digest"))
    return rows.join(index, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, capacity: int = 200_000) -> DataFrame:
    """The documents without exact copies, all columns kept.

    Rows meet the index by digest and doc_id together, so the copies of one text spread over
    all tasks; of rows repeated under one doc_id a single one stays.
    """
    index = build_index(docs, capacity).select(
        F.col("digest").alias("_text_digest"), F.xxhash64("keep_id").alias("_id_hash"))
    keys = ["_text_digest", "_id_hash"]
    return (
        docs.withColumn("_text_digest", F.sha2(normalised(), 256)).withColumn("_id_hash", F.xxhash64("doc_id"))
        .join(index, keys).dropDuplicates(keys).select(*docs.columns)
    )
