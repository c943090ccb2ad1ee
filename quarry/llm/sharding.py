"""Near-equal shards of a corpus that never separate equal texts.

Documents are ordered by a hash of their text and cut into contiguous runs.  The smallest
capacity that still fits the requested number of shards is found by binary search over the
sizes of ordered blocks, each check filling shards greedily; the cuts are then placed there.
A block is one value of the hash's leading bits, so equal texts always share a block and the
sizes brought to the driver number at most ``2 ** block_bits``, whatever the corpus size.

Defined cases: a null text weighs one byte and counts as an empty text; an empty table gives an
empty result; repeated rows are numbered separately; with fewer blocks than shards some shards
stay empty; one text that outweighs a shard fills a shard of its own.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import write_output


def _shards_needed(prefix: list[int], start: int, capacity: int, most: int) -> int:
    """Shards a greedy filling needs for the blocks from ``start`` on; ``most + 1`` if more than ``most``."""
    used = 0
    while start < len(prefix) - 1 and used <= most:
        start = bisect_right(prefix, prefix[start] + capacity) - 1
        used += 1
    return used


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Start positions of shards 1, 2, ... over ordered ``sizes`` with the smallest possible largest shard.

    Within that capacity every cut lies as close as it can to an even share of what is left,
    so the last shards don't end up short.
    """
    prefix = [0, *accumulate(sizes)]
    total = prefix[-1]
    low, high = max([-(-total // shards), *sizes]), max(total, 1)
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(prefix, 0, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        furthest = bisect_right(prefix, prefix[start] + high) - 1
        even = prefix[start] + (total - prefix[start]) / (left + 1)
        after = min(bisect_right(prefix, even), furthest)
        near = min((max(after - 1, start), after), key=lambda i: abs(prefix[i] - even))
        start = near if _shards_needed(prefix, near, high, left) <= left else furthest
        cuts.append(start)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 16, block_bits: int = 16, lanes: int = 1024) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes plus one), text_crc32, shard and slot.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Rows are numbered within
    ``lanes`` hash lanes per shard and shifted by the lanes before, so neither a shard nor a
    text that a large part of the corpus repeats is ever sorted in one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.xxhash64(text)
    sized = write_output(docs.sparkSession, docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(digest, 64 - block_bits).cast("int").alias("block"),
        F.pmod(F.xxhash64("doc_id", digest), F.lit(lanes)).cast("int").alias("lane"),
    ), "shards", "sized")

    blocks = sorted(sized.groupBy("block").agg(F.sum("size")).collect())
    cuts = minimax_cuts([size for _, size in blocks], shards)
    shard = F.lit(0)
    for cut in cuts:
        if cut < len(blocks):
            shard = shard + (F.col("block") >= blocks[cut][0]).cast("int")
    placed = sized.withColumn("shard", shard)

    lane_rows = placed.groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = lane_rows.select("shard", "lane", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("lane_start"))
    in_lane = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32"))
    return (
        placed.withColumn("in_lane", in_lane)
        # At most shards * lanes rows.
        .join(F.broadcast(starts), ["shard", "lane"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("lane_start") + F.col("in_lane") - 1).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write the documents as one folder per shard (``shard=0`` ...), equal texts together.

    Rows find their shard by document and text, so a doc_id that names two texts is safe.
    """
    places = assign_shards(docs, shards).select(
        F.col("doc_id").alias("_place_id"), F.col("text_crc32").alias("_place_crc"), "shard").distinct()
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    (docs.join(places, F.col("doc_id").eqNullSafe(F.col("_place_id")) & (crc == F.col("_place_crc")))
     .drop("_place_id", "_place_crc").write.partitionBy("shard").parquet(path))
