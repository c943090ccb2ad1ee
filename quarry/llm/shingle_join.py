"""Documents linked by the Jaccard similarity of their word shingles, by a blocked sparse matrix product.

Documents are the rows of a matrix and shingles its columns; the product with its transpose counts how
many shingles two documents share.  The similarity asked for bounds how many shingles of a row its
partner may lack, so most of the product is never formed:

* Rows with equal sets are one row.
* The first block of columns (a fixed range of shingle hashes) counts for each row the shingles that no
  other row has.  A row with too many of them has no partner.  Only the others' whole rows are read,
  and the same bound is applied to all their columns.
* Every row is first multiplied with the row that leads most of its columns, the one with the fewest
  shingles of its own: in a group of copies that is the origin, which most of them are linked to.
* The remaining links join different components.  Their rows are multiplied over their rarest columns,
  where partners must meet; a pair goes on to the count over all columns only if what it shares there
  and what is left of both rows can still reach the similarity.

So members of one group of copies are not compared with each other, and no link between groups is lost.

Defined cases: a null text or one without words has no set and is linked with nothing; a text with fewer
words than a shingle has one shingle; repeated rows get the same component; an empty table gives an
empty result; a null doc_id is the component of documents only if none of theirs has an id.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.joins import small_side
from quarry.functions.ranking import top_per_group
from quarry.llm.batches import in_small_batches
from quarry.llm.near_dedup import components
from quarry.sources.tables import write_output

#: Share of all columns in the first block.
FIRST_BLOCK = 0.375

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Long texts are read in parts of about this many bytes, each up to the next white space.
_PART = re.compile(rb"(?s).{1,4000000}[^\x20\x09-\x0D]*")


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``size`` words, letters A-Z in lower case."""
    parts = [part.split() for part in _PART.findall((text or "").encode("utf-8", "surrogatepass").lower())]
    words = np.concatenate([np.fromiter(map(xxhash.xxh3_64_intdigest, part), np.uint64, len(part)) for part in parts]
                           or [np.empty(0, np.uint64)])
    width = min(size, len(words))
    if not width:
        return words
    hashes = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        hashes = hashes * _FACTOR + words[i:len(words) - width + 1 + i]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _FACTOR
    return np.unique(hashes ^ (hashes >> np.uint64(29)))


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, node (digest of the set), key (its first half) and the first block's shingles."""
    bound = np.uint64(int(FIRST_BLOCK * 2**64))

    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, size)
            node = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
            rows.append((len(found), node, int.from_bytes(node[:8], "big", signed=True) if node else None,
                         found[:np.searchsorted(found, bound)].view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "node", "key", "first"]).astype({"key": "Int64"})

    udf = F.pandas_udf(describe, "n_shingles long, node binary, key long, first array<long>")
    return in_small_batches(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), udf("text").alias("d")).select(
        "doc_id", "text_hash", "d.*")


def _whole_rows(docs: DataFrame, described: DataFrame, size: int, percent: int) -> DataFrame:
    """row, node, size and shingles of the distinct sets that may have a partner, by the first block of columns."""
    own = described.where("node is not null").select("key", F.explode("first").alias("shingle")).groupBy("shingle").agg(
        F.min("key").alias("key"), F.max("key").alias("last")).where("key = last").groupBy("key").agg(
        F.count(F.lit(1)).alias("own"))
    sets = described.where("node is not null").groupBy("node", "key", "n_shingles").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("read"))
    left = write_output(docs.sparkSession, sets.join(own, "key", "left").where(_possible(F.coalesce("own", F.lit(0)), F.col("n_shingles"), percent))
                        .select("node", F.col("read.doc_id").alias("read_id"), F.col("read.text_hash").alias("read_hash")),
                        "shingle-join", "rows-left")

    def whole(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, size).view(np.int64) for text in texts], dtype=object)

    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(
        small_side(left), F.col("doc_id").eqNullSafe(F.col("read_id")) & (F.col("text_hash") == F.col("read_hash")))
    return found.dropDuplicates(["node"]).select(
        F.monotonically_increasing_id().alias("row"), "node", F.pandas_udf(whole, "array<long>")("text").alias("shingles"),
    ).withColumn("size", F.size("shingles"))


def _possible(own: Column, size: Column, percent: int) -> Column:
    """Whether a row with so many shingles of its own can have a partner."""
    return 100 * own <= (100 - percent) * size


def _reaches(shared: Column, size: Column, other: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size + other - shared)


def _other(*columns: str) -> list[Column]:
    return [F.col(c).alias(f"other_{c}") for c in columns]


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of rows that reach the similarity over all columns."""
    left = rows.select(F.col("row").alias("a"), F.col("shingles").alias("a_set"))
    right = rows.select(F.col("row").alias("b"), F.col("shingles").alias("b_set"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").where(_reaches(
        F.size(F.array_intersect("a_set", "b_set")), F.size("a_set"), F.size("b_set"), percent)).select("a", "b")


def _matrix(rows: DataFrame, percent: int) -> DataFrame:
    """The entries that can count: shingle, holders (rows that have it), row, size and own."""
    entries = rows.select("row", F.explode("shingles").alias("shingle"))
    columns = write_output(rows.sparkSession, entries.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("holders"), F.min("row").alias("only")), "shingle-join", "columns")
    own = columns.where("holders = 1").groupBy(F.col("only").alias("row")).agg(F.count(F.lit(1)).alias("own"))
    left = rows.select("row", "size").join(own, "row", "left").withColumn("own", F.coalesce("own", F.lit(0))).where(
        _possible(F.col("own"), F.col("size"), percent))
    return entries.join(small_side(left), "row").join(columns.where("holders > 1").drop("only"), "shingle")


def _pairs_with_leaders(matrix: DataFrame) -> DataFrame:
    """Each row (a) with the row (b) that leads most of its columns."""
    leaders = matrix.groupBy("shingle").agg(F.min(F.struct(F.col("own") / F.col("size"), "row")).alias("leader")).select(
        "shingle", F.col("leader.row").alias("b"))
    shared = matrix.select("shingle", F.col("row").alias("a")).join(leaders, "shingle").where("a != b").groupBy("a", "b").count()
    return shared.groupBy("a").agg(F.max(F.struct("count", "b")).alias("most")).select("a", "most.b")


def _pairs_apart(matrix: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of rows in different components that may still reach the similarity."""
    # Two partners have one of these shingles in common, as neither may lack more of the other's.
    needed = F.expr(f"size - ({percent} * size + 99) div 100 + 1 - own")
    rarest = top_per_group(matrix, ["row"], [F.asc("holders"), F.asc("shingle")], 2**31 - 1, "place").where(F.col("place") <= needed)
    rows = rarest.groupBy("row", "size", "own").agg(F.expr(
        "transform(array_sort(collect_list(struct(place, shingle))), s -> s.shingle)").alias("rarest"))
    rows = write_output(matrix.sparkSession, rows.join(small_side(groups.withColumnRenamed("node", "row")), "row", "left").select(
        "row", "size", F.coalesce("component", "row").alias("component"), (F.col("size") - F.col("own")).alias("most"), "rarest"),
        "shingle-join", "rarest")
    # At the first shingle that two partners share, ``rest`` of each row is left, and they can share no more than that.
    placed = rows.select("row", "size", "component", "most", F.posexplode("rarest").alias("before", "shingle")).select(
        "row", "size", "component", "shingle", (F.col("most") - F.col("before")).alias("rest"))

    # Members of one component never meet: pairs of components do first, the smaller one's rows come to the other's.
    members = placed.groupBy("shingle", "component").agg(
        F.count(F.lit(1)).alias("members"), F.min("size").alias("least"), F.max("rest").alias("rest"))
    apart = members.join(members.select("shingle", *_other("component", "members", "least", "rest")), "shingle").where(
        (F.struct("members", "component") < F.struct("other_members", "other_component"))
        & _reaches(F.least("rest", "other_rest"), F.col("least"), F.col("other_least"), percent)
    ).select("shingle", "component", "other_component")
    met = placed.join(apart, ["shingle", "component"]).join(
        placed.select("shingle", *_other("row", "size", "component", "rest")), ["shingle", "other_component"]).where(
        _reaches(F.least("rest", "other_rest"), F.col("size"), F.col("other_size"), percent)).select("row", "other_row").distinct()

    # After the last shingle that both lists share, no more than what is left of either row can be common.
    both = met.join(rows, "row").join(rows.select(*_other("row", "size", "most", "rarest")), "other_row")
    common = F.array_intersect("rarest", "other_rarest")
    left = [most - F.array_position(listed, F.element_at(common, -1))
            for listed, most in ((F.col("rarest"), F.col("most")), (F.col("other_rarest"), F.col("other_most")))]
    return both.where(_reaches(F.size(common) + F.least(*left), F.col("size"), F.col("other_size"), percent)).select(
        F.col("row").alias("a"), F.col("other_row").alias("b"))


def link_documents(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id (the smallest doc_id that links lead to)."""
    spark, percent = docs.sparkSession, round(100 * threshold)
    described = write_output(spark, _describe(docs, size), "shingle-join", "described")
    rows = write_output(spark, _whole_rows(docs, described, size, percent), "shingle-join", "rows")
    matrix = write_output(spark, _matrix(rows, percent), "shingle-join", "matrix")
    links = write_output(spark, _linked(_pairs_with_leaders(matrix), rows, percent), "shingle-join", "links")
    groups = components(links)
    late = write_output(spark, _linked(_pairs_apart(matrix, groups, percent), rows, percent), "shingle-join", "late-links")
    if not late.isEmpty():
        groups = components(links.unionAll(late))

    smallest = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("smallest"))
    linked = groups.join(rows.select(F.col("row").alias("node"), F.col("node").alias("digest")), "node").select(
        F.col("digest").alias("node"), "component")
    of_component = linked.join(smallest, "node").groupBy("component").agg(F.min("smallest").alias("component_id"))
    places = smallest.join(small_side(linked.join(of_component, "component").drop("component")), "node", "left").select(
        "node", F.coalesce("component_id", "smallest").alias("component_id"))
    return described.select("doc_id", "n_shingles", "node").join(places, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
