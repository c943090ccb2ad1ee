"""Ordering helpers that stay balanced when one group holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import write_output


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys`` group.

    Equivalent to ``row_number() OVER (PARTITION BY keys ORDER BY order)`` when
    ``order`` is a total order, but never sorts a whole group in one task.  Rows are
    range-partitioned on (keys, order), so a hot group spreads over many partitions;
    each partition numbers its rows locally, and a small per-(partition, group) count
    table supplies the offsets.
    """
    # Both uses below read the same written rows: range boundaries are sampled, so partitioning twice
    # could cut the rows at different places.
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    ranged = write_output(spark, (
        df.repartitionByRange(n, *key_cols, *order)
        .sortWithinPartitions(*key_cols, *order)
        .withColumn("_nw_pid", F.spark_partition_id())
        .withColumn("_nw_mid", F.monotonically_increasing_id())
    ), "numbering", "rows")
    counts = ranged.groupBy("_nw_pid", *keys).agg(
        F.min("_nw_mid").alias("_nw_first"), F.count(F.lit(1)).alias("_nw_n")
    )
    before = Window.partitionBy(*keys).orderBy("_nw_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_nw_before", F.coalesce(F.sum("_nw_n").over(before), F.lit(0)))
    r = ranged.alias("_nw_r")
    o = offsets.select(
        F.col("_nw_pid").alias("_nw_opid"), *[F.col(k).alias(f"_nw_k{i}") for i, k in enumerate(keys)],
        "_nw_first", "_nw_before",
    )
    cond = [F.col("_nw_pid") == F.col("_nw_opid")] + [
        F.col(k).eqNullSafe(F.col(f"_nw_k{i}")) for i, k in enumerate(keys)
    ]
    joined = r.join(o, on=cond, how="inner")
    return joined.select(
        *[F.col(f"_nw_r.`{c}`") for c in df.columns],
        (F.col("_nw_before") + F.col("_nw_mid") - F.col("_nw_first") + 1).alias(name),
    )


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str) -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle, so each
    task forwards at most ``k`` rows per group even for a hot group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def quantiles_within(df: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated between neighbours; groups without a value have no row.

    Values are range-partitioned and numbered, and the few at the places asked for are picked, so no task
    holds all values of a group.
    """
    present = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_qw_value"))
    placed = number_within(present, keys, [F.col("_qw_value")], "_qw_place")
    sizes = placed.groupBy(*[F.col(k).alias(f"_qw_k{i}") for i, k in enumerate(keys)]).agg(F.max("_qw_place").alias("_qw_size"))
    same = [F.col(k).eqNullSafe(F.col(f"_qw_k{i}")) for i, k in enumerate(keys)]
    joined = placed.join(sizes, reduce(Column.__and__, same, F.lit(True)))
    found = []
    for fraction, name in zip(fractions, names, strict=True):
        at = fraction * (F.col("_qw_size") - 1) + 1
        weight = F.greatest(F.lit(0.0), 1 - F.abs(F.col("_qw_place") - at))
        found.append(F.sum(F.when(weight > 0, weight * F.col("_qw_value"))).alias(name))
    return joined.groupBy(*keys).agg(*found)
