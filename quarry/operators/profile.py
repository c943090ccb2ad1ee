"""Table profiling: schema and fill, numeric summaries and frequent values of text columns.

Each profile is one pass of aggregations over the table: the per-column results
are built as one wide aggregate row and turned into one row per column with
``inline`` of an array of structs, all inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType)

from quarry.functions.ranking import top_per_group

NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)


def inspect_table(df: DataFrame) -> DataFrame:
    """Position, name, type, nullability and non-null count of every column, with the row count."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    items = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                               F.lit(f.dataType.simpleString()).alias("type"), F.lit(f.nullable).alias("nullable"),
                               F.col(f"_c{i}").alias("non_null")) for i, f in enumerate(fields)])
    return agg.select(F.inline(items), F.col("_rows").alias("rows"))


def summarize_numeric(df: DataFrame) -> DataFrame:
    """Count, nulls, mean, sample deviation, quartiles and extremes of every integer or floating column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_mean{i}"), F.stddev_samp(v).alias(f"_sd{i}"),
                 F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}"),
                 F.percentile(v, [0.25, 0.5, 0.75]).alias(f"_q{i}")]
    agg = df.agg(*aggs)
    items = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("count"),
        (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"), F.col(f"_mean{i}").alias("mean"),
        F.col(f"_sd{i}").alias("stddev"), F.col(f"_min{i}").alias("min"), F.col(f"_q{i}")[0].alias("q1"),
        F.col(f"_q{i}")[1].alias("median"), F.col(f"_q{i}")[2].alias("q3"), F.col(f"_max{i}").alias("max"))
        for i, c in enumerate(cols)])
    return agg.select(F.inline(items))


def summarize_categorical(df: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most frequent values of every string column, with per-column counts."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value"))
                                        for c in cols])))
    freq = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))
    per_column = freq.groupBy("column_name").agg(F.sum("count").alias("count_non_null"),
                                                 F.count(F.lit(1)).alias("distinct"))
    rows = df.agg(F.count(F.lit(1)).alias("_rows")).withColumn("_k", F.lit(1))
    ranked = top_per_group(freq, ["column_name"], [F.col("count").desc(), F.col("value").asc()], top, "rank")
    return ranked.join(per_column, "column_name").withColumn("_k", F.lit(1)).join(rows, "_k").select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "count",
        (F.col("count") / F.col("_rows")).alias("share"), F.col("count_non_null").cast("bigint").alias("count_non_null"),
        "distinct", (F.col("_rows") - F.col("count_non_null")).cast("bigint").alias("nulls"))


def explore(df: DataFrame, where: str | None = None, columns: list[str] | None = None,
            distinct_of: str | None = None, date_column: str | None = None) -> dict[str, DataFrame]:
    """Filtered and projected rows, their count, distinct values or value counts of one column, and a date range.

    Each entry is a lazy DataFrame: ``rows``, ``count``, ``values`` (value, count)
    when ``distinct_of`` is given, and ``date_range`` (first, last) when
    ``date_column`` is given.
    """
    rows = df.where(where) if where else df
    if columns:
        rows = rows.select(*columns)
    out = {"rows": rows, "count": rows.agg(F.count(F.lit(1)).alias("rows"))}
    if distinct_of:
        out["values"] = rows.groupBy(distinct_of).agg(F.count(F.lit(1)).alias("count"))
    if date_column:
        out["date_range"] = rows.agg(F.min(date_column).alias("first"), F.max(date_column).alias("last"))
    return out
