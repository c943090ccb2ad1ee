"""Model price lookup and token cost expressions.

A price row is *usable* when its input or output price per million is positive.
It answers to its ``model`` and ``provider_model_id`` names and to the lower-case
form of each.  Looking up a name tries the name as written, then its lower case;
when several usable rows answer at one step the cheapest (input, then output
price) wins.  Currencies are not converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.joins import small_side

PRICE_FIELDS = ("input_price", "output_price", "hit_price")


def usable_prices(prices: DataFrame) -> DataFrame:
    return prices.where(
        (F.coalesce(F.col("input_per_million"), F.lit(0.0)) > 0)
        | (F.coalesce(F.col("output_per_million"), F.lit(0.0)) > 0)
    )


def price_lookup(prices: DataFrame) -> DataFrame:
    """One row per name a usable price row answers to: (price_name, price struct)."""
    rows = usable_prices(prices).select(
        F.array_distinct(
            F.filter(
                F.array(
                    F.col("model"),
                    F.col("provider_model_id"),
                    F.lower(F.col("model")),
                    F.lower(F.col("provider_model_id")),
                ),
                lambda n: n.isNotNull(),
            )
        ).alias("names"),
        F.struct(
            F.coalesce(F.col("input_per_million"), F.lit(0.0)).alias("input_price"),
            F.coalesce(F.col("output_per_million"), F.lit(0.0)).alias("output_price"),
            # The cache-hit price defaults to the input price.
            F.coalesce(F.col("input_cache_hit_per_million"), F.col("input_per_million"), F.lit(0.0)).alias("hit_price"),
        ).alias("price"),
    )
    named = rows.select(F.explode("names").alias("price_name"), "price")
    # min over the struct orders by input price, then output price, then hit price.
    return named.groupBy("price_name").agg(F.min("price").alias("price"))


def checked_lookup(prices: DataFrame) -> DataFrame:
    """The price lookup, marked for broadcast once its row count is proven small."""
    return small_side(price_lookup(prices))


def attach_price(df: DataFrame, name_col: str, lookup: DataFrame, out: str) -> DataFrame:
    """Add struct column ``out`` with the price for ``name_col`` (exact, then lower case).

    ``lookup`` comes from :func:`checked_lookup`, so the size check runs once per job.
    """
    small = lookup
    exact = small.select(F.col("price_name").alias("_pe_name"), F.col("price").alias("_pe"))
    lower = small.select(F.col("price_name").alias("_pl_name"), F.col("price").alias("_pl"))
    return (
        df.join(exact, F.col(name_col) == F.col("_pe_name"), "left")
        .join(lower, F.lower(F.col(name_col)) == F.col("_pl_name"), "left")
        .withColumn(out, F.coalesce(F.col("_pe"), F.col("_pl")))
        .drop("_pe_name", "_pe", "_pl_name", "_pl")
    )


def entry_cost(price: Column, input_tokens: Column, output_tokens: Column, cache_read: Column) -> Column:
    """Cost of one usage entry; cache reads are clamped to [0, input] and billed at the hit price."""
    inp = F.coalesce(input_tokens, F.lit(0))
    out = F.coalesce(output_tokens, F.lit(0))
    cached = F.least(F.greatest(F.coalesce(cache_read, F.lit(0)), F.lit(0)), inp)
    return (
        (inp - cached) * price["input_price"] + cached * price["hit_price"] + out * price["output_price"]
    ) / F.lit(1e6)


def totals_cost(price: Column, input_tokens: Column, output_tokens: Column) -> Column:
    """Cost of run totals under one price, without a cache discount."""
    inp = F.coalesce(input_tokens, F.lit(0))
    out = F.coalesce(output_tokens, F.lit(0))
    return (inp * price["input_price"] + out * price["output_price"]) / F.lit(1e6)


def has_usable_price(prices: DataFrame) -> Column:
    """A scalar-subquery column: true when at least one usable price row exists."""
    return usable_prices(prices).select(F.count(F.lit(1))).scalar() > 0
