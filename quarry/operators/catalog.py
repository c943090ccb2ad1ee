"""Search over a catalog of skill packages by exact name, required word or pattern."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType


def _pattern(text: str) -> re.Pattern:
    """The text as a pattern that ignores case; literally, if it isn't a valid one."""
    try:
        return re.compile(text, re.IGNORECASE)
    except re.error:
        return re.compile(re.escape(text), re.IGNORECASE)


def relevance(query: str, name: str, description: str | None) -> int | None:
    """How well an item answers a query, higher is better; None if it doesn't.

    ``select:a,b`` asks for items of exactly these names.  ``+word rest`` asks for items with the word in
    their name and prefers those that match the rest more often.  Anything else is a pattern that name or
    description must match; items that match by name come first.
    """
    text = f"{name} {description or ''}"
    if query.startswith("select:"):
        return 0 if name in [part.strip() for part in query[len("select:"):].split(",")] else None
    if query.startswith("+"):
        word, _, rest = query[1:].strip().partition(" ")
        if word.lower() not in name.lower():
            return None
        return sum(1 for _ in _pattern(rest.strip()).finditer(text)) if rest.strip() else 0
    pattern = _pattern(query)
    if pattern.search(name):
        return 1
    return 0 if pattern.search(text) else None


@pandas_udf(LongType())
def _relevance(queries: pd.Series, names: pd.Series, descriptions: pd.Series) -> pd.Series:
    return pd.Series([relevance(*item) for item in zip(queries, names, descriptions)], dtype="Int64")


def search_catalog(items: DataFrame, queries: DataFrame, limit: int = 5) -> DataFrame:
    """The best items for each query: workspace_id, query, rank, name and path.

    ``items`` has workspace_id, path, name and description; ``queries`` has workspace_id, query (its number)
    and text.  A query sees the items of its own workspace.  At most ``limit`` items answer it, but all that
    ``select:`` names.  Ties keep the order of name and path.
    """
    named = items.where(F.col("name") != "")
    found = named.join(queries, "workspace_id").withColumn("relevance", _relevance("text", "name", "description")).where(
        F.col("relevance").isNotNull())
    best = Window.partitionBy("workspace_id", "query").orderBy(F.desc("relevance"), "name", "path")
    return found.withColumn("rank", F.row_number().over(best).cast("bigint")).where(
        (F.col("rank") <= limit) | F.col("text").startswith("select:")).select("workspace_id", "query", "rank", "name", "path")
