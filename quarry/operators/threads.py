"""Thread search and chart input tables over runs and events."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import json as J


def search_threads(threads: DataFrame, user_id: str, filters: dict[str, Any], status: str | None = None,
                   limit: int = 100, offset: int = 0) -> DataFrame:
    """A user's threads matching type-strict metadata filters, newest update first, one page."""
    rows = threads.where(F.col("user_id") == F.lit(user_id))
    if status is not None:
        rows = rows.where(F.col("status") == F.lit(status))
    rows = rows.where(J.matches_filters(J.parse("metadata_json"), filters))
    # The page is a top-(offset + limit): Spark keeps only that many rows per task before sorting.
    top = rows.orderBy(F.col("updated_at").desc(), F.col("thread_id").desc()).limit(offset + limit)
    w = Window.orderBy(F.col("updated_at").desc(), F.col("thread_id").desc())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("position"), "thread_id", "display_name", "updated_at"
    ).where(F.col("position") > offset)


def chart_data(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Input rows for five chart shapes, stacked into one table.

    * ``funnel``: runs reaching each stage (started, produced an answer, used a tool, succeeded)
    * ``flow``: transitions between consecutive event types within a thread (Sankey edges)
    * ``overlap``: users per combination of models they used (Venn areas)
    * ``words``: weight of each tool name across calls (word cloud)
    * ``tree``: tokens by status and model (treemap leaves with their parents)
    """
    ev = events.dropDuplicates(["thread_id", "seq"])
    per_run = ev.groupBy("run_id").agg(
        F.count_if(F.col("event_type") == "run.start").alias("_start"),
        F.count_if(F.col("event_type") == "llm.ai.response").alias("_ai"),
        F.count_if(F.col("event_type") == "llm.tool.result").alias("_tool"),
        F.count_if(F.col("event_type") == "run.end").alias("_end"),
    )
    funnel = per_run.agg(
        F.count_if(F.col("_start") > 0).alias("started"), F.count_if(F.col("_ai") > 0).alias("answered"),
        F.count_if(F.col("_tool") > 0).alias("used_tools"), F.count_if(F.col("_end") > 0).alias("finished"),
    ).select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(None).cast("string").alias("target"),
                 F.col(col).cast("double").alias("value"))
        for label, col in (("1 started", "started"), ("2 answered", "answered"),
                           ("3 used_tools", "used_tools"), ("4 finished", "finished"))
    ])).alias("r")).select(F.lit("funnel").alias("chart"), "r.*")
    w = Window.partitionBy("thread_id").orderBy("seq")
    flow = ev.select("event_type", F.lead("event_type").over(w).alias("next")).where(F.col("next").isNotNull()) \
        .groupBy("event_type", "next").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("flow").alias("chart"), F.col("event_type").alias("label"), F.col("next").alias("target"), "value")
    models = runs.where(F.col("user_id").isNotNull()).select(
        "user_id", F.explode(F.map_keys("token_usage_by_model")).alias("model")
    ).groupBy("user_id").agg(F.array_join(F.array_sort(F.collect_set("model")), "&").alias("combo"))
    overlap = models.groupBy("combo").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("overlap").alias("chart"), F.col("combo").alias("label"), F.lit(None).cast("string").alias("target"),
        "value")
    calls = ev.where(F.col("event_type") == "llm.ai.response").select(
        F.explode(F.coalesce(J.get(J.parse("content"), "$.tool_calls", J.CALLS_TYPE),
                             F.array().cast(J.CALLS_TYPE))).alias("c"))
    words = calls.groupBy(F.col("c.name").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("value")) \
        .where(F.col("label").isNotNull()).select(
            F.lit("words").alias("chart"), "label", F.lit(None).cast("string").alias("target"), "value")
    tree = runs.rollup("status", "model_name").agg(F.sum(F.coalesce("total_tokens", F.lit(0))).alias("v"),
                                                   F.grouping_id().alias("g")).where(F.col("g") < 3).select(
        F.lit("tree").alias("chart"),
        F.when(F.col("g") == 0, F.coalesce("model_name", F.lit("(none)"))).otherwise(F.col("status")).alias("label"),
        F.when(F.col("g") == 0, F.col("status")).alias("target"),
        F.col("v").cast("double").alias("value"),
    )
    return funnel.unionByName(flow).unionByName(overlap).unionByName(words).unionByName(tree)
