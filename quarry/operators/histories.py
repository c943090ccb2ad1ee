"""Message histories as a user pages through them: cursor pages, and stored and live lists merged into one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def history_page(messages: DataFrame, limit: int = 50, before_seq: int | None = None, after_seq: int | None = None) -> DataFrame:
    """One page of every thread in ``messages``, in ascending order of seq.

    With ``before_seq`` it holds the newest messages before that one, with ``after_seq`` the oldest after
    it, and without a cursor the newest of all.  Cursors are exclusive; both together bound the page, which
    then starts after ``after_seq``.
    """
    rows = messages
    if before_seq is not None:
        rows = rows.where(F.col("seq") < before_seq)
    if after_seq is not None:
        rows = rows.where(F.col("seq") > after_seq)
    order = F.asc("seq") if after_seq is not None else F.desc("seq")
    place = F.row_number().over(Window.partitionBy("thread_id").orderBy(order))
    return rows.withColumn("_place", place).where(F.col("_place") <= limit).drop("_place").orderBy("thread_id", "seq")


def history_pages(messages: DataFrame, limit: int = 50) -> DataFrame:
    """All pages of every thread, in both directions, with the cursor that asks for the next one.

    ``before`` starts at the newest message and goes back, ``after`` starts at the oldest.
    """
    thread = Window.partitionBy("thread_id").orderBy("seq")
    placed = messages.select("thread_id", "seq", (F.row_number().over(thread) - 1).alias("place"),
                             F.count(F.lit(1)).over(Window.partitionBy("thread_id")).alias("total"))
    page_of = F.create_map(F.lit("before"), F.floor((F.col("total") - 1 - F.col("place")) / limit),
                           F.lit("after"), F.floor(F.col("place") / limit))
    pages = placed.select("thread_id", "seq", "total", F.explode(page_of).alias("direction", "page")).groupBy(
        "thread_id", "direction", "page", "total").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("messages"))
    is_last = (F.col("page") + 1) * limit >= F.col("total")
    return pages.select(
        "thread_id", "direction", (F.col("page") + 1).alias("page"), "first_seq", "last_seq", "messages",
        F.when(~is_last, F.when(F.col("direction") == "before", F.col("first_seq")).otherwise(F.col("last_seq"))).alias("next_cursor"))


def _identity() -> Column:
    """What a message is known by in both lists: the call it answers, or else its own id."""
    call, own = F.nullif("tool_call_id", F.lit("")), F.nullif("message_id", F.lit(""))
    return F.when(call.isNotNull(), F.struct(F.lit("call").alias("kind"), call.alias("id"))).when(
        own.isNotNull(), F.struct(F.lit("message").alias("kind"), own.alias("id")))


def _without_repeats(messages: DataFrame) -> DataFrame:
    """thread_id, pos, identity, hidden and message (all columns); of equal identities the last visible one stays."""
    rows = messages.select("thread_id", "pos", _identity().alias("identity"), F.coalesce("hidden", F.lit(False)).alias("hidden"),
                           F.struct(*messages.columns).alias("message"))
    best = Window.partitionBy("thread_id", "identity").orderBy(F.asc("hidden"), F.desc("pos"))
    return rows.withColumn("_best", F.row_number().over(best)).where(
        F.col("identity").isNull() | (F.col("_best") == 1)).drop("_best")


def merge_histories(stored: DataFrame, live: DataFrame) -> DataFrame:
    """The one list a user sees of a thread's stored history and the live list of its running session.

    Both lists have the same columns, among them thread_id, pos, message_id, tool_call_id and hidden.
    A message in both lists keeps its stored place and shows its live copy, unless only that one is
    hidden.  Live messages between two shared ones come directly before the second, those after the last
    shared one at the end; what comes before the first is older than the live list and dropped.  Lists that
    share nothing follow each other.  Adds position (from 0) and source to the columns.
    """
    kept, running = _without_repeats(stored), _without_repeats(live)
    known = F.col("identity").isNotNull()
    of_live = running.where(known).select("thread_id", "identity", F.col("hidden").alias("live_hidden"), F.col("message").alias("live_message"))
    base = kept.join(of_live, ["thread_id", "identity"], "left")
    from_live = F.col("live_message").isNotNull() & ~(F.col("live_hidden") & ~F.col("hidden"))
    first = base.select("thread_id", F.col("pos").alias("anchor"), F.lit(1).alias("after"), F.col("pos").alias("place"),
                        F.when(from_live, F.lit("live")).otherwise(F.lit("stored")).alias("source"),
                        F.when(from_live, F.col("live_message")).otherwise(F.col("message")).alias("message"))

    anchors = kept.where(known).select("thread_id", "identity", F.col("pos").alias("anchor"))
    ordered = Window.partitionBy("thread_id").orderBy("pos")
    ahead = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    placed = running.join(anchors, ["thread_id", "identity"], "left").select(
        "*", F.first("anchor", ignorenulls=True).over(ahead).alias("next_anchor"),
        F.last("anchor", ignorenulls=True).over(ordered).alias("last_anchor"))
    added = placed.where(F.col("anchor").isNull() & (F.col("last_anchor").isNotNull() | F.col("next_anchor").isNull())).select(
        "thread_id", F.col("next_anchor").alias("anchor"), F.lit(0).alias("after"), F.col("pos").alias("place"),
        F.lit("live").alias("source"), "message")
    order = Window.partitionBy("thread_id").orderBy(F.asc_nulls_last("anchor"), "after", "place")
    return first.unionByName(added).select(
        (F.row_number().over(order) - 1).cast("bigint").alias("position"), "source", "message.*")
