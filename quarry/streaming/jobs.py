"""Structured Streaming jobs over the run event log and stored message lists.

Each job reads its table as a file stream with the table's schema enforced,
runs under a checkpoint, and writes to folders under the work root. The
functions of (spark, root) run the stream to completion over the data present
(``availableNow``) and return the current result; called again, they process only
what has been added since, or all of a single-file table that was replaced. A
long-running deployment calls the ``start_*`` functions with ``available_now=False`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry import session
from quarry.functions import json as J
from quarry.operators import events as ev
from quarry.sources.tables import read_table_stream, stream_state
from quarry.streaming.incremental import latest, run_keyed

BUDGET_TOKENS = 200_000
DEDUPE_SECONDS = 600
QUIET_SECONDS = 30


def _folders(spark: SparkSession, job: str, root: str, table: str = "run_events") -> tuple[str, str]:
    base = stream_state(spark, job, root, table)
    return base, f"{base}/_checkpoint"


def event_stream(spark: SparkSession, root: str, table: str = "run_events", files_per_batch: int | None = None
                 ) -> DataFrame:
    """A table read as a stream with its schema enforced on read."""
    return read_table_stream(spark, root, table, files_per_batch)


# ---------------------------------------------------------------- run usage

def usage_totals(events: DataFrame) -> DataFrame:
    """Run counters from the model calls of ``events`` with the budget flag (the batch rollup)."""
    rollup = ev.run_usage_rollup(events)
    return rollup.select("run_id", "total_input_tokens", "total_output_tokens", "total_tokens", "llm_call_count",
                         "lead_agent_tokens", "subagent_tokens", "middleware_tokens",
                         (F.col("total_tokens") >= BUDGET_TOKENS).alias("over_budget"))


def start_run_usage(stream: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    ai = stream.where(F.col("event_type") == ev.AI)
    return run_keyed(ai, ["run_id"], usage_totals, base, checkpoint, available_now)


def stream_run_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per-run token counters kept current as AI responses stream in."""
    session.configure(spark)
    base, checkpoint = _folders(spark, "stream_run_usage", root)
    start_run_usage(event_stream(spark, root), base, checkpoint).awaitTermination()
    return latest(spark, base, ["run_id"])


# ---------------------------------------------------------------- tail

TAIL_COLUMNS = ["thread_id", "seq", "run_id", "event_type", "category", "created_at"]


def start_tail(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Deliver each (thread_id, seq) once, sorted by thread and sequence within each micro-batch.

    Streaming deduplication keeps the delivered keys in the state store, so a
    repeat arriving in any later batch, or after a restart, is not delivered again.
    """
    delivered = stream.select(*TAIL_COLUMNS).dropDuplicates(["thread_id", "seq"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.sortWithinPartitions("thread_id", "seq").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = delivered.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_tail_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event of the log delivered once, resuming after the last delivered one."""
    session.configure(spark)
    base, checkpoint = _folders(spark, "stream_tail_events", root)
    start_tail(event_stream(spark, root), f"{base}/delivered", checkpoint).awaitTermination()
    return spark.read.parquet(f"{base}/delivered").drop("batch_id")


# ---------------------------------------------------------------- debounce

def quiet_sessions(events: DataFrame, gap_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Sessions of message events per (thread, user): each event within ``gap_seconds`` of the previous."""
    rows = events.where((F.col("category") == "message") & F.col("user_id").isNotNull()).dropDuplicates(
        ["thread_id", "seq"])
    error = (F.col("event_type") == ev.TOOL) & (J.get(J.parse("content"), "$.status", "string") == "error")
    order = Window.partitionBy("thread_id", "user_id").orderBy("created_at", "seq")
    gap = F.unix_micros("created_at") - F.unix_micros(F.lag("created_at").over(order))
    starts = F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    marked = rows.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("thread_id", "user_id", "_session").agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.max_by("seq", F.struct("created_at", "seq")).alias("last_seq"),
        F.max(F.coalesce(error, F.lit(False)).cast("int")).alias("_err"),
    ).select("thread_id", "user_id", "session_start", "session_end", "events", "last_seq",
             (F.col("_err") == 1).alias("had_error"))


def stream_debounce_updates(spark: SparkSession, root: str) -> DataFrame:
    """One update per quiet-separated session of each thread and user, as message events stream in."""
    session.configure(spark)
    base, checkpoint = _folders(spark, "stream_debounce_updates", root)
    messages = event_stream(spark, root).where(F.col("category") == "message")
    run_keyed(messages, ["thread_id", "user_id"], quiet_sessions, base, checkpoint).awaitTermination()
    return latest(spark, base, ["thread_id", "user_id"])


# ---------------------------------------------------------------- inbound dedupe

def inbound_passes(events: DataFrame, window_seconds: int = DEDUPE_SECONDS) -> DataFrame:
    """Copies of inbound messages that pass: the first, and any later than the window after the last pass.

    Per key the copies are few (a client retry burst), so the chain of passes is
    folded over the key's sorted copies in one row.
    """
    inbound = events.where(F.col("event_type") == ev.HUMAN).dropDuplicates(["thread_id", "seq"]).withColumn(
        "message_id", J.get(J.parse("content"), "$.id", "string"))
    keyed = inbound.where(F.col("message_id").isNotNull())
    copies = keyed.groupBy("thread_id", "message_id").agg(F.sort_array(F.collect_list(F.struct(
        F.unix_micros("created_at").alias("t"), "seq", "run_id", "created_at"))).alias("_copies"))
    limit = window_seconds * 1_000_000
    init = F.struct(F.lit(None).cast("bigint").alias("last"),
                    F.array().cast("array<bigint>").alias("passed"))
    folded = F.aggregate("_copies", init, lambda acc, c: F.when(
        acc["last"].isNull() | (c["t"] - acc["last"] > limit),
        F.struct(c["t"].alias("last"), F.concat(acc["passed"], F.array(c["seq"])).alias("passed"))).otherwise(acc))
    passed = copies.select("thread_id", "message_id", "_copies", folded["passed"].alias("_passed")).select(
        "thread_id", "message_id", F.explode(F.filter("_copies", lambda c: F.array_contains(
            F.col("_passed"), c["seq"]))).alias("c"))
    with_id = passed.select("thread_id", F.col("c.seq").alias("seq"), F.col("c.run_id").alias("run_id"),
                            "message_id", F.col("c.created_at").alias("created_at"))
    without_id = inbound.where(F.col("message_id").isNull()).select("thread_id", "seq", "run_id", "message_id",
                                                                     "created_at")
    return with_id.unionByName(without_id)


def stream_dedupe_inbound(spark: SparkSession, root: str) -> DataFrame:
    """Inbound user messages with repeats inside ten minutes of the last passing copy removed."""
    session.configure(spark)
    base, checkpoint = _folders(spark, "stream_dedupe_inbound", root)
    human = event_stream(spark, root).where(F.col("event_type") == ev.HUMAN).withColumn(
        "_key", F.coalesce(J.get(J.parse("content"), "$.id", "string"), F.concat(F.lit("#"), F.col("seq"))))
    run_keyed(human, ["thread_id", "_key"], lambda rows: inbound_passes(rows.drop("_key")).withColumn(
        "_key", F.coalesce("message_id", F.concat(F.lit("#"), F.col("seq")))), base, checkpoint).awaitTermination()
    return latest(spark, base, ["thread_id", "_key"]).drop("_key")


# ---------------------------------------------------------------- tool health

def tool_health(messages: DataFrame, warn_after: int = 3, block_after: int = 5) -> DataFrame:
    """Per thread and tool: consecutive problem results and the resulting state.

    A problem is a tool result whose status is not 'success'. A success resets
    the run of problems. The state is 'blocked' at ``block_after`` consecutive
    problems, 'warned' at ``warn_after``, else 'active'.
    """
    results = messages.where(F.col("type") == "tool").select(
        "thread_id", F.coalesce(F.col("name"), F.lit("")).alias("name"), "pos",
        (F.coalesce(F.col("status"), F.lit("")) != "success").alias("_problem"))
    order = Window.partitionBy("thread_id", "name").orderBy("pos")
    ok_run = F.sum((~F.col("_problem")).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    marked = results.withColumn("_streak_id", ok_run)
    streak = Window.partitionBy("thread_id", "name", "_streak_id").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, 0)
    marked = marked.withColumn("problems_in_row", F.sum(F.col("_problem").cast("int")).over(streak))
    last = marked.groupBy("thread_id", "name").agg(
        F.max_by(F.struct("pos", "problems_in_row"), "pos").alias("_l"),
        F.count(F.lit(1)).alias("results"), F.count_if("_problem").alias("problems"))
    n = F.col("_l.problems_in_row")
    state = F.when(n >= block_after, "blocked").when(n >= warn_after, "warned").otherwise("active")
    return last.select("thread_id", "name", "results", "problems", n.cast("bigint").alias("problems_in_row"),
                       F.col("_l.pos").alias("last_pos"), state.alias("state"))


def stream_tool_health(spark: SparkSession, root: str) -> DataFrame:
    """Tool states per thread, kept current as tool results stream in."""
    session.configure(spark)
    base, checkpoint = _folders(spark, "stream_tool_health", root, "thread_messages")
    stream = event_stream(spark, root, "thread_messages").where(F.col("type") == "tool").withColumn(
        "name", F.coalesce(F.col("name"), F.lit("")))
    run_keyed(stream, ["thread_id", "name"], tool_health, base, checkpoint).awaitTermination()
    return latest(spark, base, ["thread_id", "name"])

