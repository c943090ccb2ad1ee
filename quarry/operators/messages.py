"""Operators over stored thread message lists (``thread_messages``).

A thread's messages are ordered by ``pos``. Per-thread sequence logic is written
as window functions partitioned by thread (sorted, spill-capable, no Python), and
per-row text and JSON work uses built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import json as J

WS = r"(?U)\s"
DEFAULT_TITLE = "New Conversation"
REMINDER_PREFIX = "<system-reminder>"
ROLE_NAMES = {"human": "user", "ai": "assistant", "system": "system"}  # stored type -> chat role


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing (Unicode) whitespace."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def thread_window(*order: str | Column) -> Window:
    return Window.partitionBy("thread_id").orderBy(*order)


# ---------------------------------------------------------------- text

def clean_text(c: Column) -> tuple[Column, Column]:
    """(cleaned text, had_think) of a message body.

    Think blocks go first (an unclosed one cuts the rest), then an outer code
    fence around the whole remaining text is unwrapped, then whitespace trimmed.
    """
    no_blocks = F.regexp_replace(c, r"(?s)<think>.*?</think>", "")
    no_think = F.regexp_replace(no_blocks, r"(?s)<think>.*$", "")
    trimmed = strip_ws(no_think)
    fence = r"(?s)^```[\w+#.-]*\n(.*)```$"
    unfenced = F.when(trimmed.rlike(fence), F.regexp_extract(trimmed, fence, 1)).otherwise(trimmed)
    return strip_ws(unfenced), F.coalesce(F.instr(c, "<think>") > 0, F.lit(False))


def clean_messages(messages: DataFrame) -> DataFrame:
    text, had = clean_text(F.col("content"))
    return messages.select("thread_id", "pos", text.alias("text"), had.alias("had_think"))


def derive_titles(messages: DataFrame, limit: int = 50) -> DataFrame:
    """A title per thread from its first human message (hidden ones count)."""
    first = messages.groupBy("thread_id").agg(
        F.min_by(F.when(F.col("type") == "human", F.struct("content")),
                 F.when(F.col("type") == "human", F.col("pos"))).alias("_first"))
    text = strip_ws(F.col("_first.content"))
    title = (F.when(text.isNull() | (text == ""), F.lit(DEFAULT_TITLE))
             .when(F.length(text) > limit, F.concat(F.regexp_replace(F.substring(text, 1, limit), rf"{WS}+$", ""), F.lit("...")))
             .otherwise(text))
    return first.select("thread_id", title.alias("title"))


def coalesce_system_messages(messages: DataFrame) -> DataFrame:
    """One leading system message per thread: plain system texts in order, then the last reminder."""
    system = messages.where(F.col("type") == "system").withColumn(
        "_reminder", F.coalesce(F.col("content").startswith(REMINDER_PREFIX), F.lit(False)))
    agg = system.groupBy("thread_id").agg(
        F.sort_array(F.collect_list(F.when(~F.col("_reminder"), F.struct("pos", "content")))).alias("_plain"),
        F.max_by(F.struct("content"), F.when(F.col("_reminder"), F.col("pos"))).alias("_last"),
        F.count(F.lit(1)).alias("system_count"),
        F.count_if("_reminder").alias("_reminders"),
    )
    parts = F.concat(F.transform("_plain", lambda s: s["content"]),
                     F.when(F.col("_reminders") > 0, F.array(F.col("_last.content"))).otherwise(F.array()))
    return agg.select(
        "thread_id", F.array_join(parts, "\n\n").alias("content"), "system_count",
        F.greatest(F.col("_reminders") - 1, F.lit(0)).cast("bigint").alias("dropped_reminders"))


# ---------------------------------------------------------------- turns

def with_turns(messages: DataFrame) -> DataFrame:
    """Add ``turn``: the number of visible human messages at or before each message."""
    starts = ((F.col("type") == "human") & (F.col("hidden") == F.lit(False))).cast("int")
    w = thread_window("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return messages.withColumn("turn", F.sum(starts).over(w).cast("bigint"))


def segment_turns(messages: DataFrame) -> DataFrame:
    turned = with_turns(messages)
    empty_ai = ((F.col("type") == "ai") & blank(F.col("content"))
                & (F.coalesce(F.size("tool_calls"), F.lit(0)) <= 0))
    agg = turned.groupBy("thread_id", "turn").agg(
        F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos"),
        F.count(F.lit(1)).alias("messages"),
        F.max((F.col("type") == "tool").cast("int")).alias("_tools"),
        F.max_by(empty_ai, F.col("pos")).alias("_empty_last"),
    )
    has_tool = F.col("_tools") == 1
    return agg.select("thread_id", "turn", "start_pos", "end_pos", "messages",
                      has_tool.alias("has_tool_result"), (has_tool & F.col("_empty_last")).alias("empty_ending"))


def calls(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ai messages' ``tool_calls``: thread_id, pos, index, call_id, name, args."""
    return messages.where((F.col("type") == "ai") & (F.size("tool_calls") > 0)).select(
        "thread_id", "pos", *keep, F.posexplode("tool_calls").alias("index", "call")
    ).select("thread_id", "pos", *keep, F.col("index").cast("int").alias("index"),
             F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.args").alias("args"))


def cap_delegations(messages: DataFrame, per_message: int = 3, per_run: int = 6) -> DataFrame:
    """Mark which ``task`` calls fit under the per-message and per-turn caps.

    With c_m = min(task calls of message m, per_message), the calls kept before
    message m in its turn are min(per_run, sum of earlier c): a running sum.
    """
    tasks = calls(with_turns(messages), keep=("turn",)).where(F.col("name") == "task")
    k = Window.partitionBy("thread_id", "pos").orderBy("index")
    tasks = tasks.withColumn("_k", F.row_number().over(k) - 1)
    per_msg = tasks.groupBy("thread_id", "turn", "pos").agg(
        F.least(F.count(F.lit(1)), F.lit(per_message)).alias("_c"))
    before = Window.partitionBy("thread_id", "turn").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    per_msg = per_msg.withColumn("_before", F.least(F.coalesce(F.sum("_c").over(before), F.lit(0)), F.lit(per_run)))
    allowed = F.least(F.lit(per_message), F.lit(per_run) - F.col("_before"))
    return tasks.join(per_msg, ["thread_id", "turn", "pos"]).select(
        "thread_id", "pos", "index", "turn", "call_id", (F.col("_k") < allowed).alias("kept"))


def delegation_ledger(messages: DataFrame) -> DataFrame:
    """One entry per delegated task id with its latest result status."""
    tasks = calls(messages).where((F.col("name") == "task") & ~blank(F.col("call_id")))
    entries = tasks.groupBy("thread_id", "call_id").agg(
        F.min("pos").alias("first_pos"),
        F.min_by("args", F.struct("pos", "index")).alias("_args"))
    description = F.from_json(F.col("_args"), "description string", {"mode": "PERMISSIVE"})["description"]
    results = messages.where(F.col("type") == "tool").groupBy(
        "thread_id", F.col("tool_call_id").alias("call_id")).agg(F.max_by("status", "pos").alias("_status"),
                                                                  F.count(F.lit(1)).alias("_results"))
    status = (F.when(F.col("_results").isNull(), F.lit("pending"))
              .when(F.col("_status") == "success", F.lit("completed")).otherwise(F.lit("failed")))
    return entries.join(results, ["thread_id", "call_id"], "left").select(
        "thread_id", "call_id", "first_pos", description.alias("description"), status.alias("status"))


# ---------------------------------------------------------------- export and branching

def chat_records(messages: DataFrame) -> DataFrame:
    """One chat record per thread: visible non-tool messages as role, content and calls."""
    shown = messages.where((F.col("hidden").isNull() | ~F.col("hidden")) & (F.col("type") != "tool"))
    role = F.create_map(*[F.lit(x) for kv in ROLE_NAMES.items() for x in kv])[F.col("type")]
    has_calls = F.coalesce(F.size("tool_calls"), F.lit(0)) > 0
    content = F.when((F.col("type") == "ai") & has_calls & (F.col("content") == ""), F.lit(None)) \
        .otherwise(F.col("content"))
    tool_calls = F.when(has_calls, F.transform("tool_calls", lambda c: F.struct(
        c["id"].alias("id"), c["name"].alias("name"), c["args"].alias("arguments"))))
    rows = shown.select("thread_id", "pos", F.struct(role.alias("role"), content.alias("content"),
                                                     tool_calls.alias("tool_calls")).alias("m"))
    # One record per thread is the export format; a thread's list is bounded by its conversation.
    return rows.groupBy("thread_id").agg(F.sort_array(F.collect_list(F.struct("pos", "m"))).alias("_ms")).select(
        "thread_id", F.transform("_ms", lambda s: s["m"]).alias("messages"))


def branch_history(messages: DataFrame) -> DataFrame:
    """Copy each thread's messages before its last human message into a ':branch' thread."""
    humans = messages.where(F.col("type") == "human").groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("_humans"), F.max("pos").alias("_last"))
    copied = messages.join(humans.where(F.col("_humans") >= 2), "thread_id").where(
        (F.col("pos") < F.col("_last")) & (F.col("type") != "system"))
    return copied.select(
        F.concat("thread_id", F.lit(":branch")).alias("new_thread_id"),
        (F.row_number().over(thread_window("pos")) - 1).cast("bigint").alias("new_pos"),
        F.col("thread_id").alias("parent_thread_id"), F.col("pos").alias("source_pos"), "type", "content")


# ---------------------------------------------------------------- repetition guards

def detect_tool_overuse(messages: DataFrame, window: int = 50, warn: int = 30, stop: int = 50) -> DataFrame:
    """Per call: calls of the same tool among the thread's last ``window`` calls, with warn/stop levels.

    A warning fires at the first call of a burst: count reaches ``warn`` while the
    previous call of that tool counted below it.
    """
    named = calls(messages).where(F.col("name").isNotNull() & (F.col("name") != ""))
    named = named.withColumn("_r", F.row_number().over(thread_window("pos", "index")))
    same = Window.partitionBy("thread_id", "name").orderBy("_r")
    named = named.withColumn("count", F.count(F.lit(1)).over(same.rangeBetween(-(window - 1), 0)).cast("int"))
    prev = F.lag("count").over(same)
    level = (F.when(F.col("count") >= stop, F.lit("stop"))
             .when((F.col("count") >= warn) & (prev.isNull() | (prev < warn)), F.lit("warn"))
             .otherwise(F.lit("ok")))
    return named.select("thread_id", "pos", "index", "name", "count", level.alias("level"))


#: Arguments that name what a call looks at.
TARGETS = ("path", "url", "query", "command", "pattern", "glob", "cmd")
WRITING_TOOLS = ("write_file", "str_replace")
BLOCK_LINES = 200


def call_key(call: Column) -> Column:
    """What two calls share when one repeats the other: the tool and the arguments that matter.

    Reads of a file match within blocks of lines and writes only with all arguments equal; other
    calls match by their targets, or by all arguments if they name none.  Arguments are compared as
    JSON with sorted keys; text that is no JSON object counts as an empty one.
    """
    parsed = J.parse(call["args"])
    args = F.when(J.is_object(parsed), parsed).otherwise(F.parse_json(F.lit("{}")))

    def given(name: str) -> Column:
        value = F.try_variant_get(args, f"$.{name}", "variant")
        return F.when(~F.is_variant_null(value), F.to_json(value))

    def block(name: str, missing: Column) -> Column:
        return F.floor((F.coalesce(J.get(args, f"$.{name}", "bigint"), missing) - 1) / BLOCK_LINES).cast("string")

    first_line = F.coalesce(J.get(args, "$.start_line", "bigint"), F.lit(1))
    tool = F.coalesce(call["name"], F.lit(""))
    targets = F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), given(name)) for name in TARGETS]))
    return F.struct(tool.alias("tool"), (
        F.when(tool == "read_file", F.array(given("path"), block("start_line", F.lit(1)), block("end_line", first_line)))
        .when(tool.isin(*WRITING_TOOLS) | (F.size(targets) == 0), F.array(F.to_json(args)))
        .otherwise(targets)).alias("arguments"))


def detect_loops(messages: DataFrame, window: int = 20, warn: int = 3, stop: int = 5) -> DataFrame:
    """Per calling turn: repeats of its call set among the last ``window`` calling turns.

    A key warns once per stay in the window: the stay restarts when the gap to
    the previous turn with the same key is more than ``window`` turns.
    """
    turns = messages.where((F.col("type") == "ai") & (F.size("tool_calls") > 0)).select(
        "thread_id", "pos", F.sort_array(F.transform("tool_calls", call_key)).alias("key"))
    turns = turns.withColumn("_t", F.row_number().over(thread_window("pos")))
    same = Window.partitionBy("thread_id", "key").orderBy("_t")
    turns = turns.withColumn("count", F.count(F.lit(1)).over(same.rangeBetween(-(window - 1), 0)).cast("int"))
    gap = F.col("_t") - F.lag("_t").over(same)
    turns = turns.withColumn("_new_stay", (gap.isNull() | (gap > window)).cast("int"))
    turns = turns.withColumn("_stay", F.sum("_new_stay").over(same.rowsBetween(Window.unboundedPreceding, 0)))
    stay = Window.partitionBy("thread_id", "key", "_stay")
    first_warn = F.min(F.when(F.col("count") >= warn, F.col("_t"))).over(stay)
    level = (F.when(F.col("count") >= stop, F.lit("stop"))
             .when((F.col("count") >= warn) & (F.col("_t") == first_warn), F.lit("warn"))
             .otherwise(F.lit("ok")))
    return turns.select("thread_id", "pos", "count", level.alias("level"))


def word_set(c: Column, chars: int = 8192) -> Column:
    """Distinct lower-cased words of three or more letters, digits or underscores in the first ``chars``."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.substring(c, 1, chars)),
                                                 F.lit(r"[\p{L}\p{N}_]{3,}"), 0))


def near_duplicate_results(messages: DataFrame, lookback: int = 3, min_words: int = 10,
                           threshold: float = 0.8) -> DataFrame:
    """Jaccard similarity of each successful tool result to the previous few of the same tool."""
    results = messages.where((F.col("type") == "tool") & (F.col("status") == "success")).select(
        "thread_id", "pos", "name", word_set(F.col("content")).alias("_w"))
    w = Window.partitionBy("thread_id", "name").orderBy("pos")
    mine = F.col("_w")

    def jaccard(other: Column) -> Column:
        ok = (F.size(mine) >= min_words) & (F.size(other) >= min_words)
        return F.when(ok, F.size(F.array_intersect(mine, other)) / F.size(F.array_union(mine, other)))

    sims = [jaccard(F.lag("_w", k).over(w)) for k in range(1, lookback + 1)]
    best = F.array_max(F.filter(F.array(*sims), lambda x: x.isNotNull()))
    out = results.select("thread_id", "pos", "name", best.cast("double").alias("similarity"))
    return out.withColumn("duplicate", F.coalesce(F.col("similarity") >= threshold, F.lit(False)))


# ---------------------------------------------------------------- repair

def repair_tool_calls(messages: DataFrame) -> DataFrame:
    """Rebuild message order so each call is followed by exactly one result.

    The k-th call of an id (by pos, then list position) pairs with the k-th tool
    row of that id (by pos): first in, first out. Paired results move right after
    their call's message, unanswered calls get an added error row, orphans drop.
    """
    call_rows = calls(messages).withColumn("_blank", blank(F.col("call_id")))
    call_rows = call_rows.withColumn(
        "_k", F.when(~F.col("_blank"), F.row_number().over(
            Window.partitionBy("thread_id", "call_id").orderBy("pos", "index"))))
    tools = messages.where(F.col("type") == "tool").select(
        "thread_id", F.col("pos").alias("_tpos"), F.col("tool_call_id").alias("_tid"))
    tools = tools.where(~blank(F.col("_tid"))).withColumn(
        "_k", F.row_number().over(Window.partitionBy("thread_id", "_tid").orderBy("_tpos")))
    paired = call_rows.join(tools, (call_rows["thread_id"] == tools["thread_id"])
                            & (call_rows["call_id"] == tools["_tid"]) & (call_rows["_k"] == tools["_k"]), "left") \
        .select(call_rows["thread_id"], "pos", "index", "call_id", "_tpos")
    results = paired.select(
        "thread_id", F.col("pos").alias("anchor"), (F.col("index") + 1).alias("sub"),
        F.col("_tpos").alias("source_pos"), F.lit("tool").alias("type"),
        F.when(F.col("_tpos").isNotNull() | ~blank(F.col("call_id")), F.col("call_id")).otherwise(
            F.concat(F.lit("call_"), F.col("thread_id"), F.lit("_"), F.col("pos").cast("string"), F.lit("_"),
                     F.col("index").cast("string"))).alias("tool_call_id"),
        F.col("pos").alias("_ai_pos"),
    )
    others = messages.where(F.col("type") != "tool").select(
        "thread_id", F.col("pos").alias("anchor"), F.lit(0).alias("sub"), F.col("pos").alias("source_pos"),
        "type", F.lit(None).cast("string").alias("tool_call_id"), F.lit(None).cast("bigint").alias("_ai_pos"))
    rows = others.unionByName(results)
    rows = rows.withColumn("new_pos", (F.row_number().over(thread_window("anchor", "sub")) - 1).cast("bigint"))
    ai_new = F.min(F.when(F.col("sub") == 0, F.col("new_pos"))).over(Window.partitionBy("thread_id", "anchor"))
    moved = (F.col("new_pos") - ai_new) != (F.col("source_pos") - F.col("_ai_pos"))
    kind = (F.when(F.col("sub") == 0, F.lit("kept")).when(F.col("source_pos").isNull(), F.lit("added"))
            .when(moved, F.lit("moved")).otherwise(F.lit("kept")))
    return rows.select("thread_id", "new_pos", "source_pos", "type", "tool_call_id", kind.alias("kind"))
