"""Jobs over the run event log: visible history, paging, budgets, rollups and edits.

The log is append-only and unique on (thread_id, seq); rows equal on that key are
verbatim copies, so ``dropDuplicates(["thread_id", "seq"])`` removes repeats.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.ranking import top_per_group
from quarry.operators.feedback import kept_feedback

AI = "llm.ai.response"
HUMAN = "llm.human.input"
TOOL = "llm.tool.result"


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["thread_id", "seq"])


def normalize_types(events: DataFrame) -> DataFrame:
    """The legacy type ``ai_message`` is read as ``llm.ai.response``."""
    return events.withColumn(
        "event_type", F.when(F.col("event_type") == "ai_message", F.lit(AI)).otherwise(F.col("event_type"))
    )


def usage_columns(meta: Column) -> list[Column]:
    """input, output and total tokens of an AI response's metadata, missing as 0."""
    return [
        F.coalesce(J.get(meta, "$.usage.input_tokens", "bigint"), F.lit(0)).alias("in_tokens"),
        F.coalesce(J.get(meta, "$.usage.output_tokens", "bigint"), F.lit(0)).alias("out_tokens"),
        F.coalesce(J.get(meta, "$.usage.total_tokens", "bigint"), F.lit(0)).alias("all_tokens"),
    ]


# ---------------------------------------------------------------- visible history

def replaced_runs(runs: DataFrame) -> DataFrame:
    """(thread_id, run_id) of runs that a successful regeneration replaced."""
    meta = J.parse("metadata_json")
    regen = J.get(meta, "$.regenerate_from_run_id", "variant")
    return runs.where(F.col("status") == "success").select(
        "thread_id",
        F.when(J.kind(regen) == "STRING", J.get(meta, "$.regenerate_from_run_id", "string")).alias("run_id"),
    ).where(F.col("run_id").isNotNull() & (F.col("run_id") != "")).distinct()


def visible_history(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Message events a thread shows: no middleware messages, no replaced runs."""
    msgs = distinct_events(events.where(F.col("category") == "message"))
    caller = J.get(J.parse("metadata"), "$.caller", "string")
    msgs = msgs.where(~F.coalesce(caller.startswith("middleware:"), F.lit(False)))
    kept = msgs.join(replaced_runs(runs), ["thread_id", "run_id"], "left_anti")
    return kept.select("thread_id", "seq", "run_id", "event_type", "content", "metadata", "created_at")


def run_facts(runs: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per run: whole-second duration and the owner's kept feedback."""
    fb = kept_feedback(feedback).select(
        F.col("thread_id").alias("_fb_thread"), F.col("run_id").alias("_fb_run"),
        F.col("user_id").alias("_fb_user"), "rating", "feedback_id",
    )
    r = runs.select(
        "run_id", F.col("thread_id").alias("run_thread"), F.col("user_id").alias("run_user"),
        ((F.unix_micros("updated_at") - F.unix_micros("created_at")) / F.lit(1_000_000)).cast("bigint")
        .alias("run_duration"),
    )
    return r.join(
        fb,
        (r["run_id"] == fb["_fb_run"]) & (r["run_thread"] == fb["_fb_thread"]) & (r["run_user"] == fb["_fb_user"]),
        "left",
    ).drop("_fb_thread", "_fb_run", "_fb_user")


def enrich_history(events: DataFrame, runs: DataFrame, feedback: DataFrame) -> DataFrame:
    """Visible rows with run durations on AI rows and feedback on each run's last AI row."""
    vis = visible_history(events, runs)
    facts = run_facts(runs, feedback)
    joined = vis.join(facts, "run_id", "left")
    is_ai = F.col("event_type") == AI
    last_ai = F.max(F.when(is_ai, F.col("seq"))).over(Window.partitionBy("run_id"))
    on_last = is_ai & (F.col("seq") == last_ai) & (F.col("thread_id") == F.col("run_thread"))
    return joined.select(
        "thread_id", "seq", "run_id", "event_type", "content", "created_at",
        F.when(is_ai, F.col("run_duration")).alias("duration_seconds"),
        F.when(on_last, F.col("rating")).alias("rating"),
        F.when(on_last, F.col("feedback_id")).alias("feedback_id"),
    )


def latest_message_page(events: DataFrame, runs: DataFrame, limit: int = 50) -> DataFrame:
    """Per thread, the newest ``limit`` visible messages in ascending order."""
    vis = visible_history(events, runs).select("thread_id", "seq", "run_id", "event_type")
    totals = vis.groupBy("thread_id").agg(F.count(F.lit(1)).alias("total"))
    newest = top_per_group(vis, ["thread_id"], [F.col("seq").desc()], limit, "_rn")
    page = newest.join(totals, "thread_id")
    kept = F.least(F.col("total"), F.lit(limit))
    return page.select(
        "thread_id", (kept - F.col("_rn") + 1).cast("int").alias("position"), "seq", "run_id", "event_type",
        (F.col("total") > F.lit(limit)).alias("has_more"), "total",
    )


def history_records(events: DataFrame, runs: DataFrame, feedback: DataFrame) -> DataFrame:
    """One ordered record of enriched visible messages per thread."""
    rows = enrich_history(events, runs, feedback)
    role = (
        F.when(F.col("event_type") == HUMAN, F.lit("user"))
        .when(F.col("event_type") == AI, F.lit("assistant"))
        .when(F.col("event_type") == TOOL, F.lit("tool"))
    )
    item = F.struct(
        F.col("seq").alias("seq"), role.alias("role"),
        J.get(J.parse("content"), "$.content", "string").alias("content"),
        F.col("run_id").alias("run_id"), F.col("rating").cast("int").alias("rating"),
        F.col("duration_seconds").cast("bigint").alias("duration_seconds"),
    )
    return rows.groupBy("thread_id").agg(F.sort_array(F.collect_list(item)).alias("messages")).select(
        "thread_id", F.size("messages").cast("bigint").alias("message_count"), "messages"
    )


# ---------------------------------------------------------------- budgets and steps

def ai_calls(events: DataFrame) -> DataFrame:
    """Distinct AI response rows with parsed content and metadata variants."""
    return distinct_events(events.where(F.col("event_type") == AI)).select(
        "thread_id", "run_id", "seq", "created_at",
        J.parse("content").alias("_c"), J.parse("metadata").alias("_m"),
    )


def token_budget_flags(events: DataFrame, max_tokens: int = 200_000, warn: float = 0.8,
                       stop: float = 1.0) -> DataFrame:
    """Running token use per run, counting a repeated message id only by its increases."""
    calls = ai_calls(events).select(
        "run_id", "seq",
        F.coalesce(J.get(F.col("_c"), "$.id"), F.concat(F.lit("#"), F.col("seq").cast("string"))).alias("msg"),
        *usage_columns(F.col("_m")),
    ).repartition("run_id")
    prior = Window.partitionBy("run_id", "msg").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    deltas = calls.select(
        "run_id", "seq",
        *[F.greatest(F.col(c) - F.coalesce(F.max(c).over(prior), F.lit(0)), F.lit(0)).alias(f"d_{c}")
          for c in ("in_tokens", "out_tokens", "all_tokens")],
    )
    running = Window.partitionBy("run_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    used = deltas.select(
        "run_id", "seq",
        F.sum("d_in_tokens").over(running).cast("bigint").alias("used_input"),
        F.sum("d_out_tokens").over(running).cast("bigint").alias("used_output"),
        F.sum("d_all_tokens").over(running).cast("bigint").alias("used_total"),
    )
    fraction = F.greatest("used_input", "used_output", "used_total") / F.lit(float(max_tokens))
    leveled = used.withColumn("fraction", fraction).withColumn(
        "level",
        F.when(F.col("fraction") >= stop, F.lit("stop")).when(F.col("fraction") >= warn, F.lit("warn"))
        .otherwise(F.lit("ok")),
    )
    flagged_so_far = F.count_if(F.col("level") != "ok").over(running)
    return leveled.withColumn("warned", (F.col("level") != "ok") & (flagged_so_far == 1)).select(
        "run_id", "seq", "used_input", "used_output", "used_total", "fraction", "level", "warned"
    )


def attribute_tokens(events: DataFrame) -> DataFrame:
    """Label each AI step by what it did; steps and tokens per run and label."""
    calls = ai_calls(events)
    names = F.transform(J.get(F.col("_c"), "$.tool_calls", J.CALLS_TYPE), lambda t: t["name"])
    names = F.coalesce(names, F.array().cast("array<string>"))
    text = J.get(F.col("_c"), "$.content", "string")
    label = (
        F.when(F.array_contains(names, "write_todos"), F.lit("todo_update"))
        .when(F.array_contains(names, "task"), F.lit("subagent_dispatch"))
        .when(F.size(names) > 0, F.lit("tool_batch"))
        .when(F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"^\s+|\s+$", "")) > 0, F.lit("final_answer"))
        .otherwise(F.lit("thinking"))
    )
    u = usage_columns(F.col("_m"))
    steps = calls.select("run_id", label.alias("label"), *u)
    tokens = F.when(F.col("all_tokens") > 0, F.col("all_tokens")).otherwise(F.col("in_tokens") + F.col("out_tokens"))
    return steps.groupBy("run_id", "label").agg(
        F.count(F.lit(1)).alias("steps"), F.sum(tokens).cast("bigint").alias("tokens")
    )


def subagent_timeline(events: DataFrame, max_chars: int = 8192) -> DataFrame:
    """Start, step count, end and last text per delegated task."""
    rows = distinct_events(events.where(F.col("event_type").isin("subagent.start", "subagent.step", "subagent.end")))
    c = J.parse("content")
    parsed = rows.select(
        "run_id", "seq", "event_type", "created_at",
        F.when(J.is_object(c), J.get(c, "$.task_id", "string")).alias("task_id"),
        J.get(c, "$.text", "string").alias("text"),
    ).where(F.col("task_id").isNotNull() & (F.col("task_id") != ""))
    agg = parsed.groupBy("run_id", "task_id").agg(
        F.min(F.when(F.col("event_type") == "subagent.start", F.col("created_at"))).alias("started_at"),
        F.max(F.when(F.col("event_type") == "subagent.end", F.col("created_at"))).alias("ended_at"),
        F.count_if(F.col("event_type") == "subagent.step").alias("steps"),
        F.max_by("text", "seq").alias("_text"),
        F.count_if(F.col("event_type") == "subagent.end").alias("_ends"),
    )
    return agg.select(
        "run_id", "task_id", "started_at", "ended_at", "steps",
        F.substring("_text", 1, max_chars).alias("last_text"),
        F.coalesce(F.length("_text") > max_chars, F.lit(False)).alias("truncated"),
        (F.col("_ends") > 0).alias("complete"),
    )


# ---------------------------------------------------------------- rollups into runs

def call_usage(events: DataFrame) -> DataFrame:
    """Counted model calls: one row per (run, call id) with usage, caller and model."""
    calls = ai_calls(events).where(J.is_object(F.col("_m")))
    m, c = F.col("_m"), F.col("_c")
    model = J.get(c, "$.response_metadata.model_name", "string")
    parsed = calls.select(
        "thread_id", "run_id", "seq",
        F.coalesce(J.get(m, "$.llm_run_id", "string"), F.concat(F.lit("#"), F.col("seq").cast("string")))
        .alias("call_id"),
        J.get(m, "$.caller", "string").alias("caller"),
        F.when(model.isNull() | (model == ""), F.lit("unknown")).otherwise(model).alias("model"),
        *usage_columns(m),
        F.greatest(J.get(m, "$.usage.input_token_details.cache_read", "bigint"), F.lit(0)).alias("cache_read"),
    ).repartition("run_id")
    one = parsed.groupBy("run_id", "call_id").agg(
        F.min_by(F.struct("thread_id", "caller", "model", "in_tokens", "out_tokens", "all_tokens", "cache_read"),
                 "seq").alias("c")
    ).select("run_id", "c.*")
    total = F.when(F.col("all_tokens") == 0, F.col("in_tokens") + F.col("out_tokens")).otherwise(F.col("all_tokens"))
    return one.withColumn("all_tokens", total).where(F.col("all_tokens") != 0)


def run_usage_rollup(events: DataFrame) -> DataFrame:
    """Run counters rebuilt from the model calls of the event log."""
    calls = call_usage(events)
    caller = F.coalesce(F.col("caller"), F.lit(""))
    per_model = calls.groupBy("run_id", "model").agg(
        F.sum("in_tokens").alias("input_tokens"), F.sum("out_tokens").alias("output_tokens"),
        F.sum("all_tokens").alias("total_tokens"),
        F.when(F.max("cache_read") > 0, F.sum(F.coalesce("cache_read", F.lit(0)))).alias("cache_read_tokens"),
    )
    models = per_model.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "model",
            F.struct(
                F.col("input_tokens").cast("bigint").alias("input_tokens"),
                F.col("output_tokens").cast("bigint").alias("output_tokens"),
                F.col("total_tokens").cast("bigint").alias("total_tokens"),
                F.col("cache_read_tokens").cast("bigint").alias("cache_read_tokens"),
            ),
        ))).alias("token_usage_by_model")
    )
    sums = calls.groupBy("run_id").agg(
        F.any_value("thread_id").alias("thread_id"),
        F.sum("in_tokens").cast("bigint").alias("total_input_tokens"),
        F.sum("out_tokens").cast("bigint").alias("total_output_tokens"),
        F.sum("all_tokens").cast("bigint").alias("total_tokens"),
        F.count(F.lit(1)).alias("llm_call_count"),
        F.sum(F.when(~caller.startswith("subagent:") & ~caller.startswith("middleware:"), F.col("all_tokens"))
              .otherwise(0)).cast("bigint").alias("lead_agent_tokens"),
        F.sum(F.when(caller.startswith("subagent:"), F.col("all_tokens")).otherwise(0)).cast("bigint")
        .alias("subagent_tokens"),
        F.sum(F.when(caller.startswith("middleware:"), F.col("all_tokens")).otherwise(0)).cast("bigint")
        .alias("middleware_tokens"),
    )
    return sums.join(models, "run_id").select(
        "run_id", "thread_id", "total_input_tokens", "total_output_tokens", "total_tokens", "llm_call_count",
        "lead_agent_tokens", "subagent_tokens", "middleware_tokens", "token_usage_by_model",
    )


COUNTER_COLUMNS = ("total_input_tokens", "total_output_tokens", "total_tokens", "llm_call_count",
                   "lead_agent_tokens", "subagent_tokens", "middleware_tokens", "token_usage_by_model")


def upsert_counters(runs: DataFrame, rollup: DataFrame) -> DataFrame:
    """Runs with counters replaced by the rollup where it has a row; others unchanged."""
    r = rollup.select("run_id", *[F.col(c).alias(f"_new_{c}") for c in COUNTER_COLUMNS])
    joined = runs.join(r, "run_id", "left")
    has = F.col(f"_new_{COUNTER_COLUMNS[0]}").isNotNull()
    out = [F.when(has, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in COUNTER_COLUMNS else F.col(c)
           for c in runs.columns]
    return joined.select(*out)


def reconcile_run_status(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Active or interrupted runs whose log shows an end: their corrected status."""
    ends = events.where(F.col("event_type").isin("run.end", "run.error")).groupBy("run_id").agg(
        F.max_by(F.struct("event_type", "created_at"), "seq").alias("_last")
    )
    cands = runs.where(F.col("status").isin("pending", "running", "interrupted")).select(
        "run_id", "thread_id", F.col("status").alias("old_status")
    )
    return cands.join(ends, "run_id").select(
        "run_id", "thread_id", "old_status",
        F.when(F.col("_last.event_type") == "run.end", F.lit("success")).otherwise(F.lit("error")).alias("new_status"),
        F.col("_last.created_at").alias("ended_at"),
    )


def apply_status(runs: DataFrame, changes: DataFrame) -> DataFrame:
    ch = changes.select("run_id", F.col("new_status").alias("_new_status"))
    joined = runs.join(ch, "run_id", "left")
    return joined.select(*[F.coalesce("_new_status", "status").alias("status") if c == "status" else F.col(c)
                           for c in runs.columns])


# ---------------------------------------------------------------- edits of the log

def purge_threads(events: DataFrame, owner: str, threads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(removed counts per thread, surviving rows) for deleting ``owner``'s rows in ``threads``."""
    target = threads.select("thread_id").distinct().withColumn("_purge", F.lit(True))
    flagged = events.join(target, "thread_id", "left")
    removed_row = F.coalesce(F.col("_purge"), F.lit(False)) & (F.col("user_id") == F.lit(owner))
    counts = flagged.where(removed_row).groupBy("thread_id").agg(F.count(F.lit(1)).alias("removed"))
    survivors = flagged.where(~F.coalesce(removed_row, F.lit(False))).select(*events.columns)
    return counts, survivors


def utf8_prefix(text: Column, max_bytes: int) -> Column:
    """The longest prefix of ``text`` of at most ``max_bytes`` UTF-8 bytes, cut at a whole character."""
    b = text.cast("binary")

    def is_start(pos: int) -> Column:
        byte = F.conv(F.hex(F.substring(b, pos, 1)), 16, 10).cast("int")
        return F.coalesce(byte.isNull() | (F.lit(0xC0).bitwiseAND(byte) != 0x80), F.lit(True))

    cut = (
        F.when(is_start(max_bytes + 1), F.lit(max_bytes))
        .when(is_start(max_bytes), F.lit(max_bytes - 1))
        .when(is_start(max_bytes - 1), F.lit(max_bytes - 2))
        .otherwise(F.lit(max_bytes - 3))
    )
    return F.decode(F.substring(b, F.lit(1), cut), "UTF-8")


def append_batch(log: DataFrame, batch: DataFrame, max_trace_bytes: int = 10240) -> DataFrame:
    """New rows for ``batch`` with ``seq`` continuing each thread's maximum in ``log``.

    ``batch`` carries an ``order_key`` struct giving the append order within a thread.
    Trace content over ``max_trace_bytes`` is cut at a whole character.
    """
    maxima = log.groupBy("thread_id").agg(F.max("seq").alias("_base"))
    numbered = batch.withColumn(
        "_n", F.row_number().over(Window.partitionBy("thread_id").orderBy("order_key"))
    ).join(maxima, "thread_id", "left")
    nbytes = F.octet_length("content")
    over = (F.col("category") == "trace") & (nbytes > max_trace_bytes)
    return numbered.select(
        "thread_id",
        (F.coalesce("_base", F.lit(0)) + F.col("_n")).cast("bigint").alias("seq"),
        "run_id", "user_id", "event_type", "category",
        F.when(over, utf8_prefix(F.col("content"), max_trace_bytes)).otherwise(F.col("content")).alias("content"),
        "metadata",
        F.when(over, nbytes).cast("bigint").alias("original_bytes"),
        "created_at",
    )


def log_as_of(events: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split a log into rows before ``cutoff`` and a batch of later rows to re-append."""
    c = F.lit(cutoff).cast("timestamp")
    existing = events.where(F.col("created_at") < c)
    batch = events.where(~(F.col("created_at") < c)).withColumn(
        "order_key", F.struct("created_at", F.col("seq").alias("orig_seq"))
    ).drop("seq")
    return existing, batch


# ---------------------------------------------------------------- tool calls in the log

def _logged_calls(events: DataFrame) -> DataFrame:
    """Every tool call of the agents' responses: the event's columns, position, id and tool name."""
    content = J.parse("content")
    calls = F.when(J.is_object(content), J.get(content, "$.tool_calls", "array<variant>"))
    return events.where(F.col("event_type") == AI).select("*", F.posexplode(calls).alias("position", "_call")).select(
        *events.columns, "position", J.get(F.col("_call"), "$.id").alias("call_id"), J.get(F.col("_call"), "$.name").alias("tool")
    )


def tool_reliability(events: DataFrame) -> DataFrame:
    """Per tool: calls, unanswered and failed ones, failure_rate among the answered, and threads that called it.

    A call is known by thread, run and id; of repeats the first counts, and so does the first result. Calls
    without an id and results without a call are ignored; tools without a name are ``unknown``.
    """
    key = ["thread_id", "run_id", "call_id"]
    calls = _logged_calls(events).where("call_id != ''").groupBy(*key).agg(
        F.min_by(F.struct("tool"), F.struct("seq", "position")).alias("_first"))
    content = J.parse("content")
    results = events.where((F.col("event_type") == TOOL) & J.is_object(content)).select(
        "thread_id", "run_id", J.get(content, "$.tool_call_id").alias("call_id"), "seq", J.get(content, "$.status").alias("status"))
    answers = results.where("call_id != ''").groupBy(*key).agg(F.min_by(F.struct("status"), "seq").alias("_answer"))
    c, a = calls.alias("c"), answers.alias("a")
    both = c.join(a, [F.col(f"c.{k}").eqNullSafe(F.col(f"a.{k}")) for k in key], "left")
    failed = F.count_if(F.col("_answer.status") == "error")
    tools = both.groupBy(F.coalesce(F.nullif("_first.tool", F.lit("")), F.lit("unknown")).alias("tool"), F.col("c.thread_id").alias("thread_id")).agg(
        F.count("*").alias("calls"), F.count_if(F.col("_answer").isNull()).alias("unanswered"), failed.alias("failed"))
    totals = tools.groupBy("tool").agg(*[F.sum(n).alias(n) for n in ("calls", "unanswered", "failed")], F.count("thread_id").alias("threads"))
    return totals.select("tool", "calls", "unanswered", "failed",
                         F.expr("try_divide(failed, calls - unanswered)").alias("failure_rate"), "threads")


#: Tools that an agent's role may use (None: all) and those it is denied.
TOOL_POLICIES: dict[str, tuple[tuple[str, ...] | None, tuple[str, ...]]] = {
    "subagent:bash": (("bash", "ls", "read_file", "write_file", "str_replace"), ("task", "ask_clarification", "present_files")),
    "subagent:general-purpose": (None, ("task", "ask_clarification", "present_files")),
}


def policy_violations(events: DataFrame, policies: dict[str, tuple[tuple[str, ...] | None, tuple[str, ...]]] = TOOL_POLICIES) -> DataFrame:
    """Tool calls that the policy of the caller's role forbids, with the reason.

    ``denied`` outranks ``not_allowed``; a caller without a role may call nothing (``no_role``), a role without a
    policy everything. Verbatim repeats of an event count once.
    """
    meta = J.parse("metadata")
    role = F.when(J.is_object(meta), F.nullif(J.get(meta, "$.caller"), F.lit("")))
    calls = _logged_calls(distinct_events(events)).withColumn("role", role)
    reason, name = F.when(F.col("role").isNull(), "no_role"), F.coalesce("tool", F.lit(""))
    for known, (allowed, denied) in policies.items():
        reason = reason.when((F.col("role") == known) & name.isin(*denied) & (name != ""), "denied")
        if allowed is not None:
            reason = reason.when((F.col("role") == known) & (~name.isin(*allowed) | (name == "")), "not_allowed")
    return calls.select("thread_id", "seq", F.col("position").cast("int"), "run_id", "role", "tool", reason.alias("reason")).where("reason is not null")
