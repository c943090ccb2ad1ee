"""Jobs over the run event log, feedback and thread tables under ``root``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.operators import chains, events as ev, failures, feedback as fb, histories, threads as th
from quarry.sources.run_files import read_run_files
from quarry.sources.tables import read_table, write_output

SERVICE_USER = "9f3e2c7a-41d8-4b6e-a0c5-hotsvc000001"
APPEND_CUTOFF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, name)


def visible_history(spark: SparkSession, root: str) -> DataFrame:
    """Message events each thread shows."""
    return ev.visible_history(_t(spark, root, "run_events"), _t(spark, root, "runs")).select(
        "thread_id", "seq", "run_id", "event_type", "content", "metadata", "created_at")


def enrich_history(spark: SparkSession, root: str) -> DataFrame:
    """Visible messages with run durations and the owner's feedback."""
    return ev.enrich_history(_t(spark, root, "run_events"), _t(spark, root, "runs"),
                             _t(spark, root, "feedback")).select(
        "thread_id", "seq", "run_id", "event_type", "duration_seconds", "rating", "feedback_id")


def latest_message_page(spark: SparkSession, root: str) -> DataFrame:
    """The newest page of 50 visible messages of every thread."""
    return ev.latest_message_page(_t(spark, root, "run_events"), _t(spark, root, "runs"), 50)


def tool_reliability_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each tool is called, fails or never answers."""
    return ev.tool_reliability(_t(spark, root, "run_events"))


def policy_violations(spark: SparkSession, root: str) -> DataFrame:
    """Tool calls that the policy of the caller's role forbids."""
    return ev.policy_violations(_t(spark, root, "run_events"))


def history_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page of 50 visible messages of every thread, backwards and forwards, with its cursor."""
    return histories.history_pages(ev.visible_history(_t(spark, root, "run_events"), _t(spark, root, "runs")), 50)


def import_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import an event log kept as JSON Lines files into one event table; broken lines are written beside it."""
    session.configure(spark)
    events, broken = read_run_files(spark, folder)
    write_output(spark, broken, "import_run_files", "broken")
    return write_output(spark, events, "import_run_files", "events")


def thread_history_export(spark: SparkSession, root: str) -> DataFrame:
    """One ordered JSON record per thread of its enriched visible history, written to an export folder."""
    records = ev.history_records(_t(spark, root, "run_events"), _t(spark, root, "runs"), _t(spark, root, "feedback"))
    path = session.new_output(spark, "thread_history_export", "records")
    records.write.mode("errorifexists").json(path)
    schema = records.schema
    return spark.read.schema(schema).json(path)


def token_budget_flags(spark: SparkSession, root: str) -> DataFrame:
    """Running token use per run with warning and stop points."""
    return ev.token_budget_flags(_t(spark, root, "run_events"), 200_000, 0.8, 1.0)


def subagent_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Start, steps and end per delegated task."""
    return ev.subagent_timeline(_t(spark, root, "run_events"), 8192)


def attribute_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Steps and tokens per run and step label."""
    return ev.attribute_tokens(_t(spark, root, "run_events"))


def run_usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Run counters rebuilt from the event log, upserted into a new runs snapshot."""
    rollup = write_output(spark, ev.run_usage_rollup(_t(spark, root, "run_events")), "run_usage_rollup", "rollup")
    write_output(spark, ev.upsert_counters(_t(spark, root, "runs"), rollup), "run_usage_rollup", "runs")
    return rollup


def reconcile_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Finish runs still marked active whose log shows an end; write the corrected runs table."""
    runs = _t(spark, root, "runs")
    changes = write_output(spark, ev.reconcile_run_status(runs, _t(spark, root, "run_events")),
                           "reconcile_run_status", "changes")
    write_output(spark, ev.apply_status(runs, changes), "reconcile_run_status", "runs")
    return changes


def purge_thread_events(spark: SparkSession, root: str) -> DataFrame:
    """Delete the service user's events in threads where a tool call was unauthorized."""
    events = _t(spark, root, "run_events")
    targets = events.where(
        (F.col("user_id") == SERVICE_USER) & (F.col("event_type") == ev.TOOL)
        & F.contains(F.col("content"), F.lit("Unauthorized"))
    ).select("thread_id").distinct()
    counts, survivors = ev.purge_threads(events, SERVICE_USER, targets)
    write_output(spark, survivors, "purge_thread_events", "run_events")
    return counts


def append_events(spark: SparkSession, root: str) -> DataFrame:
    """Re-append the log's rows from March on as a new batch, continuing sequence numbers."""
    existing, batch = ev.log_as_of(_t(spark, root, "run_events"), APPEND_CUTOFF)
    appended = write_output(spark, ev.append_batch(existing, batch, 10240), "append_events", "appended")
    return appended.select("thread_id", "seq", "run_id", "event_type", "content", "original_bytes", "created_at")


def feedback_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keep the latest valid rating per thread, run and user; write rejects and the new snapshot."""
    feedback = _t(spark, root, "feedback")
    write_output(spark, fb.rejected_feedback(feedback), "feedback_upsert", "rejects")
    return write_output(spark, fb.kept_feedback(feedback), "feedback_upsert", "feedback")


def feedback_stats(spark: SparkSession, root: str) -> DataFrame:
    """Kept ratings per run."""
    return fb.feedback_stats(_t(spark, root, "feedback"))


def follow_up_chains(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth and status of each run's follow-up chain."""
    out = chains.resolve_chains(_t(spark, root, "runs"), "run_id", "follow_up_to_run_id")
    return out.select("run_id", F.col("root_run_id"), "depth", "status")


def search_threads(spark: SparkSession, root: str) -> DataFrame:
    """The service user's threads with metadata priority 2, newest first."""
    return th.search_threads(_t(spark, root, "threads"), SERVICE_USER, {"priority": 2}, None, 100, 0)


def chart_data(spark: SparkSession, root: str) -> DataFrame:
    """Funnel, flow, overlap, word and tree chart inputs."""
    return th.chart_data(_t(spark, root, "runs"), _t(spark, root, "run_events"))


def classify_run_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failure class, retry flag and safety stops of run errors and model failures."""
    return failures.classify_run_failures(_t(spark, root, "runs"), _t(spark, root, "run_events"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL of what some jobs return, over views named like the tables; used by the tests.

FEEDBACK_UPSERT_SQL = """
SELECT thread_id, run_id, user_id, feedback_id, message_id, rating, comment, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY thread_id, run_id, user_id
                                   ORDER BY created_at DESC, feedback_id DESC) AS rn
      FROM feedback WHERE rating IN (1, -1) AND user_id IS NOT NULL)
WHERE rn = 1
"""

FEEDBACK_STATS_SQL = f"""
SELECT run_id, COUNT(*) AS total, COUNT(*) FILTER (WHERE rating = 1) AS positive,
       COUNT(*) FILTER (WHERE rating = -1) AS negative
FROM ({FEEDBACK_UPSERT_SQL}) GROUP BY run_id
"""

PURGE_THREAD_EVENTS_SQL = f"""
WITH targets AS (
  SELECT DISTINCT thread_id FROM run_events
  WHERE user_id = '{SERVICE_USER}' AND event_type = 'llm.tool.result' AND contains(content, 'Unauthorized'))
SELECT thread_id, count(*) AS removed
FROM run_events
WHERE user_id = '{SERVICE_USER}' AND thread_id IN (SELECT thread_id FROM targets)
GROUP BY thread_id
"""

VISIBLE_HISTORY_SQL = """
WITH ev AS (SELECT DISTINCT ON (thread_id, seq) *, CASE WHEN json_valid(metadata) THEN metadata END AS mj
            FROM run_events WHERE category = 'message'),
rj AS (SELECT thread_id, CASE WHEN json_valid(metadata_json) THEN metadata_json END AS mj FROM runs
       WHERE status = 'success'),
regen AS (SELECT DISTINCT thread_id, json_extract_string(mj, '$.regenerate_from_run_id') AS replaced FROM rj
          WHERE json_type(mj, '$.regenerate_from_run_id') = 'VARCHAR'
            AND json_extract_string(mj, '$.regenerate_from_run_id') <> '')
SELECT thread_id, seq, run_id, event_type, content, metadata, created_at
FROM ev
WHERE NOT coalesce(json_type(mj, '$.caller') = 'VARCHAR'
                   AND starts_with(json_extract_string(mj, '$.caller'), 'middleware:'), false)
  AND NOT EXISTS (SELECT 1 FROM regen g WHERE g.thread_id = ev.thread_id AND g.replaced = ev.run_id)
"""

LATEST_MESSAGE_PAGE_SQL = f"""
WITH v AS ({VISIBLE_HISTORY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY seq DESC) AS back,
             count(*) OVER (PARTITION BY thread_id) AS total FROM v)
SELECT thread_id, CAST(row_number() OVER (PARTITION BY thread_id ORDER BY seq) AS INTEGER) AS position, seq, run_id,
       event_type, total > 50 AS has_more, total
FROM r WHERE back <= 50
"""

HISTORY_PAGES_SQL = f"""
WITH v AS ({VISIBLE_HISTORY_SQL}),
r AS (SELECT thread_id, seq, d.direction, count(*) OVER w AS total,
             row_number() OVER (PARTITION BY thread_id, d.direction ORDER BY CASE d.direction WHEN 'before' THEN -seq ELSE seq END) - 1 AS place
      FROM v, (VALUES ('before'), ('after')) d(direction) WINDOW w AS (PARTITION BY thread_id, d.direction)),
p AS (SELECT thread_id, direction, place // 50 + 1 AS page, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS messages,
             any_value(total) AS total FROM r GROUP BY ALL)
SELECT thread_id, direction, page, first_seq, last_seq, messages,
       CASE WHEN page * 50 < total THEN CASE direction WHEN 'before' THEN first_seq ELSE last_seq END END AS next_cursor
FROM p
"""

RECONCILE_RUN_STATUS_SQL = """
WITH ends AS (SELECT DISTINCT ON (thread_id, seq) run_id, seq, event_type, created_at FROM run_events
              WHERE event_type IN ('run.end', 'run.error')),
last AS (SELECT run_id, arg_max({'t': event_type, 'at': created_at}, seq) AS l FROM ends GROUP BY run_id)
SELECT r.run_id, r.thread_id, r.status AS old_status,
       CASE WHEN l.t = 'run.end' THEN 'success' ELSE 'error' END AS new_status, l.at AS ended_at
FROM runs r JOIN last USING (run_id)
WHERE r.status IN ('pending', 'running', 'interrupted')
"""

FOLLOW_UP_CHAINS_SQL = """
WITH RECURSIVE walk(start, cur, depth, path) AS (
  SELECT run_id, run_id, 0, [run_id] FROM runs
  UNION ALL
  SELECT w.start, n.run_id, w.depth + 1, list_append(w.path, n.run_id)
  FROM walk w JOIN runs r ON r.run_id = w.cur JOIN runs n ON n.run_id = r.follow_up_to_run_id
  WHERE NOT list_contains(w.path, n.run_id)),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start),
s AS (SELECT last.*, r.follow_up_to_run_id AS p, (SELECT count(*) FROM runs x WHERE x.run_id = r.follow_up_to_run_id) AS pe
      FROM last JOIN runs r ON r.run_id = last.cur)
SELECT start AS run_id,
       CASE WHEN p IS NULL OR pe = 0 THEN cur END AS root_run_id,
       CASE WHEN p IS NULL OR pe = 0 THEN CAST(depth AS BIGINT) END AS depth,
       CASE WHEN p IS NULL THEN 'ok' WHEN pe = 0 THEN 'broken' ELSE 'cycle' END AS status
FROM s
"""

RUN_USAGE_COUNTERS_SQL = """
WITH ev AS (SELECT DISTINCT ON (thread_id, seq) run_id, thread_id, seq,
                   CASE WHEN json_valid(metadata) THEN metadata END AS metadata
            FROM run_events WHERE event_type = 'llm.ai.response'),
ai AS (SELECT * FROM ev WHERE json_type(metadata) = 'OBJECT'),
c AS (SELECT run_id, thread_id, seq,
             coalesce(json_extract_string(metadata, '$.llm_run_id'), '#' || seq) AS call_id,
             json_extract_string(metadata, '$.caller') AS caller,
             coalesce(TRY_CAST(json_extract(metadata, '$.usage.input_tokens') AS BIGINT), 0) AS i,
             coalesce(TRY_CAST(json_extract(metadata, '$.usage.output_tokens') AS BIGINT), 0) AS o,
             coalesce(TRY_CAST(json_extract(metadata, '$.usage.total_tokens') AS BIGINT), 0) AS t
      FROM ai),
one AS (SELECT run_id, call_id, arg_min({'thread_id': thread_id, 'caller': caller, 'i': i, 'o': o,
                                        't': CASE WHEN t = 0 THEN i + o ELSE t END}, seq) AS c
        FROM c GROUP BY 1, 2),
k AS (SELECT run_id, c.* FROM one WHERE c.t <> 0)
SELECT run_id, any_value(thread_id) AS thread_id, CAST(sum(i) AS BIGINT) AS total_input_tokens,
       CAST(sum(o) AS BIGINT) AS total_output_tokens, CAST(sum(t) AS BIGINT) AS total_tokens, count(*) AS llm_call_count,
       CAST(sum(CASE WHEN NOT starts_with(coalesce(caller, ''), 'subagent:')
                      AND NOT starts_with(coalesce(caller, ''), 'middleware:') THEN t ELSE 0 END) AS BIGINT)
         AS lead_agent_tokens,
       CAST(sum(CASE WHEN starts_with(coalesce(caller, ''), 'subagent:') THEN t ELSE 0 END) AS BIGINT) AS subagent_tokens,
       CAST(sum(CASE WHEN starts_with(coalesce(caller, ''), 'middleware:') THEN t ELSE 0 END) AS BIGINT)
         AS middleware_tokens
FROM k GROUP BY run_id
"""

TOKEN_BUDGET_FLAGS_SQL = """
WITH ev AS (SELECT DISTINCT ON (thread_id, seq) run_id, seq,
                   CASE WHEN json_valid(content) THEN content END AS cj,
                   CASE WHEN json_valid(metadata) THEN metadata END AS mj
            FROM run_events WHERE event_type = 'llm.ai.response'),
c AS (SELECT run_id, seq, coalesce(json_extract_string(cj, '$.id'), '#' || seq) AS msg,
             coalesce(TRY_CAST(json_extract(mj, '$.usage.input_tokens') AS BIGINT), 0) AS i,
             coalesce(TRY_CAST(json_extract(mj, '$.usage.output_tokens') AS BIGINT), 0) AS o,
             coalesce(TRY_CAST(json_extract(mj, '$.usage.total_tokens') AS BIGINT), 0) AS t
      FROM ev),
d AS (SELECT run_id, seq,
             greatest(i - coalesce(max(i) OVER w, 0), 0) AS di, greatest(o - coalesce(max(o) OVER w, 0), 0) AS do_,
             greatest(t - coalesce(max(t) OVER w, 0), 0) AS dt
      FROM c WINDOW w AS (PARTITION BY run_id, msg ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
u AS (SELECT run_id, seq,
             CAST(sum(di) OVER r AS BIGINT) AS used_input, CAST(sum(do_) OVER r AS BIGINT) AS used_output,
             CAST(sum(dt) OVER r AS BIGINT) AS used_total
      FROM d WINDOW r AS (PARTITION BY run_id ORDER BY seq ROWS UNBOUNDED PRECEDING)),
f AS (SELECT *, greatest(used_input, used_output, used_total) / 200000.0 AS fraction FROM u)
SELECT run_id, seq, used_input, used_output, used_total, fraction,
       CASE WHEN fraction >= 1.0 THEN 'stop' WHEN fraction >= 0.8 THEN 'warn' ELSE 'ok' END AS level,
       fraction >= 0.8 AND seq = min(CASE WHEN fraction >= 0.8 THEN seq END) OVER (PARTITION BY run_id) AS warned
FROM f
"""

SUBAGENT_TIMELINE_SQL = """
WITH ev AS (SELECT DISTINCT ON (thread_id, seq) run_id, seq, event_type, created_at,
                   CASE WHEN json_valid(content) THEN content END AS cj
            FROM run_events WHERE event_type IN ('subagent.start', 'subagent.step', 'subagent.end')),
r AS (SELECT run_id, seq, event_type, created_at, json_extract_string(cj, '$.task_id') AS task_id,
             json_extract_string(cj, '$.text') AS text
      FROM ev WHERE json_type(cj) = 'OBJECT' AND coalesce(json_extract_string(cj, '$.task_id'), '') <> ''),
g AS (SELECT run_id, task_id, min(created_at) FILTER (WHERE event_type = 'subagent.start') AS started_at,
             max(created_at) FILTER (WHERE event_type = 'subagent.end') AS ended_at,
             count(*) FILTER (WHERE event_type = 'subagent.step') AS steps, arg_max(text, seq) AS t,
             bool_or(event_type = 'subagent.end') AS complete
      FROM r GROUP BY 1, 2)
SELECT run_id, task_id, started_at, ended_at, steps, substring(t, 1, 8192) AS last_text,
       coalesce(length(t) > 8192, false) AS truncated, complete
FROM g
"""

ATTRIBUTE_TOKENS_SQL = """
WITH ev AS (SELECT DISTINCT ON (thread_id, seq) run_id,
                   CASE WHEN json_valid(content) THEN content END AS cj,
                   CASE WHEN json_valid(metadata) THEN metadata END AS mj
            FROM run_events WHERE event_type = 'llm.ai.response'),
s AS (SELECT run_id,
             json_extract_string(cj, '$.tool_calls[*].name') AS names,
             json_extract_string(cj, '$.content') AS text,
             coalesce(TRY_CAST(json_extract(mj, '$.usage.total_tokens') AS BIGINT), 0) AS t,
             coalesce(TRY_CAST(json_extract(mj, '$.usage.input_tokens') AS BIGINT), 0)
             + coalesce(TRY_CAST(json_extract(mj, '$.usage.output_tokens') AS BIGINT), 0) AS io
      FROM ev),
l AS (SELECT run_id,
             CASE WHEN list_contains(names, 'write_todos') THEN 'todo_update'
                  WHEN list_contains(names, 'task') THEN 'subagent_dispatch'
                  WHEN coalesce(len(names), 0) > 0 THEN 'tool_batch'
                  WHEN regexp_replace(coalesce(text, ''), '^\\s+|\\s+$', '', 'g') <> '' THEN 'final_answer'
                  ELSE 'thinking' END AS label,
             CASE WHEN t = 0 THEN io ELSE t END AS tokens
      FROM s)
SELECT run_id, label, count(*) AS steps, CAST(sum(tokens) AS BIGINT) AS tokens FROM l GROUP BY 1, 2
"""

ENRICH_HISTORY_SQL = f"""
WITH v AS ({VISIBLE_HISTORY_SQL}),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY thread_id, run_id, user_id
                                                     ORDER BY created_at DESC, feedback_id DESC) AS rn
                        FROM feedback WHERE rating IN (1, -1) AND user_id IS NOT NULL) WHERE rn = 1),
lastai AS (SELECT run_id, max(seq) AS seq FROM v WHERE event_type = 'llm.ai.response' GROUP BY run_id)
SELECT v.thread_id, v.seq, v.run_id, v.event_type,
       CASE WHEN v.event_type = 'llm.ai.response'
            THEN CAST(trunc((epoch_us(r.updated_at) - epoch_us(r.created_at)) / 1e6) AS BIGINT) END AS duration_seconds,
       k.rating, k.feedback_id
FROM v LEFT JOIN runs r ON r.run_id = v.run_id
LEFT JOIN lastai l ON l.run_id = v.run_id AND l.seq = v.seq AND v.event_type = 'llm.ai.response'
LEFT JOIN kept k ON l.seq IS NOT NULL AND k.thread_id = v.thread_id AND k.run_id = v.run_id AND k.user_id = r.user_id
"""

SEARCH_THREADS_SQL = f"""
WITH t AS (SELECT *, CASE WHEN json_valid(metadata_json) THEN metadata_json END AS mj FROM threads
           WHERE user_id = '{SERVICE_USER}'),
m AS (SELECT * FROM t WHERE json_type(mj) = 'OBJECT'
        AND json_type(mj, '$.priority') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(mj, '$.priority') AS BIGINT) = 2)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY updated_at DESC, thread_id DESC) AS position, thread_id, display_name, updated_at
  FROM m) WHERE position <= 100
"""
