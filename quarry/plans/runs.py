"""Run analytics jobs over ``<root>/runs``, ``threads`` and ``model_prices``.

Each job takes ``(spark, root)``: the session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import session
from quarry.operators import runs as ops
from quarry.sources.tables import read_table, write_output

AS_OF = "2026-04-01T00:00:00Z"
DAYS = 14
OFFSET_MINUTES = 0


def _runs(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, "runs")


def run_costs(spark: SparkSession, root: str) -> DataFrame:
    """Estimated spend of every run."""
    return ops.run_costs(_runs(spark, root), read_table(spark, root, "model_prices"))


def usage_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, cache reads, runs and cost per model over the last 14 days."""
    return ops.usage_by_model(_runs(spark, root), read_table(spark, root, "model_prices"), AS_OF, DAYS, OFFSET_MINUTES)


def daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Runs, tokens and cost per day over the last 14 days (not written)."""
    return ops.daily_usage(_runs(spark, root), read_table(spark, root, "model_prices"), AS_OF, DAYS, OFFSET_MINUTES)


def console_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """The usage console: per-run costs, per-model usage and the daily table, all written.

    Returns the daily table as read back from its written snapshot.
    """
    runs = _runs(spark, root)
    prices = read_table(spark, root, "model_prices")
    write_output(spark, ops.run_costs(runs, prices), "console_usage_report", "run_costs")
    write_output(spark, ops.usage_by_model(runs, prices, AS_OF, DAYS, OFFSET_MINUTES),
                 "console_usage_report", "usage_by_model")
    return write_output(spark, ops.daily_usage(runs, prices, AS_OF, DAYS, OFFSET_MINUTES).coalesce(1),
                        "console_usage_report", "daily")


def user_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Runs, active and failed runs, threads, tokens and cost per user."""
    return ops.user_run_stats(_runs(spark, root), read_table(spark, root, "threads"),
                              read_table(spark, root, "model_prices"))


def model_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Models compared by success, speed, ratings and cost."""
    return ops.model_scorecard(_runs(spark, root), read_table(spark, root, "feedback"), read_table(spark, root, "model_prices"))


def recurring_errors(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs grouped by what their error says."""
    return ops.recurring_errors(_runs(spark, root))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users come back in the weeks after their first run."""
    return ops.user_retention(_runs(spark, root))


def thread_usage(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of each thread's finished runs, by model."""
    return ops.thread_usage(_runs(spark, root), include_active=False)


def list_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every user's runs newest first, numbered for paging."""
    return ops.list_runs(_runs(spark, root), read_table(spark, root, "threads"),
                         read_table(spark, root, "model_prices"), AS_OF)


def duplicate_active_runs(spark: SparkSession, root: str) -> DataFrame:
    """Active runs superseded by a newer active run of the same thread."""
    return ops.duplicate_active_runs(_runs(spark, root))


def stale_active_runs(spark: SparkSession, root: str) -> DataFrame:
    """Active runs whose lease is missing or expired."""
    return ops.stale_active_runs(_runs(spark, root), AS_OF, 10)


def top_users_by_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The ten heaviest users by tokens."""
    return ops.top_users_by_tokens(_runs(spark, root), 10)


def monthly_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Token statistics by month and status."""
    return ops.monthly_run_summary(_runs(spark, root))


def status_by_model_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Run counts by model and status."""
    return ops.status_by_model_pivot(_runs(spark, root))


def run_token_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram and box-plot statistics of run tokens by status."""
    return ops.run_token_distribution(_runs(spark, root), 10)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what some jobs return, over views named like the tables.
# The tests run them in DuckDB and compare them with the Spark results.

TOP_USERS_BY_TOKENS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tokens DESC, user_id) AS INTEGER) AS rank, user_id, tokens, runs
FROM (SELECT user_id, CAST(SUM(COALESCE(total_tokens, 0)) AS BIGINT) AS tokens, COUNT(*) AS runs
      FROM runs WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY tokens DESC, user_id
LIMIT 10
"""

MONTHLY_RUN_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, status, COUNT(*) AS runs,
       CAST(SUM(total_tokens) AS BIGINT) AS sum_tokens, AVG(total_tokens) AS avg_tokens,
       MIN(total_tokens) AS min_tokens, MAX(total_tokens) AS max_tokens
FROM runs GROUP BY 1, 2
"""

STATUS_BY_MODEL_PIVOT_SQL = """
SELECT model_name,
       NULLIF(COUNT(*) FILTER (WHERE status = 'pending'), 0) AS pending,
       NULLIF(COUNT(*) FILTER (WHERE status = 'running'), 0) AS running,
       NULLIF(COUNT(*) FILTER (WHERE status = 'success'), 0) AS success,
       NULLIF(COUNT(*) FILTER (WHERE status = 'error'), 0) AS error,
       NULLIF(COUNT(*) FILTER (WHERE status = 'timeout'), 0) AS timeout,
       NULLIF(COUNT(*) FILTER (WHERE status = 'interrupted'), 0) AS interrupted,
       CAST(SUM(total_tokens) AS BIGINT) AS total_tokens
FROM runs GROUP BY model_name
"""

DUPLICATE_ACTIVE_RUNS_SQL = """
WITH active AS (SELECT run_id, thread_id, created_at FROM runs WHERE status IN ('pending', 'running')),
newest AS (SELECT thread_id, arg_max(run_id, (created_at, run_id)) AS newer_run_id FROM active GROUP BY thread_id)
SELECT a.run_id, a.thread_id, a.created_at, n.newer_run_id
FROM active a JOIN newest n USING (thread_id)
WHERE a.run_id <> n.newer_run_id
"""

STALE_ACTIVE_RUNS_SQL = """
SELECT run_id, thread_id, status, owner_worker_id,
       CASE WHEN lease_expires_at IS NULL THEN 'missing' ELSE 'expired' END AS lease_state,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(lease_expires_at)) / 1e6) AS BIGINT)
         AS overdue_seconds
FROM runs
WHERE status IN ('pending', 'running')
  AND (lease_expires_at IS NULL OR lease_expires_at < TIMESTAMPTZ '2026-03-31 23:59:50+00')
"""

# Price of a name: rows answering it as written, else its lower case; the cheapest (input, output, hit) wins.
_PRICES_SQL = """
p AS (SELECT coalesce(input_per_million, 0) AS i, coalesce(output_per_million, 0) AS o,
             coalesce(input_cache_hit_per_million, input_per_million, 0) AS h, model, provider_model_id
      FROM model_prices WHERE coalesce(input_per_million, 0) > 0 OR coalesce(output_per_million, 0) > 0),
n AS (SELECT DISTINCT name, i, o, h FROM (
        SELECT model AS name, i, o, h FROM p UNION ALL SELECT provider_model_id, i, o, h FROM p
        UNION ALL SELECT lower(model), i, o, h FROM p UNION ALL SELECT lower(provider_model_id), i, o, h FROM p)
      WHERE name IS NOT NULL),
lk AS (SELECT name, min({'i': i, 'o': o, 'h': h}) AS pr FROM n GROUP BY name)
"""

_RUN_COSTS_BODY_SQL = """
e AS (SELECT run_id, unnest(map_keys(token_usage_by_model)) AS k, unnest(map_values(token_usage_by_model)) AS v
      FROM runs WHERE token_usage_by_model IS NOT NULL),
ep AS (SELECT e.run_id, e.k, e.v, coalesce(x.pr, l.pr) AS pr FROM e
       LEFT JOIN lk x ON x.name = e.k LEFT JOIN lk l ON l.name = lower(e.k)),
ec AS (SELECT run_id, k, v, pr,
              pr IS NOT NULL AND (coalesce(v.input_tokens, 0) <> 0 OR coalesce(v.output_tokens, 0) <> 0) AS counts,
              ((coalesce(v.input_tokens, 0)
                - least(greatest(coalesce(v.cache_read_tokens, 0), 0), coalesce(v.input_tokens, 0))) * pr.i
               + least(greatest(coalesce(v.cache_read_tokens, 0), 0), coalesce(v.input_tokens, 0)) * pr.h
               + coalesce(v.output_tokens, 0) * pr.o) / 1e6 AS cost
       FROM ep),
per AS (SELECT run_id, sum(cost) FILTER (WHERE counts) AS c, count(*) FILTER (WHERE counts) AS n FROM ec GROUP BY 1),
fb AS (SELECT r.run_id, coalesce(x.pr, l.pr) AS pr, r.total_input_tokens AS ti, r.total_output_tokens AS tt
       FROM runs r LEFT JOIN lk x ON x.name = r.model_name LEFT JOIN lk l ON l.name = lower(r.model_name)),
rc AS (SELECT fb.run_id,
              round(CASE WHEN coalesce(per.n, 0) > 0 THEN per.c
                         WHEN fb.pr IS NOT NULL AND (coalesce(ti, 0) <> 0 OR coalesce(tt, 0) <> 0)
                           THEN (coalesce(ti, 0) * fb.pr.i + coalesce(tt, 0) * fb.pr.o) / 1e6 END, 6) AS cost
       FROM fb LEFT JOIN per USING (run_id))
"""

RUN_COSTS_SQL = f"WITH {_PRICES_SQL}, {_RUN_COSTS_BODY_SQL} SELECT run_id, cost FROM rc"

USER_RUN_STATS_SQL = f"""
WITH {_PRICES_SQL}, {_RUN_COSTS_BODY_SQL},
u AS (SELECT user_id FROM runs WHERE user_id IS NOT NULL UNION SELECT user_id FROM threads WHERE user_id IS NOT NULL),
r AS (SELECT user_id, count(*) AS total_runs, count(*) FILTER (WHERE status IN ('pending', 'running')) AS active_runs,
             count(*) FILTER (WHERE status IN ('error', 'timeout')) AS failed_runs,
             CAST(sum(coalesce(total_tokens, 0)) AS BIGINT) AS total_tokens, sum(rc.cost) AS cost
      FROM runs JOIN rc USING (run_id) WHERE user_id IS NOT NULL GROUP BY 1),
t AS (SELECT user_id, count(*) AS total_threads FROM threads WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.user_id, coalesce(total_runs, 0) AS total_runs, coalesce(active_runs, 0) AS active_runs,
       coalesce(failed_runs, 0) AS failed_runs, coalesce(total_threads, 0) AS total_threads,
       coalesce(total_tokens, 0) AS total_tokens,
       CASE WHEN (SELECT count(*) FROM p) > 0 THEN round(coalesce(cost, 0), 6) END AS total_cost
FROM u LEFT JOIN r USING (user_id) LEFT JOIN t USING (user_id)
"""

USAGE_BY_MODEL_SQL = f"""
WITH {_PRICES_SQL},
w AS (SELECT * FROM runs WHERE created_at >= TIMESTAMPTZ '2026-03-19 00:00:00+00'
                          AND created_at < TIMESTAMPTZ '2026-04-02 00:00:00+00'),
e AS (SELECT run_id, unnest(map_keys(token_usage_by_model)) AS k, unnest(map_values(token_usage_by_model)) AS v
      FROM w WHERE token_usage_by_model IS NOT NULL),
ep AS (SELECT e.*, coalesce(x.pr, l.pr) AS pr FROM e LEFT JOIN lk x ON x.name = e.k LEFT JOIN lk l ON l.name = lower(e.k)),
items AS (
  SELECT k AS model, coalesce(v.total_tokens, 0) AS tokens, coalesce(v.input_tokens, 0) AS input_tokens,
         coalesce(v.cache_read_tokens, 0) AS cache_read_tokens,
         CASE WHEN pr IS NOT NULL THEN ((coalesce(v.input_tokens, 0)
                - least(greatest(coalesce(v.cache_read_tokens, 0), 0), coalesce(v.input_tokens, 0))) * pr.i
               + least(greatest(coalesce(v.cache_read_tokens, 0), 0), coalesce(v.input_tokens, 0)) * pr.h
               + coalesce(v.output_tokens, 0) * pr.o) / 1e6 END AS cost
  FROM ep
  UNION ALL
  SELECT w.model_name, w.total_tokens, 0, 0,
         CASE WHEN coalesce(x.pr, l.pr) IS NOT NULL
                   AND (coalesce(w.total_input_tokens, 0) <> 0 OR coalesce(w.total_output_tokens, 0) <> 0)
              THEN (coalesce(w.total_input_tokens, 0) * coalesce(x.pr, l.pr).i
                    + coalesce(w.total_output_tokens, 0) * coalesce(x.pr, l.pr).o) / 1e6 END
  FROM w LEFT JOIN lk x ON x.name = w.model_name LEFT JOIN lk l ON l.name = lower(w.model_name)
  WHERE coalesce(cardinality(w.token_usage_by_model), 0) = 0 AND w.model_name IS NOT NULL AND w.total_tokens > 0)
SELECT model, count(*) AS runs, CAST(sum(tokens) AS BIGINT) AS tokens, CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(cache_read_tokens) AS BIGINT) AS cache_read_tokens, round(sum(cost), 6) AS cost
FROM items GROUP BY model
"""

THREAD_USAGE_SQL = """
WITH c AS (SELECT * FROM runs WHERE status IN ('success', 'error')),
s AS (SELECT thread_id, count(*) AS total_runs,
             CAST(sum(total_tokens) AS BIGINT) AS total_tokens, CAST(sum(total_input_tokens) AS BIGINT) AS total_input_tokens,
             CAST(sum(total_output_tokens) AS BIGINT) AS total_output_tokens,
             CAST(sum(lead_agent_tokens) AS BIGINT) AS lead_agent_tokens,
             CAST(sum(subagent_tokens) AS BIGINT) AS subagent_tokens,
             CAST(sum(middleware_tokens) AS BIGINT) AS middleware_tokens FROM c GROUP BY 1),
i AS (SELECT thread_id, unnest(map_keys(token_usage_by_model)) AS model,
             unnest(map_values(token_usage_by_model)).total_tokens AS tokens
      FROM c WHERE coalesce(cardinality(token_usage_by_model), 0) > 0
      UNION ALL
      SELECT thread_id, CASE WHEN model_name IS NULL OR model_name = '' THEN 'unknown' ELSE model_name END, total_tokens
      FROM c WHERE coalesce(cardinality(token_usage_by_model), 0) = 0),
m AS (SELECT thread_id, model, {'tokens': CAST(sum(coalesce(tokens, 0)) AS BIGINT), 'runs': count(*)} AS v
      FROM i GROUP BY 1, 2)
SELECT s.*, (SELECT map_from_entries(list({'key': model, 'value': v})) FROM m WHERE m.thread_id = s.thread_id) AS by_model
FROM s
"""

RUN_TOKEN_DISTRIBUTION_SQL = """
WITH v AS (SELECT status, CAST(total_tokens AS DOUBLE) AS v FROM runs WHERE total_tokens IS NOT NULL),
s AS (SELECT status, count(*) AS n, min(v) AS mn, max(v) AS mx, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1),
b AS (SELECT v.status, CASE WHEN s.mx = s.mn THEN 1
                            ELSE least(CAST(floor((v.v - s.mn) / ((s.mx - s.mn) / 10)) AS INTEGER) + 1, 10) END AS bin
      FROM v JOIN s USING (status)),
c AS (SELECT status, bin, count(*) AS count FROM b GROUP BY 1, 2),
grid AS (SELECT status, CAST(unnest(range(1, 11)) AS INTEGER) AS bin FROM s)
SELECT g.status, g.bin,
       CASE WHEN s.mx = s.mn THEN s.mn ELSE s.mn + (g.bin - 1) * ((s.mx - s.mn) / 10) END AS lo,
       CASE WHEN s.mx = s.mn THEN s.mx ELSE s.mn + g.bin * ((s.mx - s.mn) / 10) END AS hi,
       coalesce(c.count, 0) AS count, s.n, s.mn AS min, s.q1, s.median, s.q3, s.mx AS max
FROM grid g JOIN s USING (status) LEFT JOIN c USING (status, bin)
"""

LIST_RUNS_SQL = """
SELECT r.user_id,
       row_number() OVER (PARTITION BY r.user_id ORDER BY r.created_at DESC, r.run_id DESC) AS position,
       r.run_id, r.thread_id, t.display_name AS thread_title, r.status, r.model_name, r.created_at,
       greatest((epoch_us(CASE WHEN r.status IN ('pending', 'running') THEN TIMESTAMPTZ '2026-04-01 00:00:00+00'
                               ELSE r.updated_at END) - epoch_us(r.created_at)) / 1e6, 0) AS duration_seconds,
       CAST(coalesce(r.total_tokens, 0) AS BIGINT) AS total_tokens, CAST(coalesce(r.message_count, 0) AS BIGINT)
         AS message_count,
       CASE WHEN r.error IS NULL OR r.error = '' THEN NULL ELSE substring(r.error, 1, 300) END AS error_excerpt
FROM runs r LEFT JOIN threads t ON t.thread_id = r.thread_id
"""
