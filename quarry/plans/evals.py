"""Jobs over evaluation trials, benchmark samples, labels and table profiles."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.operators import evals as ev
from quarry.operators import profile as prof
from quarry.operators.statements import run_statements
from quarry.sources.tables import path_exists, read_table, write_output


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, name)


def eval_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trial statistics per skill and configuration, with gaps to the no-skill baseline."""
    return ev.eval_summary(_t(spark, root, "eval_trials"))


def trigger_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Trigger checks and pooled precision, recall and accuracy per skill."""
    return ev.trigger_metrics(_t(spark, root, "eval_trials"), 0.5)


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latency statistics per backend, scenario and mode."""
    return ev.latency_summary(_t(spark, root, "bench_samples"))


def paired_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Delta against full mode on paired benchmark samples."""
    return ev.paired_comparison(_t(spark, root, "bench_samples"))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 20% holdout per quality class; the per-document assignment is written."""
    assigned, counts = ev.stratified_split(_t(spark, root, "labels"), "quality", 0.2, 42)
    write_output(spark, assigned, "stratified_split", "assignment")
    return counts


def inspect_table(spark: SparkSession, root: str) -> DataFrame:
    """Schema and fill of the runs table."""
    return prof.inspect_table(_t(spark, root, "runs"))


def summarize_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Numeric column summaries of the runs table."""
    return prof.summarize_numeric(_t(spark, root, "runs"))


def summarize_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Frequent values of the text columns of the threads table."""
    return prof.summarize_categorical(_t(spark, root, "threads"))


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """SHA-256 over the names, sizes and modification times of the files under ``path``.

    Only file metadata is listed (through the cluster's file system), so an
    unchanged input is recognised without reading it.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()


def load_uploaded(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An uploaded table, staged once per input fingerprint and reused while the input is unchanged."""
    staged = f"{session.work_root(spark)}/tabular_cache/{name}/{input_fingerprint(spark, path)}"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        spark.read.parquet(path).write.mode("overwrite").parquet(staged)
    return spark.read.parquet(staged)


SESSION_SQL = """
SELECT country_name, legal_status, COUNT(*) AS patents, COUNT(DISTINCT application_num) AS applications
FROM uploaded_patents
GROUP BY country_name, legal_status
"""


def tabular_analysis_session(spark: SparkSession, root: str) -> DataFrame:
    """An analysis session over the uploaded patent table.

    Stages the upload (reused while unchanged), writes its schema, numeric and
    text profiles, runs an ad hoc SQL query over it and exports the result as CSV.
    """
    job = "tabular_analysis_session"
    session.configure(spark)
    table = load_uploaded(spark, f"{root.rstrip('/')}/patents.parquet", "patents")
    write_output(spark, prof.inspect_table(table), job, "schema")
    write_output(spark, prof.summarize_numeric(table), job, "numeric")
    write_output(spark, prof.summarize_categorical(table), job, "categorical")
    table.createOrReplaceTempView("uploaded_patents")
    result = spark.sql(SESSION_SQL)
    export = session.new_output(spark, job, "export")
    result.write.option("header", True).csv(export)
    return spark.read.schema(result.schema).option("header", True).csv(export).withColumn(
        "patents", F.col("patents").cast("bigint"))


REPORT_STATEMENTS = [
    "SELECT r.thread_id, t.status, count(*) AS runs, sum(r.total_tokens) AS tokens FROM runs r JOIN threads t"
    " ON r.thread_id = t.thread_id GROUP BY r.thread_id, t.status ORDER BY r.thread_id",
    "SELECT price FROM runs",
]


def sql_report_export(spark: SparkSession, root: str, statements: Sequence[str] = REPORT_STATEMENTS) -> DataFrame:
    """A user's own SQL over runs and threads, exported as CSV, JSON and Markdown; returns the Markdown lines.

    The statements run in a session of their own, so their views and settings don't reach the caller's.
    """
    own = session.configure(spark.newSession())
    folder = session.new_output(spark, "sql_report_export", "results")
    found = run_statements(own, {name: read_table(own, root, name) for name in ("runs", "threads")}, statements, folder)
    return write_output(spark, found, "sql_report_export", "lines")


# ---------------------------------------------------------------- reference SQL
# Plain SQL of what some jobs return, over views named like the tables; used by the tests.

EVAL_SUMMARY_SQL = r"""
WITH t AS (SELECT *, lower(regexp_replace(configuration, '^\s+|\s+$', '', 'g')) AS conf FROM eval_trials),
g AS (
  SELECT skill, conf AS configuration, count(*) AS runs,
    round(avg(pass_rate), 4) AS pass_rate_mean,
    round(CASE WHEN count(pass_rate) = 1 THEN 0 ELSE stddev_samp(pass_rate) END, 4) AS pass_rate_stddev,
    round(min(pass_rate), 4) AS pass_rate_min, round(max(pass_rate), 4) AS pass_rate_max,
    round(avg(time_seconds), 4) AS time_mean,
    round(CASE WHEN count(time_seconds) = 1 THEN 0 ELSE stddev_samp(time_seconds) END, 4) AS time_stddev,
    round(min(time_seconds), 4) AS time_min, round(max(time_seconds), 4) AS time_max,
    round(avg(tokens), 4) AS tokens_mean,
    round(CASE WHEN count(tokens) = 1 THEN 0 ELSE stddev_samp(tokens) END, 4) AS tokens_stddev,
    CAST(round(min(tokens), 4) AS DOUBLE) AS tokens_min, CAST(round(max(tokens), 4) AS DOUBLE) AS tokens_max
  FROM t GROUP BY 1, 2)
SELECT g.*, round(g.pass_rate_mean - b.pass_rate_mean, 4) AS delta_pass_rate,
       round(g.time_mean - b.time_mean, 4) AS delta_time, round(g.tokens_mean - b.tokens_mean, 4) AS delta_tokens
FROM g LEFT JOIN g b ON b.skill IS NOT DISTINCT FROM g.skill AND b.configuration = 'without_skill'
"""

TRIGGER_METRICS_SQL = """
WITH t AS (SELECT *, coalesce(triggered, false) AS trig FROM eval_trials),
q AS (SELECT skill, query, should_trigger, avg(CASE WHEN trig THEN 1.0 ELSE 0.0 END) AS rate
      FROM t GROUP BY ALL),
qs AS (SELECT skill, count(*) AS queries,
              count(*) FILTER (WHERE (should_trigger AND rate >= 0.5) OR (NOT should_trigger AND rate < 0.5)) AS passed
       FROM q GROUP BY skill),
p AS (SELECT skill, count(*) AS trials,
             count(*) FILTER (WHERE trig AND should_trigger IS TRUE) AS tp,
             count(*) FILTER (WHERE trig AND should_trigger IS FALSE) AS fp,
             count(*) FILTER (WHERE NOT trig AND should_trigger IS TRUE) AS fn
      FROM t GROUP BY skill)
SELECT qs.skill, queries, passed, trials,
       CASE WHEN tp + fp = 0 THEN 1.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 1.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN trials = 0 THEN 0.0 ELSE (trials - fp - fn) / trials END AS accuracy
FROM qs JOIN p ON qs.skill IS NOT DISTINCT FROM p.skill
"""

LATENCY_SUMMARY_SQL = """
SELECT backend, scenario, mode, count(*) AS count, count(*) FILTER (WHERE success) AS successes,
       count(*) - count(*) FILTER (WHERE success) AS errors,
       count(*) FILTER (WHERE warm_hit) / count(*) AS warm_hit_rate,
       coalesce(avg(latency_ms) FILTER (WHERE success), 0) AS mean,
       coalesce(quantile_cont(latency_ms, 0.5) FILTER (WHERE success), 0) AS p50,
       coalesce(quantile_cont(latency_ms, 0.95) FILTER (WHERE success), 0) AS p95,
       coalesce(quantile_cont(latency_ms, 0.99) FILTER (WHERE success), 0) AS p99
FROM bench_samples GROUP BY ALL
"""

PAIRED_COMPARISON_SQL = """
WITH u AS (SELECT * FROM bench_samples WHERE success AND NOT profiled AND write_total_ms IS NOT NULL),
c AS (SELECT backend, scenario, input_file, repetition, mode, avg(write_total_ms) AS v, count(*) AS n
      FROM u GROUP BY ALL),
p AS (SELECT f.backend, f.scenario, f.v AS full_v, d.v AS delta_v, f.n + d.n AS n
      FROM c f JOIN c d ON f.backend = d.backend AND f.scenario = d.scenario AND f.input_file = d.input_file
       AND f.repetition = d.repetition AND f.mode = 'full' AND d.mode = 'delta'),
s AS (SELECT backend, scenario, count(*) AS pairs, sum(n) AS kept, quantile_cont(full_v, 0.5) AS median_full,
             quantile_cont(delta_v, 0.5) AS median_delta FROM p GROUP BY ALL),
a AS (SELECT backend, scenario, count(*) AS total FROM bench_samples GROUP BY ALL)
SELECT s.backend, s.scenario, pairs, CAST(total - kept AS BIGINT) AS dropped, median_full, median_delta,
       CASE WHEN median_full <> 0 THEN median_delta / median_full END AS ratio
FROM s JOIN a USING (backend, scenario)
"""

STRATIFIED_SPLIT_SQL = """
SELECT quality, count(*) AS n, CAST(greatest(1, floor(count(*) * 0.2)) AS BIGINT) AS holdout,
       count(*) - CAST(greatest(1, floor(count(*) * 0.2)) AS BIGINT) AS train
FROM labels GROUP BY quality
"""
