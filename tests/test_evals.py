"""Evaluation, benchmark and profiling jobs checked against plain SQL and brute-force Python."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import duck, duck_rows, rows_of
from quarry.operators import evals as ev
from quarry.plans import evals as jobs

SQL_CASES = [
    (jobs.eval_summary, jobs.EVAL_SUMMARY_SQL, "eval_trials"),
    (jobs.trigger_metrics, jobs.TRIGGER_METRICS_SQL, "eval_trials"),
    (jobs.latency_summary, jobs.LATENCY_SUMMARY_SQL, "bench_samples"),
    (jobs.paired_comparison, jobs.PAIRED_COMPARISON_SQL, "bench_samples"),
    (jobs.stratified_split, jobs.STRATIFIED_SPLIT_SQL, "labels"),
]


@pytest.mark.parametrize("job,sql,table", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, table, which):
    root = sf_dir if which == "sf" else odd_dir
    got = job(spark, root)
    assert rows_of(got) == duck_rows(duck(root, table), sql, got.columns)


def test_split_is_reproducible_and_exact(spark, odd_dir):
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet")
    first, counts = ev.stratified_split(labels, "quality", 0.2, 42)
    second, _ = ev.stratified_split(labels, "quality", 0.2, 42)
    a = {(r.doc_id, r.split) for r in first.collect()}
    assert a == {(r.doc_id, r.split) for r in second.collect()}
    held = Counter(r.quality for r in first.collect() if r.split == "holdout")
    assert held == {r.quality: r.holdout for r in counts.collect()}


def test_inspect_table(spark, sf_dir):
    t = pq.read_table(f"{sf_dir}/runs.parquet")
    got = jobs.inspect_table(spark, sf_dir).orderBy("position").collect()
    assert [r.column_name for r in got] == t.column_names
    assert [r.non_null for r in got] == [t.num_rows - t.column(c).null_count for c in t.column_names]
    assert {r.rows for r in got} == {t.num_rows}


def test_summarize_numeric(spark, sf_dir):
    t = pq.read_table(f"{sf_dir}/runs.parquet").to_pandas()
    got = {r.column_name: r for r in jobs.summarize_numeric(spark, sf_dir).collect()}
    assert set(got) == {"message_count", "total_input_tokens", "total_output_tokens", "total_tokens",
                        "llm_call_count", "lead_agent_tokens", "subagent_tokens", "middleware_tokens"}
    for c, r in got.items():
        v = t[c].dropna().astype(float).to_numpy()
        assert r["count"] == len(v) and r.mean == pytest.approx(v.mean()) and r.stddev == pytest.approx(v.std(ddof=1))
        assert [r.q1, r.median, r.q3] == pytest.approx(list(np.quantile(v, [0.25, 0.5, 0.75])))


def test_summarize_categorical(spark, odd_dir):
    t = pq.read_table(f"{odd_dir}/threads.parquet")
    got = jobs.summarize_categorical(spark, odd_dir).collect()
    for c in ("status", "display_name", "user_id"):
        values = [v for v in t.column(c).to_pylist() if v is not None]
        freq = sorted(Counter(values).items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        mine = sorted((r for r in got if r.column_name == c), key=lambda r: r.rank)
        assert [(r.value, r["count"]) for r in mine] == freq
        assert all(r.distinct == len(set(values)) and r.nulls == t.num_rows - len(values) for r in mine)
