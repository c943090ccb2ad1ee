"""Run reports checked against plain SQL (DuckDB) over the same tables, and on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from conftest import assert_rows_close, duck, duck_rows, rows_of
from quarry.operators import runs as ops
from quarry.plans import events as event_jobs
from quarry.plans import runs as run_jobs

SQL_CASES = [
    (run_jobs.top_users_by_tokens, run_jobs.TOP_USERS_BY_TOKENS_SQL, ["runs"]),
    (run_jobs.monthly_run_summary, run_jobs.MONTHLY_RUN_SUMMARY_SQL, ["runs"]),
    (run_jobs.status_by_model_pivot, run_jobs.STATUS_BY_MODEL_PIVOT_SQL, ["runs"]),
    (run_jobs.duplicate_active_runs, run_jobs.DUPLICATE_ACTIVE_RUNS_SQL, ["runs"]),
    (run_jobs.stale_active_runs, run_jobs.STALE_ACTIVE_RUNS_SQL, ["runs"]),
    (event_jobs.feedback_stats, event_jobs.FEEDBACK_STATS_SQL, ["feedback"]),
    (event_jobs.feedback_upsert, event_jobs.FEEDBACK_UPSERT_SQL, ["feedback"]),
    (event_jobs.purge_thread_events, event_jobs.PURGE_THREAD_EVENTS_SQL, ["run_events"]),
]


@pytest.mark.parametrize("job,sql,tables", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, tables, which):
    root = sf_dir if which == "sf" else odd_dir
    got = job(spark, root)
    assert rows_of(got) == duck_rows(duck(root, *tables), sql, got.columns)


PRICES = [
    # model, provider_model_id, currency, input, output, cache-hit price per million (made-up figures)
    ("alpha", "Vendor/Alpha-1", "USD", 2.0, 8.0, 0.5),
    ("ALPHA", None, "USD", 1.0, 4.0, None),
    ("beta", None, "USD", 3.0, None, None),
    ("zero", None, "USD", 0.0, 0.0, None),
]


def _prices(spark):
    return spark.createDataFrame(
        PRICES, "model string, provider_model_id string, currency string, input_per_million double, "
                "output_per_million double, input_cache_hit_per_million double")


def _usage(i, o, c):
    return {"input_tokens": i, "output_tokens": o, "total_tokens": (i or 0) + (o or 0), "cache_read_tokens": c}


def test_run_costs_rules(spark):
    schema = ("run_id string, model_name string, total_input_tokens long, total_output_tokens long, "
              "token_usage_by_model map<string, struct<input_tokens: long, output_tokens: long, "
              "total_tokens: long, cache_read_tokens: long>>")
    runs = spark.createDataFrame([
        # "alpha" is answered by the row alpha and by ALPHA in lower case: the cheaper input wins (1.0/4.0,
        # and its hit price defaults to the input price)
        ("r1", None, 0, 0, {"alpha": _usage(1_000_000, 1_000_000, 500_000)}),
        # "Alpha" misses, lower-case "alpha" again picks the cheaper row
        ("r2", None, 0, 0, {"Alpha": _usage(1_000_000, 0, None)}),
        # cache reads larger than input are clamped to input
        ("r3", None, 0, 0, {"alpha": _usage(1_000_000, 0, 3_000_000)}),
        # entry without a price is skipped; the priced one counts
        ("r4", None, 0, 0, {"nope": _usage(5, 5, 0), "beta": _usage(1_000_000, 1_000_000, 0)}),
        # empty map: totals priced under model_name without cache discount
        ("r5", "beta", 2_000_000, 0, {}),
        # zero prices are not usable, totals are zero: null
        ("r6", "zero", 0, 0, None),
        # provider model id answers too
        ("r7", None, 0, 0, {"vendor/alpha-1": _usage(0, 1_000_000, 0)}),
    ], schema)
    got = {r["run_id"]: r["cost"] for r in ops.run_costs(runs, _prices(spark)).collect()}
    assert got == {"r1": pytest.approx(0.5 + 0.5 + 4.0), "r2": pytest.approx(1.0),
                   "r3": pytest.approx(1.0), "r4": pytest.approx(3.0), "r5": pytest.approx(6.0),
                   "r6": None, "r7": pytest.approx(8.0)}


def test_duplicate_active_runs_ties(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([
        Row(run_id="a", thread_id="t", status="running", created_at=t),
        Row(run_id="b", thread_id="t", status="pending", created_at=t),
        Row(run_id="c", thread_id="t", status="success", created_at=t + dt.timedelta(hours=1)),
        Row(run_id="d", thread_id="u", status="running", created_at=t),
    ])
    got = {(r.run_id, r.newer_run_id) for r in ops.duplicate_active_runs(runs).collect()}
    assert got == {("a", "b")}


def test_purge_matches_sql_where_threads_exist(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = event_jobs.purge_thread_events(spark, root)
    expected = duck_rows(duck(root, "run_events"), event_jobs.PURGE_THREAD_EVENTS_SQL, got.columns)
    assert expected and rows_of(got) == expected


COST_CASES = [
    (run_jobs.run_costs, run_jobs.RUN_COSTS_SQL, ["runs", "model_prices"]),
    (run_jobs.user_run_stats, run_jobs.USER_RUN_STATS_SQL, ["runs", "threads", "model_prices"]),
    (run_jobs.usage_by_model, run_jobs.USAGE_BY_MODEL_SQL, ["runs", "model_prices"]),
]


@pytest.mark.parametrize("job,sql,tables", COST_CASES, ids=[c[0].__name__ for c in COST_CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_costs_match_sql(spark, sf_dir, odd_dir, job, sql, tables, which):
    root = sf_dir if which == "sf" else odd_dir
    got = job(spark, root)
    key = sorted
    assert_rows_close(key(rows_of(got), key=lambda r: r[0] or ""),
                      key(duck_rows(duck(root, *tables), sql, got.columns), key=lambda r: r[0] or ""))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_thread_usage_matches_sql(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    got = run_jobs.thread_usage(spark, root)
    con = duck(root, "runs")
    rel = con.sql(run_jobs.THREAD_USAGE_SQL)
    want = {r[0]: r for r in rel.fetchall()}
    for r in got.collect():
        w = want.pop(r.thread_id)
        assert tuple(r)[:8] == w[:8]
        assert {k: (v.tokens, v.runs) for k, v in r.by_model.items()} == {
            k: (v["tokens"], v["runs"]) for k, v in w[8].items()}
    assert not want
