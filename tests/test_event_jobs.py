"""Event-log jobs compared with plain SQL over the same tables."""

from __future__ import annotations

import pytest

from conftest import duck, duck_rows, rows_of
from quarry.plans import events as jobs
from quarry.plans import runs as run_jobs

CASES = [
    (jobs.visible_history, jobs.VISIBLE_HISTORY_SQL),
    (jobs.latest_message_page, jobs.LATEST_MESSAGE_PAGE_SQL),
    (jobs.history_pages, jobs.HISTORY_PAGES_SQL),
    (jobs.reconcile_run_status, jobs.RECONCILE_RUN_STATUS_SQL),
    (jobs.follow_up_chains, jobs.FOLLOW_UP_CHAINS_SQL),
    (jobs.token_budget_flags, jobs.TOKEN_BUDGET_FLAGS_SQL),
    (jobs.subagent_timeline, jobs.SUBAGENT_TIMELINE_SQL),
    (jobs.attribute_tokens, jobs.ATTRIBUTE_TOKENS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    got = job(spark, root)
    assert rows_of(got) == duck_rows(duck(root, "run_events", "runs"), sql, got.columns)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_run_usage_counters_match_sql(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    got = jobs.run_usage_rollup(spark, root).drop("token_usage_by_model")
    assert rows_of(got) == duck_rows(duck(root, "run_events"), jobs.RUN_USAGE_COUNTERS_SQL, got.columns)




MORE = [
    (jobs.enrich_history, jobs.ENRICH_HISTORY_SQL, ["run_events", "runs", "feedback"]),
    (jobs.search_threads, jobs.SEARCH_THREADS_SQL, ["threads"]),
    (run_jobs.run_token_distribution, run_jobs.RUN_TOKEN_DISTRIBUTION_SQL, ["runs"]),
]


@pytest.mark.parametrize("job,sql,tables", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_more_match_sql(spark, sf_dir, odd_dir, job, sql, tables, which):
    root = sf_dir if which == "sf" else odd_dir
    got = job(spark, root)
    assert rows_of(got) == duck_rows(duck(root, *tables), sql, got.columns)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_list_runs_matches_sql(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    got = run_jobs.list_runs(spark, root).drop("cost")
    assert rows_of(got) == duck_rows(duck(root, "runs", "threads"), run_jobs.LIST_RUNS_SQL, got.columns)
