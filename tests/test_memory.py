"""Memory-fact jobs checked against plain SQL and small built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duck, duck_rows, rows_of
from quarry.operators import memory as mem
from quarry.plans import memory as jobs

SQL_CASES = [
    (jobs.stale_facts, jobs.STALE_FACTS_SQL),
    (jobs.apply_review, jobs.APPLY_REVIEW_SQL),
    (jobs.duplicate_facts, jobs.DUPLICATE_FACTS_SQL),
    (jobs.consolidation_candidates, jobs.CONSOLIDATION_CANDIDATES_SQL),
    (jobs.search_facts, jobs.SEARCH_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    got = job(spark, root)
    assert rows_of(got) == duck_rows(duck(root, "memory_facts", "fact_updates"), sql, got.columns)


FACT_SCHEMA = ("fact_id string, user_id string, agent string, content string, category string, confidence double, "
               "created_at timestamp, source string, source_error string, expected_valid_days long, revision int")


def _fact(fid, content, created, evd=None, category="knowledge", conf=0.5, user="u", agent=None):
    return (fid, user, agent, content, category, conf, created, None, None, evd, 1)


def test_stale_edges(spark):
    as_of = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    facts = spark.createDataFrame([
        _fact("exact", "a", as_of - dt.timedelta(days=90)),           # exactly at the lifetime: not stale
        _fact("older", "b", as_of - dt.timedelta(days=90, seconds=1)),
        _fact("own", "c", as_of - dt.timedelta(days=20), evd=10),
        _fact("huge", "d", as_of - dt.timedelta(days=20000), evd=10 ** 15),
        _fact("neg", "e", as_of - dt.timedelta(days=91), evd=-5),
        _fact("prot", "f", as_of - dt.timedelta(days=900), category="correction"),
        _fact("undated", "g", None),
    ], FACT_SCHEMA)
    got = {r.fact_id: (r.age_days, r.lifetime_days) for r in mem.stale_facts(facts, as_of).collect()}
    assert got == {"older": (90, 90), "own": (20, 10), "neg": (91, 90)}


def test_search_is_case_blind_and_blank_query_is_empty(spark):
    facts = spark.createDataFrame([_fact("1", "Likes PYTHON", None), _fact("2", "python tips", None, conf=None)],
                                  FACT_SCHEMA)
    upper = {r.fact_id for r in mem.search_facts(facts, "PyThOn").collect()}
    assert upper == {"1", "2"} == {r.fact_id for r in mem.search_facts(facts, "python").collect()}
    assert mem.search_facts(facts, "   ").count() == 0


def test_consolidation_keeps_sources_disjoint(spark):
    t = dt.datetime(2026, 1, 1)
    facts = spark.createDataFrame([_fact(f"f{i}", f"fact {i}", t, conf=0.9) for i in range(6)], FACT_SCHEMA)
    updates = spark.createDataFrame([
        ("c1", "u", None, t, "consolidate", None, "merged 1", "knowledge", 0.8, None, None, ["f0", "f1"], None),
        ("c2", "u", None, t + dt.timedelta(1), "consolidate", None, "merged 2", "knowledge", 0.8, None, None,
         ["f1", "f2"], None),
        ("c3", "u", None, t + dt.timedelta(2), "consolidate", None, "merged 3", "knowledge", 0.8, None, None,
         ["f3", "f4", "missing"], None),
        ("c4", "u", None, t + dt.timedelta(3), "consolidate", None, "merged 4", "knowledge", 0.8, None, None,
         ["f4", "f5"], None),
    ], "update_id string, user_id string, agent string, proposed_at timestamp, action string, fact_id string, "
       "content string, category string, confidence double, expected_valid_days long, base_revision int, "
       "source_fact_ids array<string>, extend_days long")
    new_facts, accepted = mem.consolidate_facts(facts, updates)
    assert {r.update_id for r in accepted.collect()} == {"c1", "c4"}
    assert {r.fact_id for r in new_facts.collect()} == {"f2", "f3", "fact_c1", "fact_c4"}
