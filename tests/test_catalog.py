"""Search over skill packages, on a small made-up catalog."""

from __future__ import annotations

import pytest

from quarry.operators.catalog import relevance, search_catalog

NAMES = ["chart-data", "data-tools", "data-viz", "report", "sql-data", "x-data", "y-data"]


@pytest.mark.parametrize("query,want", [
    ("select:report, data-viz,nothing", ["data-viz", "report"]),
    ("select:" + ",".join(NAMES), NAMES),  # no limit for names
    ("data", ["chart-data", "data-tools", "data-viz", "sql-data", "x-data"]),
    ("+DATA viz", ["data-viz", "chart-data", "data-tools", "sql-data", "x-data"]),
    ("+rep", ["report"]),
    ("makes (", ["report"]),  # an invalid pattern is taken literally
    ("charts|^y", ["y-data", "report"]),  # matches in the name come first
    ("nowhere", []),
])
def test_search(spark, query, want):
    text = {"report": "Makes ( charts )", "y-data": None}
    items = spark.createDataFrame([("w", f"skills/{n}/SKILL.md", n, text.get(n, "")) for n in reversed(NAMES)] + [
        ("w", "skills/none/SKILL.md", None, "data"), ("w", "skills/blank/SKILL.md", "", "data"), ("v", "a", "data-viz", "")],
        "workspace_id string, path string, name string, description string")
    queries = spark.createDataFrame([("w", 1, query)], "workspace_id string, query int, text string")
    found = search_catalog(items, queries).orderBy("rank").collect()
    assert [r.name for r in found] == want and [r["rank"] for r in found] == list(range(1, len(want) + 1))


def test_more_matches_are_more_relevant():
    assert relevance("+a o", "alpha", "foo boo") == 4
    assert relevance("+b o", "alpha", "foo boo") is None
    assert relevance("+a", "alpha", None) == 0
