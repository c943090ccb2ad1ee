"""CSV uploads, exploration and technology tagging on small built inputs (made up for the tests)."""

from __future__ import annotations

import os

import pytest

from conftest import duck, duck_rows, rows_of
from quarry.operators import profile as prof
from quarry.plans import patents as jobs
from quarry.sources.uploads import read_csv_tables, table_name


def test_table_names():
    taken: set[str] = set()
    assert [table_name(p, taken) for p in ["a/sales-2024.csv", "b/sales 2024.csv", "c/2024.csv"]] == [
        "sales_2024", "sales_2024_1", "t_2024"]


def test_read_csv_tables_and_explore(spark, tmp_path):
    path = os.path.join(tmp_path, "orders.csv")
    with open(path, "w") as fh:
        fh.write("id,region,amount,day\n1,north,10.5,2026-01-02\n2,south,3,2026-01-05\n3,north,7,2026-01-03\n")
    tables = read_csv_tables(spark, [path, os.path.join(tmp_path, "missing.csv"), os.path.join(tmp_path, "x.pdf")])
    assert list(tables) == ["orders"]
    out = prof.explore(tables["orders"], where="amount > 5", columns=["region", "day"], distinct_of="region",
                       date_column="day")
    assert out["count"].collect()[0].rows == 2
    assert {r.region: r["count"] for r in out["values"].collect()} == {"north": 2}
    first, last = out["date_range"].collect()[0]
    assert str(first) == "2026-01-02" and str(last) == "2026-01-03"


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tagging_report_matches_sql(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    got = jobs.tag_technology(spark, root)
    assert rows_of(got) == duck_rows(duck(root, "patents", "patent_details"), jobs.TAG_TECHNOLOGY_SQL, got.columns)
