"""A user's own SQL and its exports."""

from __future__ import annotations

import csv
import json
from pathlib import Path

from conftest import duck
from quarry.operators.statements import run_statements
from quarry.plans import evals


def lines_of(folder) -> list[str]:
    return "".join(p.read_text(encoding="utf-8") for p in sorted(Path(folder).glob("part-*"))).splitlines()


def test_exports_hold_every_row_in_order(spark, tmp_path):
    own = spark.newSession()
    rows = [(i, f'a|b, "{i}"', [i, None]) for i in range(500)]
    tables = {"t": own.createDataFrame(rows, "n long, text string, list array<long>").repartition(7)}
    found = run_statements(own, tables, [
        "SELECT n, text, list, NULL AS nothing, n FROM t ORDER BY n DESC -- newest first", "SELECT m FROM t", "DROP VIEW t", "SELECT 1 / 0",
        f"SELECT * FROM text.`{tmp_path}`", "SELECT reflect('java.lang.System', 'lineSeparator')", "SELECT n FROM t WHERE n < 0"], str(tmp_path / "out")).collect()
    good = sorted((r.line, r.markdown) for r in found if r.statement == 1)
    assert good == [(i + 1, f'| {n} | a\\|b, "{n}" | [{n},null] |  | {n} |') for i, n in enumerate(range(499, -1, -1))]
    assert [(r.statement, r.line, r.markdown, r.available) for r in found if r.statement > 1] == [
        (n, 0, None, ["t.list", "t.n", "t.text"]) for n in (2, 3, 4, 5, 6)]
    markdown = lines_of(tmp_path / "out/1/markdown")
    assert markdown[:2] == ["| n | text | list | nothing | n_2 |", "| --- | --- | --- | --- | --- |"] and markdown[2:] == [m for _, m in good]
    table = list(csv.reader(lines_of(tmp_path / "out/1/csv")))
    assert table[0] == ["n", "text", "list", "nothing", "n_2"] and table[1] == ["499", 'a|b, "499"', "[499,null]", "", "499"] and len(table) == 501
    records = [json.loads(line) for line in lines_of(tmp_path / "out/1/json")]
    assert records[0] == {"n": 499, "text": 'a|b, "499"', "list": [499, None], "nothing": None, "n_2": 499} and len(records) == 500
    assert lines_of(tmp_path / "out/7/csv") == ["n"]


def test_report_over_runs_and_threads(spark, sf_dir):
    found = evals.sql_report_export(spark, sf_dir).collect()
    want = duck(sf_dir, "runs", "threads").sql(evals.REPORT_STATEMENTS[0]).fetchall()
    lines = [r.markdown for r in sorted(found, key=lambda r: r.line) if r.statement == 1]
    assert lines == ["| " + " | ".join(map(str, row)) + " |" for row in want]
    failed = [r for r in found if r.statement == 2]
    assert len(failed) == 1 and failed[0].line == 0 and "runs.run_id" in failed[0].available and failed[0].available == sorted(failed[0].available)
