"""Import of JSON Lines event logs; the files are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

from quarry.sources.run_files import read_run_files


def test_lines_come_back_unchanged(spark, tmp_path):
    odd = 'line\nbreak\r\n "quotes" \\ back   \x0b 😀 é \t'
    events = [
        {"thread_id": "t", "run_id": "r", "user_id": None, "seq": 2**62, "event_type": "e", "category": "c", "content": odd,
         "metadata": '{"cut": "of', "created_at": "2026-01-02T03:04:05.678901Z"},
        {"thread_id": "t", "run_id": "r", "user_id": "", "seq": 2, "event_type": "e", "category": "c", "content": '{"a": {"b": [1, null]}}',
         "metadata": None, "created_at": "2026-01-02T03:04:05Z"}]
    broken = ['{"thread_id": "t", "seq": 1, "content": "cut o', "[1, 2]", "nonsense", '{"thread_id": "t", "created_at": "yesterday"}']
    (tmp_path / "one").mkdir()
    (tmp_path / "one/a.jsonl").write_text("\n".join([json.dumps(events[0]), "", broken[0], json.dumps(events[1], ensure_ascii=False)]), encoding="utf-8")
    (tmp_path / "b.jsonl").write_text("\n".join([*broken[1:], "  ", json.dumps(events[1])]) + "\n", encoding="utf-8")
    found, rejected = read_run_files(spark, str(tmp_path))
    rows = sorted((r.asDict() for r in found.collect()), key=lambda r: -r["seq"])
    for row, event in zip(rows, [events[0], events[1], events[1]], strict=True):
        at = datetime.fromisoformat(event["created_at"]).timestamp()
        assert row.pop("created_at").timestamp() == at
        assert row == {k: v for k, v in event.items() if k != "created_at"}
    assert sorted(r.value for r in rejected.collect()) == sorted(broken)
