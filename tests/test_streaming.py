"""Streaming jobs: the final result equals the batch rule for any micro-batch split, order and restart."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from quarry.operators import events as ev
from quarry.sources.tables import read_table_stream
from quarry.streaming import incremental, jobs


def _split(src: str, dest_root: str, table: str, parts: int, seed: int) -> list[pa.Table]:
    """Shuffle a table's rows and cut them into ``parts`` files (written later, one per step)."""
    t = pq.read_table(src)
    order = list(range(t.num_rows))
    random.Random(seed).shuffle(order)
    t = t.take(order)
    size = -(-t.num_rows // parts)
    os.makedirs(f"{dest_root}/{table}.parquet", exist_ok=True)
    return [t.slice(i * size, size) for i in range(parts)]


def _drive(spark, tmp_path, sf_dir, start, compute_keys, parts=4, restart_after=2, table="run_events"):
    """Feed the parts one file per micro-batch, stopping and restarting the query midway."""
    root = str(tmp_path / "in")
    chunks = _split(f"{sf_dir}/{table}.parquet", root, table, parts, seed=7)
    base, checkpoint = str(tmp_path / "state"), str(tmp_path / "state" / "_checkpoint")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{root}/{table}.parquet/part-{i:03d}.parquet")
        if i + 1 in (restart_after, parts):
            start(read_table_stream(spark, root, table, files_per_batch=1), base, checkpoint).awaitTermination()
    return base


def test_run_usage_equals_batch_rollup(spark, sf_dir, tmp_path):
    base = _drive(spark, tmp_path, sf_dir, jobs.start_run_usage, ["run_id"])
    got = incremental.latest(spark, base, ["run_id"])
    expected = jobs.usage_totals(spark.read.parquet(f"{sf_dir}/run_events.parquet"))
    assert rows_of(got) == rows_of(expected.select(*got.columns))


def test_tail_delivers_each_event_once(spark, sf_dir, tmp_path):
    root = str(tmp_path / "in")
    chunks = _split(f"{sf_dir}/run_events.parquet", root, "run_events", 3, seed=3)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{root}/run_events.parquet/part-{i:03d}.parquet")
        jobs.start_tail(read_table_stream(spark, root, "run_events", 1), out, checkpoint).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("thread_id", "seq").distinct().count()
    expected = spark.read.parquet(f"{sf_dir}/run_events.parquet").select(*jobs.TAIL_COLUMNS).distinct()
    assert rows_of(got.drop("batch_id")) == rows_of(expected)


def _events(sf_dir):
    rows = pq.read_table(f"{sf_dir}/run_events.parquet").to_pylist()
    unique = {}
    for r in rows:
        unique[(r["thread_id"], r["seq"])] = r
    return list(unique.values())


def test_debounce_sessions_brute_force(spark, sf_dir, tmp_path):
    per = defaultdict(list)
    for r in _events(sf_dir):
        if r["category"] == "message" and r["user_id"] is not None:
            per[(r["thread_id"], r["user_id"])].append(r)
    expected = []
    for (t, u), rs in per.items():
        rs.sort(key=lambda r: (r["created_at"], r["seq"]))
        sessions, cur = [], [rs[0]]
        for prev, r in zip(rs, rs[1:]):
            if (r["created_at"] - prev["created_at"]).total_seconds() > 30:
                sessions.append(cur)
                cur = []
            cur.append(r)
        sessions.append(cur)
        for s in sessions:
            def err(r):
                if r["event_type"] != "llm.tool.result":
                    return False
                try:
                    return json.loads(r["content"]).get("status") == "error"
                except (ValueError, TypeError, AttributeError):
                    return False
            expected.append((t, u, s[0]["created_at"].replace(tzinfo=None), s[-1]["created_at"].replace(tzinfo=None),
                             len(s), s[-1]["seq"], any(err(r) for r in s)))
    base = str(tmp_path / "state")

    def start(stream, base, checkpoint):
        return incremental.run_keyed(stream.where("category = 'message'"), ["thread_id", "user_id"],
                                     jobs.quiet_sessions, base, checkpoint)
    base = _drive(spark, tmp_path, sf_dir, start, None)
    got = incremental.latest(spark, base, ["thread_id", "user_id"])
    cols = ["thread_id", "user_id", "session_start", "session_end", "events", "last_seq", "had_error"]
    assert rows_of(got, cols) == sorted(expected, key=repr)


def test_dedupe_inbound_brute_force(spark, sf_dir, tmp_path):
    per = defaultdict(list)
    passing = []
    for r in _events(sf_dir):
        if r["event_type"] != ev.HUMAN:
            continue
        try:
            mid = json.loads(r["content"]).get("id")
        except (ValueError, TypeError, AttributeError):
            mid = None
        if mid is None:
            passing.append((r["thread_id"], r["seq"], r["run_id"], None, r["created_at"].replace(tzinfo=None)))
        else:
            per[(r["thread_id"], str(mid))].append(r)
    for (t, mid), rs in per.items():
        last = None
        for r in sorted(rs, key=lambda r: (r["created_at"], r["seq"])):
            if last is None or (r["created_at"] - last).total_seconds() > 600:
                passing.append((t, r["seq"], r["run_id"], mid, r["created_at"].replace(tzinfo=None)))
                last = r["created_at"]
    got = jobs.stream_dedupe_inbound(spark, sf_dir)
    assert rows_of(got, ["thread_id", "seq", "run_id", "message_id", "created_at"]) == sorted(passing, key=repr)


@pytest.mark.parametrize("parts", [1, 5])
def test_tool_health_split_invariant(spark, sf_dir, tmp_path, parts):
    def start(stream, base, checkpoint):
        return incremental.run_keyed(stream.where("type = 'tool'").fillna({"name": ""}), ["thread_id", "name"],
                                     jobs.tool_health, base, checkpoint)
    base = _drive(spark, tmp_path, sf_dir, start, None, parts=parts, restart_after=1, table="thread_messages")
    got = incremental.latest(spark, base, ["thread_id", "name"])
    expected = jobs.tool_health(spark.read.parquet(f"{sf_dir}/thread_messages.parquet"))
    assert rows_of(got) == rows_of(expected.select(*got.columns))
