"""Reports on failing tools and runs, forbidden calls and returning users against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from quarry.operators import events as ev
from quarry.operators import runs as ops
from quarry.plans import events as event_jobs
from quarry.plans import runs as run_jobs


@pytest.fixture(params=["sf", "odd"])
def root(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def _object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def test_tool_reliability(spark, root):
    rows = sorted(spark.read.parquet(f"{root}/run_events.parquet").collect(), key=lambda r: r.seq)
    calls, results = {}, {}
    for r in rows:
        content = _object(r.content)
        if r.event_type == "llm.ai.response":
            for call in content.get("tool_calls") or []:
                if call.get("id"):
                    calls.setdefault((r.thread_id, r.run_id, call["id"]), call.get("name") or "unknown")
        elif r.event_type == "llm.tool.result" and content.get("tool_call_id"):
            results.setdefault((r.thread_id, r.run_id, content["tool_call_id"]), content.get("status"))
    want = {}
    for tool in set(calls.values()):
        keys = [k for k, name in calls.items() if name == tool]
        answered = [results[k] for k in keys if k in results]
        failed = answered.count("error")
        want[tool] = (len(keys), len(keys) - len(answered), failed, failed / len(answered) if answered else None, len({k[0] for k in keys}))
    found = {r.tool: tuple(r)[1:] for r in event_jobs.tool_reliability_report(spark, root).collect()}
    assert want and found == want


def test_policy_violations(spark, root):
    want = set()
    for r in spark.read.parquet(f"{root}/run_events.parquet").where("event_type = 'llm.ai.response'").collect():
        role = _object(r.metadata).get("caller") or None
        allowed, denied = ev.TOOL_POLICIES.get(role, (None, ()))
        for i, call in enumerate(_object(r.content).get("tool_calls") or []):
            name = call.get("name")
            reason = ("no_role" if role is None else "denied" if name in denied
                      else "not_allowed" if allowed is not None and name not in allowed else None)
            if reason:
                want.add((r.thread_id, r.seq, i, r.run_id, role, name, reason))
    found = [tuple(r) for r in event_jobs.policy_violations(spark, root).collect()]
    assert len(found) == len(want) and set(found) == want


def test_policies_by_role(spark):
    calls = json.dumps({"tool_calls": [{"id": "1", "name": n} for n in ("bash", "task", "web_search", "", None)]})
    events = spark.createDataFrame([("t", i, "r", "llm.ai.response", calls, json.dumps({"caller": role}) if role != "?" else "[]")
                                    for i, role in enumerate(["subagent:bash", "subagent:general-purpose", "lead_agent", "", "?"])],
                                   "thread_id string, seq long, run_id string, event_type string, content string, metadata string")
    found = defaultdict(list)
    for r in ev.policy_violations(events).orderBy("seq", "position").collect():
        found[r.seq].append((r.position, r.reason))
    assert found == {0: [(1, "denied"), (2, "not_allowed"), (3, "not_allowed"), (4, "not_allowed")], 1: [(1, "denied")],
                     3: [(i, "no_role") for i in range(5)], 4: [(i, "no_role") for i in range(5)]}


def _pattern(error):
    lines = [line for line in re.split(r"\r\n|[\n\r]", error or "") if line.strip()]
    if not lines:
        return "unknown"
    message = lines[0]
    if message.startswith("Traceback"):
        message = next((line for line in lines[1:] if not line[0].isspace()), message)
    masked = re.sub(r"[A-Za-z0-9-]+", lambda m: "#" if re.search("[0-9]", m[0]) and not re.fullmatch("[0-9]{3}", m[0]) else m[0], message)
    return " ".join(masked.split())


def test_recurring_errors(spark, root):
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{root}/runs.parquet").where("status in ('error', 'timeout')").collect():
        groups[_pattern(r.error)].append(r)
    total = sum(map(len, groups.values()))
    want = {p: (len(rs), len({r.thread_id for r in rs} - {None}), len({r.user_id for r in rs} - {None}), min(r.created_at for r in rs),
                max(r.created_at for r in rs), max((r.created_at, r.run_id) for r in rs)[1], len(rs) / total) for p, rs in groups.items()}
    assert {r.pattern: tuple(r)[1:] for r in run_jobs.recurring_errors(spark, root).collect()} == want


def test_error_patterns(spark):
    # Error texts made up for this test.
    errors = ["\n  HTTP 503 from  node-7a \nmore", "Traceback (most recent call last):\n  File x\n\nValueError: id 12345", "Traceback only\n  a",
              "run 1234 and 123-4, a1 b2c, 500ms, (404)", None, " \n\t", "数据1 abc"]
    rows = spark.createDataFrame(list(enumerate(errors)), "i int, error string")
    found = [r.p for r in rows.select("i", ops.error_pattern(rows.error).alias("p")).orderBy("i").collect()]
    assert found == ["HTTP 503 from #", "ValueError: id #", "Traceback only", "run # and #, # #, #, (404)", "unknown", "unknown", "数据# abc"]
    assert found == [_pattern(e) for e in errors]


def test_user_retention(spark, root):
    weeks = defaultdict(set)
    for user, at in spark.read.parquet(f"{root}/runs.parquet").where("user_id is not null").selectExpr("user_id", "to_date(created_at)").collect():
        weeks[user].add(at - dt.timedelta(at.weekday()))
    cohorts = Counter(min(w) for w in weeks.values())
    active = Counter((min(w), at) for w in weeks.values() for at in w)
    last, want = max(at for _, at in active), {}
    for cohort, users in cohorts.items():
        for week in range((last - cohort).days // 7 + 1):
            n = active[cohort, cohort + dt.timedelta(7 * week)]
            want[cohort, week] = (users, n, n / users)
    assert {(r.cohort, r.week): (r.users, r.active, r.retention) for r in run_jobs.user_retention(spark, root).collect()} == want


def test_no_runs(spark, sf_dir):
    none = spark.read.parquet(f"{sf_dir}/runs.parquet").where("false")
    assert ops.user_retention(none).isEmpty() and ops.recurring_errors(none).isEmpty()
