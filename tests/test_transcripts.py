"""Transcript curation jobs on small built message lists and on the test tables."""

from __future__ import annotations

import json


from quarry.operators import transcripts as tr
from quarry.plans import transcripts as jobs

SCHEMA = ("thread_id string, pos long, message_id string, type string, content string, hidden boolean, "
          "tool_call_id string, name string, status string, "
          "tool_calls array<struct<id:string,name:string,args:string>>")


def _m(pos, type_, content="", calls=None, tool_call_id=None, name=None, status=None, hidden=False, thread="t"):
    return (thread, pos, f"m{pos}", type_, content, hidden, tool_call_id, name, status, calls)


def _call(cid, name, **args):
    return {"id": cid, "name": name, "args": json.dumps(args)}


def test_audit_commands_worst_part_wins(spark):
    # Made-up shell commands for the test.
    rows = [_m(0, "ai", calls=[_call("a", "bash", command="ls -la"),
                               _call("b", "bash", command="echo 'a; rm -rf /' && ls"),
                               _call("c", "bash", command="cd /tmp; rm -rf /"),
                               _call("d", "bash", command="sudo apt-get install jq"),
                               _call("e", "bash", command="")])]
    got = {r["index"]: r.verdict for r in tr.audit_commands(spark.createDataFrame(rows, SCHEMA)).collect()}
    # The quoted "rm -rf /" is harmless as a part, but the whole command still mentions a recursive delete.
    assert got == {0: "pass", 1: "warn", 2: "block", 3: "warn", 4: "block"}


def test_audit_writes(spark):
    rows = [_m(0, "ai", calls=[_call("a", "write_file", path="x.txt", content="1")]),
            _m(1, "ai", calls=[_call("b", "str_replace", path="x.txt", old="1", new="2")]),
            _m(2, "ai", calls=[_call("c", "read_file", path="x.txt")]),
            _m(3, "ai", calls=[_call("d", "str_replace", path="x.txt", old="2", new="3")]),
            _m(4, "ai", calls=[_call("e", "str_replace", path="y.txt", old="a", new="b")])]
    got = {r.pos: (r.flagged, r.reason) for r in tr.audit_writes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: (False, "new_file"), 1: (True, "changed_since_read"), 3: (False, "read_first"),
                   4: (True, "never_read")}


def test_diff_todos_actions(spark):
    def todos(*items):
        return [_call("w", "write_todos", todos=[{"content": c, "status": s} for c, s in items])]
    rows = [_m(0, "ai", calls=todos(("a", "pending"), ("b", "pending"), ("c", "pending"))),
            _m(1, "ai", calls=todos(("a", "in_progress"), ("b2", "pending"), ("c", "completed"))),
            _m(2, "ai", calls=todos(("a", "completed")))]
    got = sorted((r.version, r.position, r.text, r.action)
                 for r in tr.diff_todos(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 0, "a", "add"), (1, 1, "b", "add"), (1, 2, "c", "add"),
                   (2, 0, "a", "start"), (2, 1, "b2", "update"), (2, 2, "c", "complete"),
                   (3, 0, "a", "complete"), (3, 1, "b2", "remove"), (3, 2, "c", "remove")]


def test_split_never_separates_calls(spark, sf_dir):
    parts = jobs.split_for_compaction(spark, sf_dir).collect()
    by_thread = {}
    for r in parts:
        by_thread.setdefault(r.thread_id, []).append(r)
    for rows in by_thread.values():
        rows.sort(key=lambda r: r.pos)
        kept = [r for r in rows if r.part == "keep" and r.type != "system"]
        if kept and len(kept) < len(rows):
            assert kept[0].type != "tool"


def test_transcript_repair_pairs_every_call(spark, odd_dir):
    rows = jobs.transcript_repair(spark, odd_dir).collect()
    by_thread = {}
    for r in rows:
        by_thread.setdefault(r.thread_id, []).append(r)
    for ms in by_thread.values():
        ms.sort(key=lambda r: r.pos)
        assert [r.pos for r in ms] == list(range(len(ms)))
        assert all(r.type != "system" for r in ms[1:])


def test_classify_and_dialogue(spark):
    # Made-up tool outputs and chat turns for the test.
    rows = [_m(0, "human", "please redo the chart"), _m(1, "ai", "Here it is."),
            _m(2, "tool", "Error: 429 Too Many Requests", tool_call_id="x", name="web_search", status="error"),
            _m(3, "tool", "No results found.", tool_call_id="y", name="web_search", status="error"),
            _m(4, "human", "<uploaded_files>/a.pdf</uploaded_files>"), _m(5, "ai", "Got the file."),
            _m(6, "human", "that's right, perfect!"), _m(7, "ai", "Glad to help.")]
    df = spark.createDataFrame(rows, SCHEMA)
    classes = {r.pos: (r.error_type, r.recoverable) for r in tr.classify_tool_results(df).collect()}
    assert classes == {2: ("rate_limit", True), 3: ("no_results", True)}
    dialogue = tr.select_dialogue(df)
    assert [r.pos for r in dialogue.orderBy("pos").collect()] == [0, 1, 6, 7]
    signal = tr.feedback_signals(dialogue).collect()[0]
    assert signal.correction and not signal.praise


def test_kinds_of_failures(spark):
    # Made-up tool outputs.
    cases = {
        "Error: 401 Unauthorized": "credentials", '{"error": {"code": 503, "message": "file not found"}}': "unavailable",
        "<html><title>502 Bad Gateway</title>": "unavailable", "HTTP/1.1 403 Forbidden": "permission", "status code: 422": "bad_request",
        "cat: /a/404: Permission denied": "permission", "open x: No such file or directory": "not_found", "read 500 rows, then Connection reset by peer": "unavailable",
        "write: No space left on device": "storage", 'Traceback (most recent call last):\n  File "a.py"\nValueError: not found': "program",
        "No results found.": "no_results", "something odd": "unknown"}
    df = spark.createDataFrame([_m(i, "tool", text, status="error") for i, text in enumerate(cases)] + [
        _m(90, "tool", "found 404 rows", status="success"), _m(91, "tool", '{"error": "x"}', status="success")], SCHEMA)
    found = {r.pos: r for r in tr.classify_tool_results(df).collect()}
    assert [found[i].error_type for i in range(len(cases))] == list(cases.values())
    assert (found[90].result_status, found[90].error_type, found[90].next_action) == ("success", None, "continue")
    assert found[91].result_status == "error"
