"""Classes of run errors, and users' corrections and praise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.failures import failure_class
from quarry.operators.transcripts import feedback_signals

# Error texts made up for this test, after what model providers document.
ERRORS = [
    ("Error code: 429 - {'error': {'code': 'insufficient_quota'}}", "quota"),
    ("Error: 402 Payment Required", "quota"),
    ("code: limit_burst_rate, Request rate increased too quickly", "burst_rate"),
    ("Error: 401 Unauthorized", "auth"),
    ("Incorrect API key provided", "auth"),
    ("Error: 429 Too Many Requests, retry later", "busy"),
    ('{"type": "error", "error": {"type": "overloaded_error"}}', "busy"),
    ("<html><head><title>502 Bad Gateway</title></head></html>", "transient"),
    ('{"error": {"code": 500, "message": "internal"}}', "transient"),
    ("connection reset by peer", "transient"),
    ('File "run.py", line 503, in main\nValueError: bad input', "generic"),
    ("Error: permission denied: /tmp/x", "generic"),
    (None, "generic"),
]


def test_failure_classes(spark):
    rows = spark.createDataFrame(ERRORS, "text string, expected string")
    assert rows.select("text", "expected", failure_class(F.col("text")).alias("got")).where("got != expected").collect() == []


@pytest.mark.parametrize(("text", "correction", "praise"), [
    ("No, that's wrong. Use the other file.", True, False),
    ("You forgot the second table", True, False),
    ("不对，请重新计算", True, False),
    ("Thanks, that's perfect!", False, True),
    ("Thanks, but the total is wrong", True, False),
    ("Not perfect yet", False, False),
    ("Now plot it by month", False, False),
])
def test_feedback_signals(spark, text, correction, praise):
    # A made-up chat turn.
    turns = spark.createDataFrame([("t", 0, "user", text), ("t", 1, "assistant", "Perfect.")],
                                  "thread_id string, pos long, role string, text string")
    assert [tuple(r) for r in feedback_signals(turns).collect()] == [("t", correction, praise)]
