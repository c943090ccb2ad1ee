"""Inputs that are easy to get wrong; all rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.ranking import number_within
from quarry.operators import documents, memory


def test_numbering_with_a_hot_key_and_more_columns(spark):
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 1000).cast("string")).alias("k"),
        F.xxhash64("id").alias("o"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    got = number_within(rows, ["k"], [F.col("o")], "n")
    want = rows.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("o")).cast("long"))
    assert got.count() == 300_000
    assert got.select(*want.columns).exceptAll(want).isEmpty()


def test_redaction_masks_secrets_in_json(spark):
    texts = ['{"password": "hunter2hunter2"}', r'{"a": {"api_key": "x\"yz-rest"}, "b": 1}', "DB_PASSWORD=abc def", "longsecret99 longsecret"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r.text for r in documents.redact_documents(df, ["longsecret", "longsecret99"]).orderBy("doc_id").collect()]
    assert out == ['{"password": <redacted>}', '{"a": {"api_key": <redacted>}, "b": 1}', "DB_PASSWORD=<redacted> def",
                   "<redacted> <redacted>"]


@pytest.mark.parametrize(("text", "masked"), [
    # All names and credentials are made up for this test.
    ("redis://:pw123456@h/0", "redis://<redacted>@h/0"),
    ("postgres://u:p@ss@db:5432/x", "postgres://<redacted>@db:5432/x"),
    (r'{"body": "{\"password\": \"hunter22\", \"n\": 1}"}', r'{"body": "{\"password\": <redacted>, \"n\": 1}"}'),
    (r'"{\"token\": \"a\\\"b\", \"n\": 1}"', r'"{\"token\": <redacted>, \"n\": 1}"'),
    ("Authorization: Basic dXNlcjpwYXNz", "Authorization: Basic <redacted>"),
    ("Authorization: Bearer abc.def.ghi", "Authorization: Bearer <redacted>"),
    ("curl -H 'Authorization: Basic dXNlcjpwYXNz' x", "curl -H 'Authorization: Basic <redacted>' x"),
    ('{"Authorization": "Token 12345678"}', '{"Authorization": "Token <redacted>"}'),
    ("Cookie: sid=abc; theme=dark\nHost: h", "Cookie: <redacted>\nHost: h"),
    ('curl -H "Cookie: sid=abc; a=b" h', 'curl -H "Cookie: <redacted>" h'),
    (r"C:\Users\anna\notes.txt", r"C:\Users\<user>\notes.txt"),
    (r'{"p": "C:\\Users\\Anna Lee\\a"}', r'{"p": "C:\\Users\\<user>\\a"}'),
    ("https://h/a?my_token=abc&page=2", "https://h/a?my_token=<redacted>&page=2"),
    ("https://h/a?page=2&access_token=abc#top", "https://h/a?page=2&access_token=<redacted>#top"),
    ("auth_token: Bearer abcdefgh1", "auth_token: <redacted> <redacted>"),
    ("a cookie: with chocolate; basic authorization of a budget", None), ("see https://h:80/a and mail x@y.example", None), ("--model gpt normal=value", None),
])
def test_redaction_in_urls_headers_and_nested_json(spark, text, masked):
    row = documents.redact_documents(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert (row.text, row.changed) == (masked or text, masked is not None)


def test_article_images_with_signs_in_the_folder(spark):
    page = spark.createDataFrame([(1, "https://x.example/a$1/b", '<body><img src="i.png" alt="t"></body>')],
                                 "page_id long, url string, html string")
    assert "https://x.example/a$1/i.png" in documents.extract_articles(page).first().markdown


def _facts(spark, rows):
    return spark.createDataFrame(rows, "fact_id string, user_id string, agent string, content string, category string, "
                                 "confidence double, created_at timestamp, source string, source_error string, "
                                 "expected_valid_days long, revision int")


UPDATES = ("update_id string, user_id string, agent string, proposed_at timestamp, action string, fact_id string, "
           "content string, category string, confidence double, expected_valid_days long, base_revision int, "
           "source_fact_ids array<string>, extend_days long")


def test_only_the_owner_revises_a_fact(spark):
    day = datetime(2026, 1, 1)
    facts = _facts(spark, [("f", "ann", None, "old", "goal", 0.9, day, None, None, 30, 1)])
    updates = spark.createDataFrame([("u", "bob", None, day, "add", "f", "new", "goal", 0.9, 30, 1, None, None)], UPDATES)
    merged, _ = memory.merge_facts(facts, updates)
    assert {(r.user_id, r.content) for r in merged.collect()} == {("ann", "old"), ("bob", "new")}


def test_revisions_are_checked_like_additions(spark):
    day = datetime(2026, 1, 1)
    facts = _facts(spark, [(f, "ann", None, f"old {f}", "goal", 0.9, day, None, None, 30, 1) for f in "abcdefg"])
    proposals = [("a", "new a", 0.1, 30, 1), ("b", "new b", 0.9, None, 1), ("c", " OLD d ", 0.9, 30, 1), ("d", "the uploaded file", 0.9, 30, 1),
                 ("e", "  ", 0.9, 30, 1), ("f", "new f", 0.9, 9000, 1), ("g", "new g", 0.9, 30, 7), (None, "New B", 0.9, 30, None)]
    updates = spark.createDataFrame([(f"u{i}", "ann", None, day, "add", f, text, "goal", sure, life, rev, None, None)
                                     for i, (f, text, sure, life, rev) in enumerate(proposals)], UPDATES)
    merged, log = memory.merge_facts(facts, updates)
    found = {r.fact_id: (r.content, r.expected_valid_days, r.revision) for r in merged.collect()}
    assert found == {f: (f"old {f}", 30, 1) for f in "acdeg"} | {"b": ("new b", None, 2), "f": ("new f", 1800, 2)}
    assert [r.decision for r in log.orderBy("update_id").collect()] == [
        "rejected", "revised", "rejected", "rejected", "rejected", "revised", "conflict", "rejected"]


def test_a_merged_fact_lasts_until_the_first_source_expires(spark):
    facts = _facts(spark, [("a", "ann", None, "x", "goal", 0.9, datetime(2026, 1, 1), None, None, 100, 1),
                           ("b", "ann", None, "y", "goal", 0.9, datetime(2026, 1, 31), None, None, 90, 1)])
    updates = spark.createDataFrame([("u", "ann", None, datetime(2026, 2, 1), "consolidate", None, "x and y", "goal", 0.9,
                                      None, None, ["a", "b"], None)], UPDATES)
    merged, _ = memory.consolidate_facts(facts, updates)
    assert [(r.content, r.expected_valid_days) for r in merged.collect()] == [("x and y", 70)]
