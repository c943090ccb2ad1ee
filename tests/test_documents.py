"""Document jobs checked against plain SQL and brute-force Python."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import duck, duck_rows, rows_of
from quarry.operators import documents as docs
from quarry.plans import documents as jobs


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_budget_text_matches_sql(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    got = jobs.budget_text(spark, root)
    assert rows_of(got) == duck_rows(duck(root, "documents"), jobs.BUDGET_TEXT_SQL, got.columns)
    assert got.where("length(out) > 2000").count() == 0


def _is_cjk(ch: str) -> bool:
    name = unicodedata.name(ch, "")
    return name.startswith(("CJK UNIFIED", "CJK COMPATIBILITY IDEOGRAPH", "HIRAGANA", "KATAKANA", "HANGUL"))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_count_tokens_brute_force(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    rows = pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "lang", "text"]).to_pylist()
    per_lang = defaultdict(int)
    out = []
    for r in rows:
        t = r["text"] or ""
        cjk = sum(1 for ch in t if _is_cjk(ch))
        tokens = (len(t) - cjk) // 4 + cjk // 2
        per_lang[r["lang"]] += tokens
        out.append((r["doc_id"], r["lang"], len(t), cjk, tokens))
    expected = sorted(((*o, per_lang[o[1]]) for o in out), key=repr)
    assert rows_of(jobs.count_tokens(spark, root)) == expected


def test_budget_small_cases(spark):
    df = spark.createDataFrame([(1, "x" * 10), (2, "abcdefghij" * 30), (3, None)], "doc_id long, text string")
    got = {r.doc_id: (r.out, r.cut) for r in docs.budget_documents(df, 60).collect()}
    assert got[1] == ("x" * 10, False)
    marker = "\n... [middle truncated: 300 chars skipped] ...\n"
    kept = 60 - len(marker)
    text = "abcdefghij" * 30
    skipped = f"\n... [middle truncated: {300 - kept} chars skipped] ...\n"
    assert got[2] == (text[: kept // 2] + skipped + text[len(text) - (kept - kept // 2):], True)
    assert got[3] == (None, False)
    short = {r.doc_id: r.out for r in docs.budget_documents(df, 20).collect()}
    assert short[2] == text[:20]


@pytest.mark.parametrize("url,allowed,reason", [
    ("https://example.com/a", True, None),
    ("HTTP://Example.com", True, None),
    ("ftp://example.com/x", False, "scheme"),
    ("http://localhost:8080/", False, "localhost"),
    ("http://api.LOCALHOST/", False, "localhost"),
    ("http://127.1/", False, "private"),
    ("http://0x7f000001/", False, "private"),
    ("http://017700000001/", False, "private"),
    ("http://2130706433/", False, "private"),
    ("http://10.0.0.8/", False, "private"),
    ("http://100.64.1.1/", False, "private"),
    ("http://172.31.255.255/", False, "private"),
    ("http://172.32.0.1/", True, None),
    ("http://[::1]/", False, "private"),
    ("http://[::ffff:192.168.1.1]/", False, "private"),
    ("http://[fe80::1]/", False, "private"),
    ("http://[2001:db8::1]/", True, None),
    ("http://8.8.8.8/", True, None),
    ("http://[::1/", False, "invalid"),
    ("not a url", False, "scheme"),
])
def test_screen_url_rules(url, allowed, reason):
    # Made-up URLs covering every notation the screen must catch.
    assert docs.screen_url(url) == (allowed, reason)


def test_screen_urls_job(spark, sf_dir):
    got = jobs.screen_urls(spark, sf_dir).collect()
    assert len(got) == pq.read_metadata(f"{sf_dir}/pages.parquet").num_rows
    assert all((r.reason is None) == r.allowed for r in got)


def test_redaction_masks_made_up_secrets(spark):
    # All credentials below are made up for the test.
    text = ("cd /home/alice/project && curl https://bob:hunter2@example.com/x?token=abc123&x=1 "
            "--password s3cret API_KEY=\"sk-abcdefghijklmnopqrstuvwx\" Authorization: Bearer abcdefghijklmnop")
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    out = docs.redact_documents(df).collect()[0].text
    for secret in ("alice", "hunter2", "abc123", "s3cret", "sk-abcdefghijklmnopqrstuvwx", "abcdefghijklmnop"):
        assert secret not in out
    assert "/home/<user>/project" in out
