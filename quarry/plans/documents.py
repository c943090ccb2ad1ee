"""Jobs over ``documents`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import session
from quarry.operators import documents as docs
from quarry.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, name)


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Offline token estimate per document with per-language totals."""
    return docs.count_tokens(_t(spark, root, "documents"))


def budget_text(spark: SparkSession, root: str) -> DataFrame:
    """Documents cut to 2,000 characters around a truncation marker."""
    return docs.budget_documents(_t(spark, root, "documents"), 2000)


def screen_urls(spark: SparkSession, root: str) -> DataFrame:
    """Page URLs allowed for fetching, with the reason for refusals."""
    return docs.screen_urls(_t(spark, root, "pages"))


def redact_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with credentials, tokens and home directories masked."""
    return docs.redact_documents(_t(spark, root, "documents"))


def profile_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Kind and shape of every document's text."""
    return docs.profile_payloads(_t(spark, root, "documents"))


def extract_articles(spark: SparkSession, root: str) -> DataFrame:
    """Title and main-content Markdown of every page."""
    return docs.extract_articles(_t(spark, root, "pages"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL of what some jobs return, over views named like the tables; used by the tests.

BUDGET_TEXT_SQL = r"""
WITH d AS (SELECT doc_id, text, length(text) AS n,
                  length('\n... [middle truncated: ' || length(text) || ' chars skipped] ...\n') - 4 AS m0
           FROM documents),
k AS (SELECT *, greatest(0, 2000 - (length(chr(10) || '... [middle truncated: ' || n || ' chars skipped] ...' || chr(10))))
             AS kept FROM d)
SELECT doc_id,
       CASE WHEN n <= 2000 THEN text
            WHEN kept = 0 THEN substring(text, 1, 2000)
            ELSE substring(text, 1, kept // 2) || chr(10) || '... [middle truncated: ' || (n - kept)
                 || ' chars skipped] ...' || chr(10) || substring(text, n - (kept - kept // 2) + 1)
       END AS out,
       coalesce(n > 2000, false) AS cut
FROM k
"""

COUNT_TOKENS_SQL = r"""
WITH d AS (SELECT doc_id, lang, CAST(length(coalesce(text, '')) AS BIGINT) AS chars,
                  CAST(length(regexp_replace(coalesce(text, ''), '[^\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]', '',
                                             'g')) AS BIGINT) AS cjk
           FROM documents),
t AS (SELECT *, (chars - cjk) // 4 + cjk // 2 AS tokens FROM d)
SELECT doc_id, lang, chars, cjk, tokens, CAST(sum(tokens) OVER (PARTITION BY lang) AS BIGINT) AS lang_tokens FROM t
"""
