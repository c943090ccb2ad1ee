"""Jobs over remembered facts (``memory_facts``) and proposed changes (``fact_updates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.operators import memory as mem
from quarry.sources.tables import read_table, write_output

AS_OF = "2026-04-01T00:00:00Z"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, name)


def stale_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts past their lifetime on the review date."""
    return mem.stale_facts(_t(spark, root, "memory_facts"), AS_OF)


def apply_review(spark: SparkSession, root: str) -> DataFrame:
    """Removal and extension decisions for stale facts."""
    return mem.apply_review(_t(spark, root, "memory_facts"), _t(spark, root, "fact_updates"), AS_OF, 10)


def duplicate_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts repeating an earlier fact of their group."""
    return mem.duplicate_facts(_t(spark, root, "memory_facts"))


def consolidation_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Categories worth merging per group, with their first facts."""
    return mem.consolidation_candidates(_t(spark, root, "memory_facts"), 8, 3, 8)


def search_facts(spark: SparkSession, root: str) -> DataFrame:
    """Top five facts per group mentioning 'python'."""
    return mem.search_facts(_t(spark, root, "memory_facts"), "python", 5)


def merge_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact table after merging the proposed additions and revisions; the decision log is written."""
    facts, log = mem.merge_facts(_t(spark, root, "memory_facts"), _t(spark, root, "fact_updates"), as_of=AS_OF)
    write_output(spark, log, "merge_facts", "decisions")
    return facts


def consolidate_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact table after accepted consolidations; accepted decisions are written."""
    facts, accepted = mem.consolidate_facts(_t(spark, root, "memory_facts"), _t(spark, root, "fact_updates"))
    write_output(spark, accepted, "consolidate_facts", "accepted")
    return facts


def pack_context(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines per user that fit the prompt budget."""
    return mem.pack_context(_t(spark, root, "memory_facts"), 2000, 500)


def memory_update_cycle(spark: SparkSession, root: str) -> DataFrame:
    """One full update cycle written as a new fact table.

    Order: explicit removals of existing facts, the stale review (removals and
    extensions), merging of new proposals, then consolidation.
    """
    job = "memory_update_cycle"
    facts = _t(spark, root, "memory_facts")
    updates = _t(spark, root, "fact_updates")
    review = write_output(spark, mem.apply_review(facts, updates, AS_OF, 10), job, "review")
    removed = review.where(F.col("decision") == "remove").select("fact_id")
    extended = review.where(F.col("decision") == "extend").select(
        "fact_id", F.col("new_expected_valid_days").alias("_evd"))
    after_review = facts.join(removed, "fact_id", "left_anti").join(extended, "fact_id", "left") \
        .withColumn("expected_valid_days", F.coalesce("_evd", "expected_valid_days")).drop("_evd")
    merged, log = mem.merge_facts(after_review, updates, as_of=AS_OF)
    write_output(spark, log, job, "merge_log")
    merged = write_output(spark, merged, job, "merged")
    consolidated, accepted = mem.consolidate_facts(merged, updates)
    write_output(spark, accepted, job, "consolidations")
    return write_output(spark, consolidated, job, "memory_facts")


# ---------------------------------------------------------------- reference SQL
# Plain SQL of what some jobs return, over views named like the tables; used by the tests.

STALE_FACTS_SQL = """
SELECT fact_id, user_id, agent,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(created_at)) / 86400000000) AS BIGINT)
         AS age_days,
       CAST(CASE WHEN expected_valid_days > 0 THEN expected_valid_days ELSE 90 END AS BIGINT) AS lifetime_days
FROM memory_facts
WHERE created_at IS NOT NULL AND category IS DISTINCT FROM 'correction'
  AND CAST(epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(created_at) AS HUGEINT)
      > CAST(CASE WHEN expected_valid_days > 0 THEN expected_valid_days ELSE 90 END AS HUGEINT) * 86400000000
"""

APPLY_REVIEW_SQL = f"""
WITH stale AS (SELECT s.*, f.confidence FROM ({STALE_FACTS_SQL}) s JOIN memory_facts f USING (fact_id)),
removal AS (SELECT DISTINCT fact_id FROM fact_updates WHERE action = 'remove' AND fact_id IS NOT NULL),
ext AS (SELECT fact_id, max(extend_days) AS d FROM fact_updates WHERE action = 'extend' AND extend_days > 0
        GROUP BY fact_id),
removed AS (
  SELECT fact_id, user_id, agent FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, agent ORDER BY coalesce(confidence, 0.5), fact_id) AS rn
    FROM stale WHERE fact_id IN (SELECT fact_id FROM removal)) WHERE rn <= 10)
SELECT fact_id, user_id, agent, 'remove' AS decision, CAST(NULL AS BIGINT) AS new_expected_valid_days FROM removed
UNION ALL
SELECT fact_id, user_id, agent, 'extend', CAST(least(age_days + d, 3650) AS BIGINT)
FROM stale JOIN ext USING (fact_id) WHERE fact_id NOT IN (SELECT fact_id FROM removal)
"""

DUPLICATE_FACTS_SQL = r"""
WITH k AS (
  SELECT fact_id, user_id, agent,
         first_value(fact_id) OVER (PARTITION BY user_id, agent, lower(regexp_replace(content, '^\s+|\s+$', '', 'g'))
                                    ORDER BY created_at NULLS LAST, fact_id) AS keeper_id
  FROM memory_facts)
SELECT fact_id, user_id, agent, keeper_id FROM k WHERE fact_id <> keeper_id
"""

CONSOLIDATION_CANDIDATES_SQL = """
WITH e AS (SELECT * FROM memory_facts WHERE category IS NOT NULL AND category <> 'correction'),
sizes AS (SELECT user_id, agent, category, count(*) AS n FROM e GROUP BY ALL HAVING count(*) >= 8),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, agent ORDER BY n DESC, category) AS group_rank
           FROM sizes),
firsts AS (SELECT *, row_number() OVER (PARTITION BY user_id, agent, category
                                        ORDER BY created_at NULLS LAST, fact_id) AS i FROM e)
SELECT r.user_id, r.agent, r.category, CAST(r.group_rank AS INTEGER) AS group_rank, r.n AS facts_in_category,
       f.fact_id
FROM ranked r JOIN firsts f
  ON f.user_id IS NOT DISTINCT FROM r.user_id AND f.agent IS NOT DISTINCT FROM r.agent AND f.category = r.category
WHERE r.group_rank <= 3 AND f.i <= 8
"""

SEARCH_FACTS_SQL = """
SELECT user_id, agent, CAST(rank AS INTEGER) AS rank, fact_id, score FROM (
  SELECT user_id, agent, fact_id, CAST(coalesce(confidence, 0.5) AS DOUBLE) AS score,
         row_number() OVER (PARTITION BY user_id, agent ORDER BY coalesce(confidence, 0.5) DESC, fact_id) AS rank
  FROM memory_facts WHERE contains(lower(content), 'python'))
WHERE rank <= 5
"""
