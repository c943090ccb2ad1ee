"""Remembered facts: staleness review, deduplication, consolidation, search, merging and packing.

Facts belong to a (user_id, agent) group; a null agent (the default agent) and a
null user are groups of their own, so every join on the group key is null-safe.
Per-group top-k selections use ``row_number() <= k``, which Spark turns into a
group limit applied before the shuffle, so a hot user's group never reaches one
task whole.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ranking import top_per_group
from quarry.operators.documents import cjk_chars, token_estimate
from quarry.operators.runs import parse_instant

GROUP = ["user_id", "agent"]
PROTECTED = ("correction",)  # categories never aged out or merged
DEFAULT_LIFETIME_DAYS = 90
MAX_EXTENDED_DAYS = 3650
MAX_NEW_LIFETIME_DAYS = 1800
MISSING_CONFIDENCE = 0.5
DAY_US = 86_400_000_000


def normalized(c: Column) -> Column:
    """Text with surrounding whitespace removed, in lower case."""
    return F.lower(F.regexp_replace(c, r"^(?U)\s+|(?U)\s+$", ""))


def confidence(c: Column | None = None) -> Column:
    """Confidence with a missing value ranked as ``MISSING_CONFIDENCE``."""
    return F.coalesce(F.col("confidence") if c is None else c, F.lit(MISSING_CONFIDENCE))


# ---------------------------------------------------------------- staleness

def lifetime_days(c: Column | None = None) -> Column:
    """The stored lifetime when positive, else the default."""
    c = F.col("expected_valid_days") if c is None else c
    return F.when(c > 0, c).otherwise(F.lit(DEFAULT_LIFETIME_DAYS)).cast("bigint")


def stale_facts(facts: DataFrame, as_of: str | datetime) -> DataFrame:
    """Facts created more than their lifetime before ``as_of`` (protected and undated facts never are).

    The comparison is done on exact microsecond counts as decimals, so a huge
    stored lifetime simply never expires instead of overflowing a timestamp.
    """
    now_us = int(parse_instant(as_of).timestamp()) * 1_000_000
    age_us = F.lit(now_us) - F.unix_micros("created_at")
    life = lifetime_days()
    stale = age_us.cast("decimal(38,0)") > life.cast("decimal(38,0)") * F.lit(DAY_US)
    protected = F.coalesce(F.col("category").isin(*PROTECTED), F.lit(False))
    return facts.where(F.col("created_at").isNotNull() & ~protected & stale).select(
        "fact_id", "user_id", "agent",
        F.floor(age_us / F.lit(DAY_US)).cast("bigint").alias("age_days"), life.alias("lifetime_days"))


def apply_review(facts: DataFrame, updates: DataFrame, as_of: str | datetime, max_removals: int = 10) -> DataFrame:
    """Removals (least confident first, at most ``max_removals`` per group) and extensions of stale facts."""
    stale = stale_facts(facts, as_of).join(facts.select("fact_id", "confidence"), "fact_id")
    removal = updates.where(F.col("action") == "remove").select("fact_id").distinct()
    extension = updates.where((F.col("action") == "extend") & (F.col("extend_days") > 0)).groupBy("fact_id").agg(
        F.max("extend_days").alias("_extend"))
    proposed = stale.join(removal, "fact_id", "left_semi")
    removed = top_per_group(proposed, GROUP, [confidence().asc(), F.col("fact_id").asc()], max_removals, "_r").select(
        "fact_id", "user_id", "agent", F.lit("remove").alias("decision"),
        F.lit(None).cast("bigint").alias("new_expected_valid_days"))
    extended = stale.join(removal, "fact_id", "left_anti").join(extension, "fact_id").select(
        "fact_id", "user_id", "agent", F.lit("extend").alias("decision"),
        F.least(F.col("age_days") + F.col("_extend"), F.lit(MAX_EXTENDED_DAYS)).cast("bigint")
        .alias("new_expected_valid_days"))
    return removed.unionByName(extended)


# ---------------------------------------------------------------- duplicates and candidates

def _first_order() -> list[Column]:
    return [F.col("created_at").asc_nulls_last(), F.col("fact_id").asc()]


def duplicate_facts(facts: DataFrame) -> DataFrame:
    """Non-keeper facts whose normalised text repeats within their group.

    The keeper of each text is found with a partial ``min`` aggregate (earliest
    creation, nulls last, then smallest id) and joined back null-safely.
    """
    keyed = facts.select("fact_id", *GROUP, "created_at", normalized(F.col("content")).alias("_norm"))
    keepers = keyed.groupBy(*GROUP, "_norm").agg(
        F.min(F.struct(F.col("created_at").isNull().alias("n"), "created_at", "fact_id")).alias("_k"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 1)
    k = keepers.alias("k")
    f = keyed.alias("f")
    cond = (F.col("f.user_id").eqNullSafe(F.col("k.user_id")) & F.col("f.agent").eqNullSafe(F.col("k.agent"))
            & (F.col("f._norm") == F.col("k._norm")))
    return f.join(k, cond).where(F.col("f.fact_id") != F.col("k._k.fact_id")).select(
        F.col("f.fact_id").alias("fact_id"), F.col("f.user_id").alias("user_id"), F.col("f.agent").alias("agent"),
        F.col("k._k.fact_id").alias("keeper_id"))


def consolidation_candidates(facts: DataFrame, min_facts: int = 8, groups: int = 3, sources: int = 8) -> DataFrame:
    """The largest unprotected categories of each group, each with its first facts."""
    eligible = facts.where(F.col("category").isNotNull() & ~F.col("category").isin(*PROTECTED))
    sizes = eligible.groupBy(*GROUP, "category").agg(F.count(F.lit(1)).alias("facts_in_category")).where(
        F.col("facts_in_category") >= min_facts)
    ranked = top_per_group(sizes, GROUP, [F.col("facts_in_category").desc(), F.col("category").asc()], groups,
                           "group_rank")
    firsts = top_per_group(eligible.select("fact_id", *GROUP, "category", "created_at"),
                           [*GROUP, "category"], _first_order(), sources, "_i")
    r = ranked.alias("r")
    s = firsts.alias("s")
    cond = (F.col("s.user_id").eqNullSafe(F.col("r.user_id")) & F.col("s.agent").eqNullSafe(F.col("r.agent"))
            & (F.col("s.category") == F.col("r.category")))
    return s.join(r, cond).select(
        F.col("r.user_id").alias("user_id"), F.col("r.agent").alias("agent"), F.col("r.category").alias("category"),
        F.col("r.group_rank").cast("int").alias("group_rank"), F.col("r.facts_in_category").alias("facts_in_category"),
        F.col("s.fact_id").alias("fact_id"))


def search_facts(facts: DataFrame, query: str, k: int = 5) -> DataFrame:
    """Top ``k`` facts per group containing ``query`` (any letter case), most confident first."""
    if not query or not query.strip():
        return facts.sparkSession.createDataFrame(
            [], "user_id string, agent string, rank int, fact_id string, score double")
    hits = facts.where(F.lower("content").contains(query.lower())).withColumn("score", confidence().cast("double"))
    top = top_per_group(hits, GROUP, [F.col("score").desc(), F.col("fact_id").asc()], k, "rank")
    return top.select("user_id", "agent", F.col("rank").cast("int").alias("rank"), "fact_id", "score")


# ---------------------------------------------------------------- merging proposals

UPLOAD_PATTERN = r"(?i)\b(upload(ed|s)?|attach(ed|ment)s?)\b"  # facts about uploads are session-bound


def merge_facts(facts: DataFrame, updates: DataFrame, threshold: float = 0.7, max_facts: int = 100,
                as_of: str | datetime = "2026-04-01T00:00:00Z") -> tuple[DataFrame, DataFrame]:
    """Merge ``add`` proposals into the fact table.

    A proposal naming an existing fact revises it when its ``base_revision`` is
    the fact's current revision (the revision then grows by one) and is a
    conflict otherwise. Additions and revisions must have a text, reach ``threshold``
    confidence, not be about uploads and not repeat another fact of the group (the
    existing fact wins, then revisions, then the earlier proposal). Lifetimes are
    capped at 1,800 days, and a proposal without one leaves it open; each group keeps its
    ``max_facts`` most confident facts. Returns (new fact table, decision log).
    """
    now = F.lit(parse_instant(as_of)).cast("timestamp")
    adds = updates.where(F.col("action") == "add").select(
        "update_id", *GROUP, "proposed_at", "fact_id", "content", "category", "confidence", "expected_valid_days",
        "base_revision")
    # A proposal can only revise a fact of its own user and agent.
    current = facts.select(F.col("fact_id").alias("_fact"), *[F.col(c).alias(f"_{c}") for c in GROUP],
                           F.col("revision").alias("_rev"))
    same_owner = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    targeted = adds.where(F.col("fact_id").isNotNull()).join(
        current, [F.col("fact_id") == F.col("_fact"), *same_owner], "left").drop("_fact", *[f"_{c}" for c in GROUP])
    text = normalized(F.col("content"))
    sound = F.coalesce((text != "") & (confidence() >= threshold) & ~F.col("content").rlike(UPLOAD_PATTERN), F.lit(False))
    at_current = F.coalesce(F.col("base_revision") == F.col("_rev"), F.lit(False))
    existing = facts.select(*GROUP, text.alias("_norm"), F.col("fact_id").alias("_other"))
    same_group = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in GROUP]
    sound_revisions = targeted.where(at_current & sound).withColumn("_norm", text).alias("r").join(
        existing.alias("o"), [*same_group, F.col("r._norm") == F.col("o._norm"), F.col("r.fact_id") != F.col("o._other")],
        "left_anti")
    # One revision per fact and cycle: the earliest proposal at the current revision wins.
    earliest = [F.col("proposed_at").asc(), F.col("update_id").asc()]
    revise = top_per_group(top_per_group(sound_revisions, ["fact_id"], earliest, 1, "_w"), [*GROUP, "_norm"], earliest, 1, "_w2")
    fresh = adds.where(F.col("fact_id").isNull()).unionByName(targeted.where(F.col("_rev").isNull()).drop("_rev"))
    valid = fresh.where(sound).withColumn("_norm", text)
    existing_norm = existing.drop("_other").unionByName(revise.select(*GROUP, "_norm")).distinct()
    e = existing_norm.alias("e")
    v = valid.alias("v")
    new_text = v.join(e, F.col("v.user_id").eqNullSafe(F.col("e.user_id")) & F.col("v.agent").eqNullSafe(
        F.col("e.agent")) & (F.col("v._norm") == F.col("e._norm")), "left_anti")
    first_copy = top_per_group(new_text, [*GROUP, "_norm"], earliest, 1, "_c")
    capped_life = F.when(F.col("expected_valid_days") > 0,
                         F.least(F.col("expected_valid_days"), F.lit(MAX_NEW_LIFETIME_DAYS)))
    added = first_copy.select(
        F.concat(F.lit("fact_"), F.col("update_id")).alias("fact_id"), *GROUP, "content", "category",
        F.col("confidence").cast("double").alias("confidence"), F.col("proposed_at").alias("created_at"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("source_error"),
        capped_life.cast("bigint").alias("expected_valid_days"), F.lit(1).alias("revision"))
    rev = revise.select("fact_id", F.col("content").alias("_c"), F.col("category").alias("_cat"),
                        confidence().alias("_conf"), capped_life.alias("_evd"))
    updated = facts.join(rev, "fact_id", "left").select(
        "fact_id", *GROUP,
        F.coalesce("_c", "content").alias("content"), F.coalesce("_cat", "category").alias("category"),
        F.coalesce(F.col("_conf").cast("double"), F.col("confidence")).alias("confidence"),
        F.when(F.col("_c").isNotNull(), now).otherwise(F.col("created_at")).alias("created_at"),
        "source", "source_error",
        F.when(F.col("_c").isNotNull(), F.col("_evd")).otherwise(F.col("expected_valid_days")).cast("bigint").alias("expected_valid_days"),
        (F.col("revision") + F.when(F.col("_c").isNotNull(), 1).otherwise(0)).alias("revision"))
    merged = updated.unionByName(added.select(*updated.columns))
    kept = top_per_group(merged, GROUP, [confidence().desc(), F.col("created_at").desc_nulls_last(),
                                         F.col("fact_id").asc()], max_facts, "_keep").drop("_keep")
    # What was proposed for another revision, or came second, is a conflict.
    outdated = targeted.where(F.col("_rev").isNotNull() & ~at_current).select("update_id").union(sound_revisions.select("update_id"))
    log = adds.join(revise.select("update_id", F.lit("revised").alias("_rv")), "update_id", "left") \
        .join(first_copy.select("update_id", F.lit("added").alias("_ad")), "update_id", "left") \
        .join(outdated.select("update_id", F.lit(True).alias("_t")), "update_id", "left") \
        .select("update_id", *GROUP, "fact_id",
                F.coalesce("_rv", "_ad", F.when(F.col("_t"), F.lit("conflict")), F.lit("rejected")).alias("decision"))
    return kept, log


# ---------------------------------------------------------------- consolidation

def consolidate_facts(facts: DataFrame, updates: DataFrame, threshold: float = 0.7, max_decisions: int = 3,
                      min_sources: int = 2, max_sources: int = 8) -> tuple[DataFrame, DataFrame]:
    """Accept up to ``max_decisions`` consolidations per group, replacing sources with one merged fact.

    A decision is accepted when its distinct existing, unprotected sources of the
    same group number ``min_sources`` to ``max_sources``, none is used by an
    earlier accepted decision, and its confidence (capped at the best source's)
    meets ``threshold``. The merged fact takes the newest source date and
    lasts until the earliest deadline of its sources (at least one day). Returns (new facts, accepted).
    """
    decisions = updates.where(F.col("action") == "consolidate").select(
        "update_id", *GROUP, "proposed_at", "content", "category", "confidence",
        F.array_distinct("source_fact_ids").alias("sources"))
    src = decisions.select("update_id", *GROUP, "proposed_at", F.explode("sources").alias("fact_id"))
    s = src.alias("s")
    f = facts.alias("f")
    joined = s.join(f, (F.col("s.fact_id") == F.col("f.fact_id")) & F.col("s.user_id").eqNullSafe(F.col("f.user_id"))
                    & F.col("s.agent").eqNullSafe(F.col("f.agent")) & ~F.coalesce(
                        F.col("f.category").isin(*PROTECTED), F.lit(False)))
    per = joined.groupBy(F.col("s.update_id").alias("update_id")).agg(
        F.collect_list(F.col("f.fact_id")).alias("_eligible"),
        F.max(F.col("f.confidence")).alias("_best"),
        F.max(F.col("f.created_at")).alias("_newest"),
        F.min(F.unix_timestamp("f.created_at") + 86_400 * lifetime_days(F.col("f.expected_valid_days"))).alias("_due"),
        F.min(lifetime_days(F.col("f.expected_valid_days"))).alias("_shortest"))
    # The merged fact is dated like its newest source and lasts until the first source would have expired.
    per = per.withColumn("_life", F.coalesce(
        F.floor((F.col("_due") - F.unix_timestamp("_newest")) / 86_400), F.col("_shortest"))).drop("_due", "_shortest")
    cand = decisions.join(per, "update_id").where(
        (F.size("_eligible") == F.size("sources")) & (F.size("sources") >= min_sources)
        & (F.size("sources") <= max_sources))
    cand = cand.withColumn("_conf", F.least(confidence(), F.coalesce("_best", F.lit(MISSING_CONFIDENCE)))).where(
        F.col("_conf") >= threshold)
    # Accept in proposal order per group; a decision whose sources overlap an earlier accepted one is skipped.
    # Each group's candidate list is at most its proposals of one cycle; the fold runs on that short array.
    per_group = cand.groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct(
        "proposed_at", "update_id", "sources"))).alias("_cands"))
    init = F.struct(F.array().cast("array<string>").alias("used"), F.array().cast("array<string>").alias("ok"))
    folded = F.aggregate(
        "_cands", init,
        lambda acc, c: F.when(
            (F.size(acc["ok"]) < max_decisions) & (F.size(F.array_intersect(acc["used"], c["sources"])) == 0),
            F.struct(F.concat(acc["used"], c["sources"]).alias("used"),
                     F.concat(acc["ok"], F.array(c["update_id"])).alias("ok"))).otherwise(acc))
    accepted_ids = per_group.select(F.explode(folded["ok"]).alias("update_id"))
    accepted = cand.join(accepted_ids, "update_id")
    merged = accepted.select(
        F.concat(F.lit("fact_"), F.col("update_id")).alias("fact_id"), *GROUP, "content", "category",
        F.col("_conf").cast("double").alias("confidence"), F.col("_newest").alias("created_at"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("source_error"),
        F.greatest(F.col("_life"), F.lit(1)).cast("bigint").alias("expected_valid_days"), F.lit(1).alias("revision"))
    consumed = accepted.select(F.explode("sources").alias("fact_id"))
    kept = facts.join(consumed, "fact_id", "left_anti")
    return kept.unionByName(merged.select(*kept.columns)), accepted.select(
        "update_id", *GROUP, "sources", F.col("_conf").alias("confidence"))


# ---------------------------------------------------------------- packing into a prompt

GUARANTEED = ("correction",)  # categories packed first, under their own budget


def pack_context(facts: DataFrame, max_tokens: int = 2000, guaranteed_tokens: int = 500,
                 header_tokens: int = 20) -> DataFrame:
    """Fact lines per user that fit the prompt budget, guaranteed categories first.

    Lines are ``- [category] content`` ordered by confidence (missing counts as 0
    here). Each tier keeps the prefix of lines whose running token total fits its
    budget and stops at the first line that does not; the open tier's budget is
    what the header and the guaranteed lines leave.
    """
    line = F.concat(F.lit("- ["), F.coalesce("category", F.lit("")), F.lit("] "), F.col("content"))
    rows = facts.where(F.col("content").isNotNull()).select("user_id", "fact_id", "category", line.alias("line"),
                        F.coalesce("confidence", F.lit(0.0)).alias("_conf"),
                        F.when(F.col("category").isin(*GUARANTEED), 0).otherwise(1).alias("tier"))
    rows = rows.withColumn("tokens", token_estimate(F.length("line"), cjk_chars(F.col("line"))) + 1)
    ranking = [F.col("_conf").desc(), F.col("fact_id")]
    # Every line costs at least two tokens, so no tier can hold more than half as many lines:
    # a per-group limit (applied before the shuffle) bounds what the running sum sorts.
    rows = top_per_group(rows, ["user_id", "tier"], ranking, max_tokens // 2, "_pre")
    order = Window.partitionBy("user_id", "tier").orderBy(*ranking)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_run", F.sum("tokens").over(upto))
    # A line fits while the running total stays within budget; the first that does not ends its tier.
    guaranteed = rows.where((F.col("tier") == 0) & (F.col("_run") <= guaranteed_tokens))
    used = guaranteed.groupBy("user_id").agg(F.max("_run").alias("_used"))
    open_tier = rows.where(F.col("tier") == 1).join(used, "user_id", "left").where(
        F.col("_run") <= F.lit(max_tokens - header_tokens) - F.coalesce("_used", F.lit(0)))
    packed = guaranteed.unionByName(open_tier.drop("_used"))
    return packed.select("user_id", "tier", "fact_id", "line", "tokens", F.col("_run").alias("running_tokens"))
