"""Patent portfolio scoring: cleaning, enterprise names, peer quantiles, scores and ranks.

Patent exports keep every number as text and pack lists into delimited strings.
These operators parse them with built-in expressions (so the work stays inside
code generation), split the lists with array functions, and aggregate with
partial (map-side) aggregation, which keeps the hot applicant and the hot
subclass from landing whole in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.ranking import top_per_group

HOME_COUNTRY = "中国"  # the country whose patents form the second peer scope ("china")
VALID_STATUSES = ("有效", "审查中")  # legal status: valid, under examination
LEVELS = [round(i / 100, 2) for i in range(1, 100)]  # the 99 quantile levels 0.01 .. 0.99

# Rank levels of the composite peer percentile, highest first.
RANK_LEVELS = [(90, "leading"), (70, "excellent"), (50, "above_average"), (30, "average"), (10, "lagging")]
RANK_FLOOR = "bottom"


# ---------------------------------------------------------------- parsing

def parse_int(c: Column) -> Column:
    """Whole integer text with an optional sign; anything else (or overflow) is null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def parse_filing_date(c: Column) -> Column:
    """A calendar date from ``YYYY-MM-DD``, ``YYYY/M/D``, ``YYYYMMDD`` or ``YYYY-MM-DD HH:MM:SS``.

    Each shape is rewritten to ``yyyy-MM-dd HH:mm:ss`` and parsed strictly, so
    impossible dates (February 30th, month 13) come out null.
    """
    midnight = F.lit(" 00:00:00")
    slash = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    canonical = (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(c, midnight))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), c)
        .when(c.rlike(r"^[0-9]{8}$"),
              F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"),
                       F.substring(c, 7, 2), midnight))
        .when(c.rlike(slash),
              F.concat(F.regexp_extract(c, slash, 1), F.lit("-"),
                       F.lpad(F.regexp_extract(c, slash, 2), 2, "0"), F.lit("-"),
                       F.lpad(F.regexp_extract(c, slash, 3), 2, "0"), midnight))
    )
    return F.to_date(F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss")))


def split_names(c: Column, sep: str) -> Column:
    """Trimmed, non-empty items of a delimited list (repeats kept)."""
    return F.filter(F.transform(F.split(c, sep, -1), lambda x: F.trim(x)), lambda x: x != "")


def applicant_list(c: Column) -> Column:
    """Names of a comma-separated normalised applicant list, trimmed, empty ones dropped."""
    return split_names(c, ",")


def row_enterprises(applicants: Column, owners: Column) -> Column:
    """Distinct applicant and owner names of one row, each longer than one byte."""
    joined = F.concat(F.split(applicants, ";", -1), F.split(owners, ";", -1))
    return F.array_distinct(F.filter(F.transform(joined, lambda x: F.trim(x)), lambda x: F.octet_length(x) > 1))


def row_subclasses(ipc_codes: Column) -> Column:
    """Four-character subclasses of a ``;`` list of class codes, empty ones dropped."""
    return F.filter(F.transform(F.split(ipc_codes, ";", -1), lambda x: F.substring(F.trim(x), 1, 4)),
                    lambda x: x != "")


def parsed(patents: DataFrame) -> DataFrame:
    """Raw rows with typed ``filed_on``, ``subclass``, ``cited``, ``family``, ``claims`` and ``value_score``."""
    return patents.select(
        "*",
        parse_filing_date(F.col("application_date")).alias("filed_on"),
        F.substring("ipc_main", 1, 4).alias("subclass"),
        parse_int(F.col("cited_count")).alias("cited"),
        parse_int(F.col("family_count")).alias("family"),
        parse_int(F.col("claims_num")).alias("claims"),
        parse_int(F.col("patent_value_score")).alias("value_score"),
    )


# ---------------------------------------------------------------- cleaning

CLEAN_COLUMNS = ["application_num", "filed_on", "subclass", "cited", "family", "claims", "value_score",
                 "applicants_normal", "country_name"]


def clean_records(patents: DataFrame, min_year: int = 2000) -> DataFrame:
    """One dated record per application filed in or after ``min_year``.

    Copies of an application that disagree are resolved by keeping the smallest
    (subclass, cited, family, claims, value_score, applicants_normal, country_name),
    nulls first: a ``min`` over a struct, which Spark pre-aggregates before the
    shuffle instead of sorting every copy.
    """
    rows = parsed(patents).where(F.col("filed_on").isNotNull() & (F.year("filed_on") >= min_year))
    order = ["subclass", "cited", "family", "claims", "value_score", "applicants_normal", "country_name", "filed_on"]
    best = rows.groupBy("application_num").agg(F.min(F.struct(*order)).alias("_best"))
    return best.select("application_num", *[F.col(f"_best.{c}").alias(c) for c in order]).select(*CLEAN_COLUMNS)


def enterprise_rows(patents: DataFrame) -> DataFrame:
    """Every raw row once per distinct enterprise name among its applicants and owners."""
    return parsed(patents).withColumn(
        "enterprise_name", F.explode(row_enterprises(F.col("applicants"), F.col("owners"))))


def patent_enterprises(patents: DataFrame) -> DataFrame:
    return enterprise_rows(patents).select("application_num", "enterprise_name")


# ---------------------------------------------------------------- peer baselines

def with_scopes(clean: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Each row once in scope 'global' and once more in 'china' when filed in the home country."""
    scopes = F.when(F.col("country_name") == home_country, F.array(F.lit("global"), F.lit("china"))).otherwise(
        F.array(F.lit("global")))
    return clean.where(F.col("subclass") != "").withColumn("scope", F.explode(scopes))


def _dist(c: str, approx: bool) -> Column:
    if approx:
        # Rank error at most 1/10000 of n, well inside one quantile step.
        return F.percentile_approx(c, LEVELS, 10000).cast("array<double>")
    return F.percentile(F.col(c).cast("double"), LEVELS)


def industry_quantiles(clean: DataFrame, approx: bool = False, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Per scope and subclass: counts, means and 99-point quantile arrays.

    The exact quantiles keep a value -> count map per group, so memory follows the
    number of distinct values rather than rows; ``approx`` uses Spark's bounded
    quantile sketch instead.
    """
    rows = with_scopes(clean, home_country)
    keys = ["scope", "subclass"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("patent_count"),
        F.avg("cited").alias("avg_cited"), F.avg("family").alias("avg_family"),
        F.avg("claims").alias("avg_claims"), F.avg("value_score").alias("avg_value"),
        _dist("cited", approx).alias("cited_dist"), _dist("family", approx).alias("family_dist"),
        _dist("claims", approx).alias("claims_dist"), _dist("value_score", approx).alias("value_dist"),
    )
    per_applicant = rows.select(*keys, F.explode(applicant_list(F.col("applicants_normal"))).alias("applicant")) \
        .groupBy(*keys, "applicant").agg(F.count(F.lit(1)).alias("patents"))
    density = per_applicant.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("enterprise_count"), F.avg("patents").alias("avg_density"),
        _dist("patents", approx).alias("density_dist"),
    )
    return stats.join(density, keys, "inner").select(
        *keys, "patent_count", "enterprise_count", "avg_cited", "avg_family", "avg_claims", "avg_value",
        "avg_density", "density_dist", "cited_dist", "family_dist", "claims_dist", "value_dist",
    )


# ---------------------------------------------------------------- enterprise placement

def enterprise_top_subclasses(patents: DataFrame, k: int = 3) -> DataFrame:
    """Each enterprise's ``k`` largest subclasses by distinct (subclass, cited, family, claims) profiles."""
    profiles = enterprise_rows(patents).select(
        "enterprise_name", F.explode(row_subclasses(F.col("ipc_codes"))).alias("subclass"),
        "cited", "family", "claims",
    ).distinct()
    per_class = profiles.groupBy("enterprise_name", "subclass").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("cited").alias("avg_cited"),
        F.avg("family").alias("avg_family"), F.avg("claims").alias("avg_claims"),
    )
    top = top_per_group(per_class, ["enterprise_name"], [F.col("cnt").desc(), F.col("subclass").asc()], k, "rank")
    return top.select("enterprise_name", F.col("rank").cast("int").alias("rank"), "subclass", "cnt",
                      "avg_cited", "avg_family", "avg_claims")


def first_filings(patents: DataFrame) -> DataFrame:
    """Earliest parsed filing date of each enterprise over all its rows (any year)."""
    return enterprise_rows(patents).where(F.col("filed_on").isNotNull()).groupBy("enterprise_name").agg(
        F.min("filed_on").alias("first_filed_on"))


def span_years(first: Column, as_of: date) -> Column:
    """Years from the first filing to ``as_of``, plus half a year."""
    return F.datediff(F.lit(as_of), first) / F.lit(365.25) + F.lit(0.5)


def peer_percentile(value: Column, quantiles: Column) -> Column:
    """100 above the top quantile, else 100 * i / 99 for the first 1-based index with value <= q[i]."""
    v = F.coalesce(value.cast("double"), F.lit(0.0))
    first_at_least = F.array_position(F.transform(quantiles, lambda q: v <= q), True)
    return F.when(v > F.element_at(quantiles, 99), F.lit(100.0)).otherwise(first_at_least * F.lit(100.0) / F.lit(99))


def peer_percentiles(top: DataFrame, quantiles: DataFrame, first: DataFrame, as_of: date) -> DataFrame:
    """Each enterprise's top subclasses placed against every scope's peer arrays."""
    q = quantiles.select("scope", "subclass", "density_dist", "cited_dist", "family_dist")
    rows = top.join(first, "enterprise_name").join(q, "subclass")
    density = F.col("cnt") / span_years(F.col("first_filed_on"), as_of)
    return rows.select(
        "enterprise_name", "scope", "subclass", "cnt",
        peer_percentile(density, F.col("density_dist")).alias("pct_density"),
        peer_percentile(F.col("avg_cited"), F.col("cited_dist")).alias("pct_cited"),
        peer_percentile(F.col("avg_family"), F.col("family_dist")).alias("pct_family"),
    )


def rank_level(score: Column) -> Column:
    out = None
    for bound, name in RANK_LEVELS:
        out = F.when(score >= bound, F.lit(name)) if out is None else out.when(score >= bound, F.lit(name))
    return out.otherwise(F.lit(RANK_FLOOR))


def rank_enterprises(percentiles: DataFrame) -> DataFrame:
    """Count-weighted mean percentiles per enterprise and scope, with composite and level.

    A group holds at most three rows (the top subclasses), so collecting its
    subclass list is bounded.
    """
    weight = F.col("cnt")
    agg = percentiles.groupBy("enterprise_name", "scope").agg(
        *[(F.sum(F.col(c) * weight) / F.sum(weight)).alias(c) for c in ("pct_density", "pct_cited", "pct_family")],
        F.sort_array(F.collect_list(F.struct((-weight).alias("neg"), F.col("subclass"), weight.alias("cnt"))))
        .alias("_top"),
    )
    composite = (F.col("pct_density") + F.col("pct_cited") + F.col("pct_family")) / F.lit(3)
    return agg.select(
        "enterprise_name", "scope",
        F.col("_top")[0]["subclass"].alias("main_subclass"),
        F.transform("_top", lambda s: s["subclass"]).alias("top3_subclasses"),
        F.transform("_top", lambda s: s["cnt"]).alias("top3_counts"),
        "pct_density", "pct_cited", "pct_family",
        composite.alias("pct_composite"),
        rank_level(composite).alias("level"),
    )


def level_counts(ranks: DataFrame) -> DataFrame:
    """How many enterprises fall in each level, per scope."""
    return ranks.groupBy("scope", "level").agg(F.count(F.lit(1)).alias("enterprises"))


# ---------------------------------------------------------------- features and scores

def enterprise_features(patents: DataFrame, as_of: date, recent_years: int = 3) -> DataFrame:
    """Per enterprise: counts, breadth, first and recent filings, sums and means, company attributes.

    Subclass and industry breadth are counted from distinct (enterprise, item)
    pairs in their own aggregations, so the hot enterprise never builds a large set
    in one task.
    """
    rows = enterprise_rows(patents)
    recent_from = F.add_months(F.lit(as_of), -12 * recent_years)
    base = rows.groupBy("enterprise_name").agg(
        F.count(F.lit(1)).alias("patent_count"),
        F.size(F.collect_set("patent_type")).cast("bigint").alias("patent_types"),
        F.min("filed_on").alias("first_filed_on"),
        F.max("filed_on").alias("last_filed_on"),
        F.count_if(F.col("filed_on") >= recent_from).alias("recent_filings"),
        F.sum("cited").cast("bigint").alias("total_cited"),
        F.sum("refs").cast("bigint").alias("total_refs"),
        F.avg("claims").alias("avg_claims"),
        F.avg("family").alias("avg_family"),
        F.avg("inventor_count").alias("avg_inventors"),
        F.avg("applicant_count").alias("avg_applicants"),
        F.sum("transfers").cast("bigint").alias("total_transfers"),
        F.sum("licences").cast("bigint").alias("total_licences"),
        F.sum("pledges").cast("bigint").alias("total_pledges"),
        F.sum("reexaminations").cast("bigint").alias("total_reexaminations"),
        F.sum("invalidations").cast("bigint").alias("total_invalidations"),
        F.sum("lawsuits").cast("bigint").alias("total_lawsuits"),
        F.count_if(F.col("legal_status").isin(*VALID_STATUSES)).alias("valid_count"),
        F.count_if(F.col("digital") != "").alias("digital_count"),
        F.count_if(F.col("green") != "").alias("green_count"),
        # Company attributes repeat on every row of an enterprise; take the smallest filled one for a stable pick.
        F.coalesce(F.min(F.nullif("company_type", F.lit(""))), F.lit("")).alias("company_type"),
        F.coalesce(F.min(F.nullif("tech_flag", F.lit(""))), F.lit("")).alias("tech_flag"),
        F.coalesce(F.min(F.nullif("company_size", F.lit(""))), F.lit("")).alias("company_size"),
        F.coalesce(F.min(F.nullif("listing", F.lit(""))), F.lit("")).alias("listing"),
    )
    subclasses = rows.where(F.col("ipc_codes") != "").select(
        "enterprise_name", F.explode(row_subclasses(F.col("ipc_codes"))).alias("item")
    ).distinct().groupBy("enterprise_name").agg(F.count(F.lit(1)).alias("subclasses"))
    industries = rows.where(F.col("strategic_industries") != "").select(
        "enterprise_name", F.explode(split_names(F.col("strategic_industries"), ";")).alias("item")
    ).distinct().groupBy("enterprise_name").agg(F.count(F.lit(1)).alias("industries"))
    return (
        base.join(subclasses, "enterprise_name", "left").join(industries, "enterprise_name", "left")
        .withColumn("subclasses", F.coalesce("subclasses", F.lit(0)).cast("bigint"))
        .withColumn("industries", F.coalesce("industries", F.lit(0)).cast("bigint"))
        .withColumn("span_years", span_years(F.col("first_filed_on"), as_of))
        .withColumn("density", F.col("patent_count") / F.col("span_years"))
        .withColumn("recent_share", F.col("recent_filings") / F.col("patent_count"))
    )


def _cap(x: Column) -> Column:
    return F.least(x, F.lit(100.0))


def _flag(cond: Column, points: float) -> Column:
    return F.when(cond, F.lit(points)).otherwise(F.lit(0.0))


DIMENSIONS = ["quantity", "quality", "layout", "commercial", "research", "legal", "qualification"]
# Weight of each dimension in the total score.
WEIGHTS = {"quantity": 0.15, "quality": 0.20, "layout": 0.15, "commercial": 0.15,
           "research": 0.10, "legal": 0.10, "qualification": 0.15}


def score_enterprises(features: DataFrame) -> DataFrame:
    """Seven dimension scores (each term capped at 100) and their weighted total."""
    f = F.col
    zero = F.lit(0)
    scores = {
        "quantity": _cap(f("density") * 20) * 0.5 + _cap(f("patent_types") * 20) * 0.3 + f("recent_share") * 100 * 0.2,
        "quality": _cap(F.coalesce(f("total_cited"), zero) * 2) * 0.3 + _cap(f("avg_claims") * 5) * 0.25
        + _cap(f("avg_family") * 20) * 0.25 + _cap(F.coalesce(f("total_refs"), zero).cast("double")) * 0.2,
        "layout": _cap(f("subclasses") * 5) * 0.3 + _cap(f("industries") * 20) * 0.25
        + _flag(f("digital_count") > 0, 100) * 0.25 + _flag(f("green_count") > 0, 100) * 0.2,
        "commercial": _cap(F.coalesce(f("total_transfers"), zero) * 10) * 0.35
        + _cap(F.coalesce(f("total_licences"), zero) * 10) * 0.30
        + _cap(F.coalesce(f("total_pledges"), zero) * 10) * 0.35,
        "research": _cap(f("avg_inventors") * 10) * 0.5 + _cap(f("avg_applicants") * 20) * 0.5,
        "legal": _cap(f("valid_count") / f("patent_count") * 100) * 0.4
        + sum(F.greatest(100 - _cap(F.coalesce(f(c), zero) * 20), F.lit(0.0)) * 0.2
              for c in ("total_reexaminations", "total_invalidations", "total_lawsuits")),
        "qualification": _flag((f("tech_flag") != "") & (f("tech_flag") != "0"), 100) * 0.3
        + F.when(f("listing") == "上市", 100).when(f("listing") != "", 50).otherwise(0) * 0.25
        + F.when(f("company_size") == "大型", 100).when(f("company_size") == "中型", 70)
        .when(f("company_size") == "小型", 50).otherwise(0) * 0.25
        + F.when(f("company_type").contains("高新技术"), 100).when(f("company_type") != "", 50).otherwise(0) * 0.2,
    }
    total = sum(scores[d] * WEIGHTS[d] for d in DIMENSIONS)
    return features.select(
        "enterprise_name", "patent_count", "span_years", "density", "recent_share",
        *[scores[d].cast("double").alias(f"{d}_score") for d in DIMENSIONS],
        total.cast("double").alias("total_score"),
    )


# Grade names by lower bound of a dimension score.
GRADES = [(80, "strong"), (60, "good"), (40, "fair")]
GRADE_FLOOR = "weak"


def grade(score: Column) -> Column:
    out = None
    for bound, name in GRADES:
        out = F.when(score >= bound, F.lit(name)) if out is None else out.when(score >= bound, F.lit(name))
    return out.otherwise(F.lit(GRADE_FLOOR))


def diagnose_enterprises(scores: DataFrame) -> DataFrame:
    """Grades, the two strongest dimensions, the weak ones and the risk flags of each enterprise.

    Weaknesses are all dimensions under 40, or else the two lowest. Flags: legal
    under 50, recent filing share under 20%, layout under 40, commercial under 30.
    All work is per row on a seven-element array.
    """
    dims = F.array(*[F.struct(F.col(f"{d}_score").alias("score"), F.lit(d).alias("dimension")) for d in DIMENSIONS])
    ranked_desc = F.sort_array(F.transform(dims, lambda s: F.struct((-s["score"]).alias("k"), s["dimension"].alias("d"))))
    ranked_asc = F.sort_array(F.transform(dims, lambda s: F.struct(s["score"].alias("k"), s["dimension"].alias("d"))))
    under_40 = F.transform(F.filter(ranked_asc, lambda s: s["k"] < 40), lambda s: s["d"])
    flags = F.filter(F.array(
        F.when(F.col("legal_score") < 50, F.lit("legal_risk")),
        F.when(F.col("recent_share") < 0.2, F.lit("low_recent_activity")),
        F.when(F.col("layout_score") < 40, F.lit("narrow_layout")),
        F.when(F.col("commercial_score") < 30, F.lit("weak_commercialisation")),
    ), lambda x: x.isNotNull())
    return scores.select(
        "enterprise_name", "total_score", grade(F.col("total_score")).alias("overall_grade"),
        *[grade(F.col(f"{d}_score")).alias(f"{d}_grade") for d in DIMENSIONS],
        F.transform(F.slice(ranked_desc, 1, 2), lambda s: s["d"]).alias("strengths"),
        F.when(F.size(under_40) > 0, under_40)
        .otherwise(F.transform(F.slice(ranked_asc, 1, 2), lambda s: s["d"])).alias("weaknesses"),
        flags.alias("flags"),
    )

