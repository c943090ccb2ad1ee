"""Patent portfolio jobs over ``<root>/patents``.

The scoring pipeline runs in three stages, each persisted so later runs and
retries start from written data: the cleaned records and peer quantile table,
the enterprise scores, and the peer ranks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.operators import landscape as land
from quarry.operators import patents as pt
from quarry.sources.tables import read_table, write_output

MIN_YEAR = 2000
AS_OF = date(2026, 1, 1)


def _patents(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, "patents")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return pt.clean_records(_patents(spark, root), MIN_YEAR)


def clean_patent_records(spark: SparkSession, root: str) -> DataFrame:
    """Dated, typed, one record per application."""
    return _clean(spark, root)


def patent_enterprises(spark: SparkSession, root: str) -> DataFrame:
    """(application, enterprise name) for every applicant and owner of every row."""
    return pt.patent_enterprises(_patents(spark, root))


def industry_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Peer baselines per scope and subclass, written for later scoring runs."""
    return write_output(spark, pt.industry_quantiles(_clean(spark, root)), "industry_quantiles", "quantiles")


def industry_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Peer baselines from quantile sketches, for very large subclasses."""
    return pt.industry_quantiles(_clean(spark, root), approx=True).select(
        "scope", "subclass", "patent_count", "enterprise_count", "avg_cited", "avg_density",
        "cited_dist", "density_dist")


def enterprise_top_subclasses(spark: SparkSession, root: str) -> DataFrame:
    """Three largest subclasses of each enterprise."""
    return pt.enterprise_top_subclasses(_patents(spark, root))


def _percentiles(spark: SparkSession, root: str, quantiles: DataFrame | None = None) -> DataFrame:
    patents = _patents(spark, root)
    quantiles = quantiles if quantiles is not None else pt.industry_quantiles(pt.clean_records(patents, MIN_YEAR))
    return pt.peer_percentiles(pt.enterprise_top_subclasses(patents), quantiles, pt.first_filings(patents), AS_OF)


def peer_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Each enterprise's top subclasses placed among their peers, per scope."""
    return _percentiles(spark, root)


def rank_enterprises(spark: SparkSession, root: str) -> DataFrame:
    """Weighted peer percentiles, composite and level per enterprise and scope; level counts written."""
    ranks = pt.rank_enterprises(_percentiles(spark, root))
    write_output(spark, pt.level_counts(ranks), "rank_enterprises", "level_counts")
    return ranks


def enterprise_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-enterprise counts, breadth, filings, sums, means and company attributes."""
    return pt.enterprise_features(_patents(spark, root), AS_OF)


def score_enterprises(spark: SparkSession, root: str) -> DataFrame:
    """Seven dimension scores and the weighted total per enterprise."""
    return pt.score_enterprises(pt.enterprise_features(_patents(spark, root), AS_OF))


def diagnose_enterprises(spark: SparkSession, root: str) -> DataFrame:
    """Grades, strengths, weaknesses and risk flags per enterprise."""
    return pt.diagnose_enterprises(score_enterprises(spark, root))


def enterprise_patent_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """The whole evaluation: clean, baselines, scores, peer ranks; every stage written.

    Returns one row per enterprise and scope with its scores, diagnosis and peer level.
    """
    job = "enterprise_patent_evaluation"
    patents = _patents(spark, root)
    clean = write_output(spark, pt.clean_records(patents, MIN_YEAR), job, "clean_records")
    quantiles = write_output(spark, pt.industry_quantiles(clean), job, "industry_quantiles")
    scores = write_output(spark, pt.score_enterprises(pt.enterprise_features(patents, AS_OF)), job, "scores")
    diagnosis = pt.diagnose_enterprises(scores)
    ranks = write_output(spark, pt.rank_enterprises(_percentiles(spark, root, quantiles)), job, "ranks")
    write_output(spark, pt.level_counts(ranks), job, "level_counts")
    result = scores.join(diagnosis.drop("total_score"), "enterprise_name").join(ranks, "enterprise_name", "left")
    return write_output(spark, result, job, "result")


def filing_trend(spark: SparkSession, root: str) -> DataFrame:
    """Filings, applicants, growth and stage per year."""
    return land.filing_trend(_clean(spark, root))


def filing_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative filings and rank per year."""
    return land.filing_running_total(_clean(spark, root))


def geographic_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Applications and parent shares from world down to city."""
    return land.geographic_funnel(_patents(spark, root))


def applicant_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 applicants with shares and top-3/5/10 concentration."""
    return land.applicant_concentration(_clean(spark, root), 20)


def collaboration_network(spark: SparkSession, root: str) -> DataFrame:
    """Co-applicant edges and degrees."""
    return land.collaboration_network(_clean(spark, root))


def quality_mix(spark: SparkSession, root: str) -> DataFrame:
    """Legal status and patent type shares per country."""
    return land.quality_mix(_patents(spark, root))


def patent_value_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Weighted value score and tier per application."""
    return land.patent_value_tiers(_patents(spark, root), AS_OF)


def normalize_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Normalised records; the data-quality counts are written alongside."""
    records, quality = land.normalize_portfolio(_patents(spark, root))
    write_output(spark, quality, "normalize_portfolio", "quality")
    return records


def class_landscape(spark: SparkSession, root: str) -> DataFrame:
    """Top classes, home-market gaps and class-by-period counts."""
    return land.class_landscape(_clean(spark, root))


# ---------------------------------------------------------------- reference SQL
# Plain SQL of what some jobs return, over a view named ``patents``; used by the tests.

_PARSED_PATENTS_SQL = r"""
SELECT *,
  CASE
    WHEN regexp_full_match(application_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(application_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(application_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN CAST(try_strptime(application_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(application_date, '[0-9]{8}') THEN CAST(try_strptime(application_date, '%Y%m%d') AS DATE)
    WHEN regexp_full_match(application_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
      THEN CAST(try_strptime(application_date, '%Y/%m/%d') AS DATE)
  END AS filed_on,
  substring(ipc_main, 1, 4) AS subclass,
  CASE WHEN regexp_full_match(cited_count, '[+-]?[0-9]+') THEN TRY_CAST(cited_count AS INTEGER) END AS cited,
  CASE WHEN regexp_full_match(family_count, '[+-]?[0-9]+') THEN TRY_CAST(family_count AS INTEGER) END AS family,
  CASE WHEN regexp_full_match(claims_num, '[+-]?[0-9]+') THEN TRY_CAST(claims_num AS INTEGER) END AS claims,
  CASE WHEN regexp_full_match(patent_value_score, '[+-]?[0-9]+') THEN TRY_CAST(patent_value_score AS INTEGER) END
    AS value_score
FROM patents
"""

CLEAN_PATENT_RECORDS_SQL = f"""
SELECT application_num, filed_on, subclass, cited, family, claims, value_score, applicants_normal, country_name
FROM (
  SELECT *, row_number() OVER (PARTITION BY application_num
      ORDER BY subclass NULLS FIRST, cited NULLS FIRST, family NULLS FIRST, claims NULLS FIRST,
               value_score NULLS FIRST, applicants_normal NULLS FIRST, country_name NULLS FIRST,
               filed_on NULLS FIRST) AS rn
  FROM ({_PARSED_PATENTS_SQL}) WHERE filed_on IS NOT NULL AND year(filed_on) >= 2000
) WHERE rn = 1
"""

FILING_RUNNING_TOTAL_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, filings,
       CAST(SUM(filings) OVER (ORDER BY year) AS BIGINT) AS cumulative,
       CAST(rank() OVER (ORDER BY filings DESC) AS INTEGER) AS year_rank
FROM (SELECT year(filed_on) AS year, COUNT(*) AS filings FROM ({CLEAN_PATENT_RECORDS_SQL}) GROUP BY 1)
"""

QUALITY_MIX_SQL = """
WITH rows AS (SELECT DISTINCT * FROM patents),
long AS (SELECT country_name, 'legal_status' AS dimension, legal_status AS value FROM rows
         UNION ALL SELECT country_name, 'patent_type', patent_type FROM rows),
n AS (SELECT country_name, COUNT(*) AS n FROM rows GROUP BY 1)
SELECT l.country_name, dimension, value, COUNT(*) AS count, COUNT(*) / any_value(n.n) AS share
FROM long l JOIN n USING (country_name) GROUP BY 1, 2, 3
"""

PATENT_ENTERPRISES_SQL = """
SELECT application_num, enterprise_name FROM (
  SELECT application_num, unnest(list_distinct(list_filter(
      list_transform(string_split(applicants, ';') || string_split(owners, ';'), lambda x: trim(x)),
      lambda x: octet_length(encode(x)) > 1))) AS enterprise_name
  FROM patents)
"""


#: Technology branches: name, keywords in titles, prefixes of class codes, applicants.
BRANCHES = [("湿法纺丝", ["纶"], ["D01"], []), ("预氧化", ["恒"], ["C0"], []), ("树脂浸渍", ["新"], ["B2"], [])]


def tag_technology(spark: SparkSession, root: str) -> DataFrame:
    """Patents per technology branch and how well the rules agree with analysts' tags; the tags are written."""
    tags = write_output(spark, land.tag_technology(_patents(spark, root), BRANCHES), "tag_technology", "applications")
    return land.tagging_report(tags, read_table(spark, root, "patent_details"), [name for name, *_ in BRANCHES])


def topic_evolution(spark: SparkSession, root: str) -> DataFrame:
    """LDA topics of patent titles per development stage, linked to the previous stage's topics."""
    from quarry.operators import topics

    patents = _patents(spark, root)
    titles = patents.groupBy("application_num").agg(F.min("title").alias("title"))
    return topics.topic_evolution(pt.clean_records(patents, MIN_YEAR), titles)

_ENTERPRISE_ROWS_SQL = f"""
SELECT p.*, unnest(list_distinct(list_filter(
    list_transform(string_split(applicants, ';') || string_split(owners, ';'), lambda x: trim(x)),
    lambda x: octet_length(encode(x)) > 1))) AS enterprise_name
FROM ({_PARSED_PATENTS_SQL}) p
"""

ENTERPRISE_TOP_SUBCLASSES_SQL = f"""
WITH prof AS (
  SELECT DISTINCT enterprise_name, sc AS subclass, cited, family, claims FROM (
    SELECT enterprise_name, cited, family, claims,
           unnest(list_filter(list_transform(string_split(ipc_codes, ';'), lambda x: substring(trim(x), 1, 4)),
                              lambda x: x <> '')) AS sc
    FROM ({_ENTERPRISE_ROWS_SQL}))),
per AS (SELECT enterprise_name, subclass, count(*) AS cnt, avg(cited) AS avg_cited, avg(family) AS avg_family,
               avg(claims) AS avg_claims FROM prof GROUP BY ALL)
SELECT enterprise_name, CAST(rank AS INTEGER) AS rank, subclass, cnt, avg_cited, avg_family, avg_claims FROM (
  SELECT *, row_number() OVER (PARTITION BY enterprise_name ORDER BY cnt DESC, subclass) AS rank FROM per)
WHERE rank <= 3
"""

GEOGRAPHIC_FUNNEL_SQL = """
WITH loc AS (SELECT application_num,
                    min({'c': country_name, 'p': province, 't': city}) AS l FROM patents GROUP BY 1),
a AS (SELECT l.c AS c, l.p AS p, l.t AS t FROM loc),
n AS (SELECT count(*) AS n FROM a),
cc AS (SELECT c, count(*) AS n FROM a GROUP BY c),
pp AS (SELECT c, p, count(*) AS n FROM a GROUP BY c, p),
tt AS (SELECT c, p, t, count(*) AS n FROM a GROUP BY c, p, t)
SELECT 'world' AS level, '' AS country_name, '' AS province, '' AS city, n AS count, 1.0 AS share FROM n
UNION ALL SELECT 'country', c, '', '', cc.n, cc.n / n.n FROM cc, n
UNION ALL SELECT 'province', pp.c, pp.p, '', pp.n, pp.n / cc.n FROM pp JOIN cc USING (c)
UNION ALL SELECT 'city', tt.c, tt.p, tt.t, tt.n, tt.n / pp.n FROM tt JOIN pp USING (c, p)
"""

APPLICANT_CONCENTRATION_SQL = f"""
WITH c AS ({CLEAN_PATENT_RECORDS_SQL}),
names AS (SELECT DISTINCT application_num,
                 unnest(list_filter(list_transform(string_split(applicants_normal, ','), lambda x: trim(x)),
                                    lambda x: x <> '')) AS applicant FROM c),
per AS (SELECT applicant, count(*) AS patents FROM names GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY patents DESC, applicant) AS rank FROM per),
tot AS (SELECT count(*) AS total FROM c)
SELECT CAST(rank AS INTEGER) AS rank, applicant, patents, patents / total AS share,
       (SELECT sum(patents) FROM r WHERE rank <= 3) / total AS cr3,
       (SELECT sum(patents) FROM r WHERE rank <= 5) / total AS cr5,
       (SELECT sum(patents) FROM r WHERE rank <= 10) / total AS cr10
FROM r, tot WHERE rank <= 20
"""

COLLABORATION_NETWORK_SQL = f"""
WITH c AS ({CLEAN_PATENT_RECORDS_SQL}),
rows AS (SELECT row_number() OVER () AS rid,
                list_distinct(list_filter(list_transform(string_split(applicants_normal, ','), lambda x: trim(x)),
                                          lambda x: x <> '')) AS names FROM c),
ends AS (SELECT rid, unnest(names) AS n FROM rows),
pairs AS (SELECT x.n AS a, y.n AS b FROM ends x JOIN ends y ON x.rid = y.rid AND x.n < y.n),
edges AS (SELECT a, b, count(*) AS weight FROM pairs GROUP BY ALL),
deg AS (SELECT node, count(*) AS degree FROM (SELECT a AS node FROM edges UNION ALL SELECT b FROM edges) GROUP BY 1)
SELECT a, b, weight, da.degree AS degree_a, db.degree AS degree_b
FROM edges JOIN deg da ON da.node = a JOIN deg db ON db.node = b
"""

_LEVELS_SQL = "[" + ", ".join(str(level) for level in pt.LEVELS) + "]"

INDUSTRY_QUANTILES_SQL = f"""
WITH c AS ({CLEAN_PATENT_RECORDS_SQL}),
s AS (SELECT *, 'global' AS scope FROM c WHERE subclass <> ''
      UNION ALL SELECT *, 'china' AS scope FROM c WHERE subclass <> '' AND country_name = '中国'),
st AS (SELECT scope, subclass, count(*) AS patent_count, avg(cited) AS avg_cited, avg(family) AS avg_family,
              avg(claims) AS avg_claims, avg(value_score) AS avg_value,
              quantile_cont(cited, {_LEVELS_SQL}) AS cited_dist, quantile_cont(family, {_LEVELS_SQL}) AS family_dist,
              quantile_cont(claims, {_LEVELS_SQL}) AS claims_dist,
              quantile_cont(value_score, {_LEVELS_SQL}) AS value_dist
       FROM s GROUP BY 1, 2),
ap AS (SELECT scope, subclass, unnest(list_filter(list_transform(string_split(applicants_normal, ','),
                                                                 lambda x: trim(x)), lambda x: x <> '')) AS applicant
       FROM s),
pa AS (SELECT scope, subclass, applicant, count(*) AS patents FROM ap GROUP BY ALL),
d AS (SELECT scope, subclass, count(*) AS enterprise_count, avg(patents) AS avg_density,
             quantile_cont(patents, {_LEVELS_SQL}) AS density_dist FROM pa GROUP BY ALL)
SELECT scope, subclass, patent_count, enterprise_count, avg_cited, avg_family, avg_claims, avg_value, avg_density,
       density_dist, cited_dist, family_dist, claims_dist, value_dist
FROM st JOIN d USING (scope, subclass)
"""

PEER_PERCENTILES_SQL = f"""
WITH top AS ({ENTERPRISE_TOP_SUBCLASSES_SQL}),
q AS ({INDUSTRY_QUANTILES_SQL}),
ff AS (SELECT enterprise_name, min(filed_on) AS first_filed_on FROM ({_ENTERPRISE_ROWS_SQL})
       WHERE filed_on IS NOT NULL GROUP BY 1),
j AS (SELECT t.enterprise_name, q.scope, t.subclass, t.cnt, t.avg_cited, t.avg_family,
             t.cnt / (date_diff('day', ff.first_filed_on, DATE '2026-01-01') / 365.25 + 0.5) AS density,
             q.density_dist, q.cited_dist, q.family_dist
      FROM top t JOIN ff USING (enterprise_name) JOIN q ON q.subclass = t.subclass)
SELECT enterprise_name, scope, subclass, cnt,
       CASE WHEN coalesce(density, 0) > density_dist[99] THEN 100.0
            ELSE 100.0 * list_position(list_transform(density_dist, lambda x: coalesce(density, 0) <= x), true) / 99
       END AS pct_density,
       CASE WHEN coalesce(avg_cited, 0) > cited_dist[99] THEN 100.0
            ELSE 100.0 * list_position(list_transform(cited_dist, lambda x: coalesce(avg_cited, 0) <= x), true) / 99
       END AS pct_cited,
       CASE WHEN coalesce(avg_family, 0) > family_dist[99] THEN 100.0
            ELSE 100.0 * list_position(list_transform(family_dist, lambda x: coalesce(avg_family, 0) <= x), true) / 99
       END AS pct_family
FROM j
"""

RANK_ENTERPRISES_SQL = f"""
WITH p AS ({PEER_PERCENTILES_SQL}),
g AS (SELECT enterprise_name, scope,
             sum(pct_density * cnt) / sum(cnt) AS pct_density, sum(pct_cited * cnt) / sum(cnt) AS pct_cited,
             sum(pct_family * cnt) / sum(cnt) AS pct_family,
             list(subclass ORDER BY cnt DESC, subclass) AS top3_subclasses,
             list(cnt ORDER BY cnt DESC, subclass) AS top3_counts
      FROM p GROUP BY 1, 2)
SELECT enterprise_name, scope, top3_subclasses[1] AS main_subclass, top3_subclasses, top3_counts,
       pct_density, pct_cited, pct_family, (pct_density + pct_cited + pct_family) / 3 AS pct_composite,
       CASE WHEN (pct_density + pct_cited + pct_family) / 3 >= 90 THEN 'leading'
            WHEN (pct_density + pct_cited + pct_family) / 3 >= 70 THEN 'excellent'
            WHEN (pct_density + pct_cited + pct_family) / 3 >= 50 THEN 'above_average'
            WHEN (pct_density + pct_cited + pct_family) / 3 >= 30 THEN 'average'
            WHEN (pct_density + pct_cited + pct_family) / 3 >= 10 THEN 'lagging'
            ELSE 'bottom' END AS level
FROM g
"""

TAG_TECHNOLOGY_SQL = """
WITH b(branch, word, prefix) AS (VALUES ('湿法纺丝', '纶', 'D01'), ('预氧化', '恒', 'C0'), ('树脂浸渍', '新', 'B2')),
hit AS (SELECT DISTINCT b.branch, application_num FROM patents, b
        WHERE contains(coalesce(title, ''), word)
           OR len(list_filter(string_split(ipc_codes, ';'), lambda c: starts_with(trim(c), prefix))) > 0),
given AS (SELECT DISTINCT application_num, trim(t) AS tag FROM (SELECT application_num, unnest(techniques) AS t FROM patent_details)
          WHERE trim(t) <> '' AND application_num IN (SELECT application_num FROM patents)),
n AS (SELECT branch, (SELECT count(*) FROM hit WHERE hit.branch = b.branch) AS patents,
             (SELECT count(*) FROM hit WHERE hit.branch = b.branch AND application_num IN (SELECT application_num FROM given)) AS labelled,
             (SELECT count(*) FROM given WHERE tag = branch) AS truly,
             (SELECT count(*) FROM hit JOIN given USING (application_num) WHERE hit.branch = b.branch AND tag = b.branch) AS both_ways
      FROM b)
SELECT branch, patents, CASE WHEN labelled > 0 THEN both_ways / labelled END AS precision,
       CASE WHEN truly > 0 THEN both_ways / truly END AS recall,
       coalesce(both_ways >= 0.85 * labelled AND both_ways >= 0.85 * truly AND labelled > 0 AND truly > 0, false) AS accepted
FROM n
"""
