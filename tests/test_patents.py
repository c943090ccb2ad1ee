"""Patent jobs checked against plain SQL, brute-force Python and small built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck, duck_rows, rows_of
from quarry.operators import patents as pt
from quarry.plans import patents as jobs

SQL_CASES = [
    (jobs.clean_patent_records, jobs.CLEAN_PATENT_RECORDS_SQL),
    (jobs.filing_running_total, jobs.FILING_RUNNING_TOTAL_SQL),
    (jobs.quality_mix, jobs.QUALITY_MIX_SQL),
    (jobs.patent_enterprises, jobs.PATENT_ENTERPRISES_SQL),
    (jobs.enterprise_top_subclasses, jobs.ENTERPRISE_TOP_SUBCLASSES_SQL),
    (jobs.geographic_funnel, jobs.GEOGRAPHIC_FUNNEL_SQL),
    (jobs.applicant_concentration, jobs.APPLICANT_CONCENTRATION_SQL),
    (jobs.collaboration_network, jobs.COLLABORATION_NETWORK_SQL),
    (jobs.industry_quantiles, jobs.INDUSTRY_QUANTILES_SQL),
    (jobs.peer_percentiles, jobs.PEER_PERCENTILES_SQL),
    (jobs.rank_enterprises, jobs.RANK_ENTERPRISES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    got = job(spark, root)
    assert rows_of(got) == duck_rows(duck(root, "patents"), sql, got.columns)


def test_date_and_number_parsing(spark):
    values = ["2023-07-14", "2023/7/4", "20230714", "2023-07-14 10:11:12", "2023-02-30", "2023/13/1",
              "", "unknown", "14/07/2023", "2023-7-14"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(pt.parse_filing_date(F.col("d"))).collect()]
    assert got == [dt.date(2023, 7, 14), dt.date(2023, 7, 4), dt.date(2023, 7, 14), dt.date(2023, 7, 14),
                   None, None, None, None, None, None]
    nums = spark.createDataFrame([(v,) for v in ["12", "+3", "-1", "", "N/A", "3.5", " 4", "99999999999"]], "n string")
    assert [r[0] for r in nums.select(pt.parse_int(F.col("n"))).collect()] == [12, 3, -1, None, None, None, None, None]


def _brute_quantiles(values):
    a = np.sort(np.asarray(values, dtype=float))
    return [float(np.quantile(a, p, method="linear")) for p in pt.LEVELS] if len(a) else None


def test_industry_quantiles_brute_force(spark, sf_dir):
    clean = jobs.clean_patent_records(spark, sf_dir).collect()
    groups = defaultdict(list)
    for r in clean:
        if r.subclass:
            groups[("global", r.subclass)].append(r)
            if r.country_name == pt.HOME_COUNTRY:
                groups[("china", r.subclass)].append(r)
    got = {(r.scope, r.subclass): r for r in jobs.industry_quantiles(spark, sf_dir).collect()}
    expected_keys = set()
    for key, rows in groups.items():
        names = Counter((r.subclass, n.strip()) for r in rows for n in r.applicants_normal.split(",") if n.strip())
        if not names:
            continue
        expected_keys.add(key)
        g = got[key]
        assert g.patent_count == len(rows)
        assert g.enterprise_count == len(names)
        assert g.avg_density == pytest.approx(np.mean(list(names.values())))
        assert g.density_dist == pytest.approx(_brute_quantiles(list(names.values())))
        cited = [r.cited for r in rows if r.cited is not None]
        assert g.cited_dist == pytest.approx(_brute_quantiles(cited)) if cited else g.cited_dist is None
    assert set(got) == expected_keys


def test_approx_quantiles_within_rank_tolerance(spark, sf_dir):
    exact = {(r.scope, r.subclass): r for r in jobs.industry_quantiles(spark, sf_dir).collect()}
    clean = jobs.clean_patent_records(spark, sf_dir).collect()
    for r in jobs.industry_quantiles_approx(spark, sf_dir).collect():
        e = exact[(r.scope, r.subclass)]
        assert (r.patent_count, r.enterprise_count) == (e.patent_count, e.enterprise_count)
        assert r.avg_cited == pytest.approx(e.avg_cited) if e.avg_cited is not None else r.avg_cited is None
        values = sorted(x.cited for x in clean if x.subclass == r.subclass and x.cited is not None
                        and (r.scope == "global" or x.country_name == pt.HOME_COUNTRY))
        n = len(values)
        if not n:
            continue
        assert r.cited_dist == sorted(r.cited_dist)
        for p, v in zip(pt.LEVELS, r.cited_dist):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_peer_percentile_lookup(spark):
    q = [float(i) for i in range(1, 100)]  # quantile i equals i
    df = spark.createDataFrame([(v, q) for v in [None, 0.0, 1.0, 1.5, 99.0, 99.5]], "v double, q array<double>")
    got = [r[0] for r in df.select(pt.peer_percentile(F.col("v"), F.col("q"))).collect()]
    assert got == pytest.approx([100 / 99, 100 / 99, 100 / 99, 200 / 99, 100.0, 100.0])


def test_rank_levels_and_top_lists(spark):
    rows = [("e", "global", "B01", 2, 95.0, 95.0, 95.0), ("e", "global", "A01", 2, 85.0, 85.0, 85.0),
            ("e", "global", "C01", 1, 10.0, 10.0, 10.0)]
    df = spark.createDataFrame(rows, "enterprise_name string, scope string, subclass string, cnt long, "
                                     "pct_density double, pct_cited double, pct_family double")
    r = pt.rank_enterprises(df).collect()[0]
    assert r.main_subclass == "A01" and r.top3_subclasses == ["A01", "B01", "C01"] and r.top3_counts == [2, 2, 1]
    assert r.pct_composite == pytest.approx((2 * 95 + 2 * 85 + 10) / 5) and r.level == "excellent"


def test_collaboration_network_brute_force(spark, odd_dir):
    clean = jobs.clean_patent_records(spark, odd_dir).collect()
    weight = Counter()
    for r in clean:
        names = sorted({n.strip() for n in r.applicants_normal.split(",") if n.strip()})
        weight.update(combinations(names, 2))
    partners = defaultdict(set)
    for a, b in weight:
        partners[a].add(b)
        partners[b].add(a)
    expected = sorted((a, b, w, len(partners[a]), len(partners[b])) for (a, b), w in weight.items())
    got = sorted(tuple(r) for r in jobs.collaboration_network(spark, odd_dir)
                 .select("a", "b", "weight", "degree_a", "degree_b").collect())
    assert got == expected


def test_geographic_funnel_shares(spark, sf_dir):
    rows = jobs.geographic_funnel(spark, sf_dir).collect()
    world = [r for r in rows if r.level == "world"]
    assert len(world) == 1 and world[0].share == 1.0
    for level, parent_keys in (("country", ()), ("province", ("country_name",)),
                               ("city", ("country_name", "province"))):
        sums = defaultdict(float)
        for r in rows:
            if r.level == level:
                sums[tuple(getattr(r, k) for k in parent_keys)] += r.share
        assert all(s == pytest.approx(1.0) for s in sums.values())


def test_applicant_concentration_brute_force(spark, sf_dir):
    clean = jobs.clean_patent_records(spark, sf_dir).collect()
    per = Counter()
    for r in clean:
        per.update({n.strip() for n in r.applicants_normal.split(",") if n.strip()})
    ranked = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = jobs.applicant_concentration(spark, sf_dir).orderBy("rank").collect()
    assert [(r.applicant, r.patents) for r in got] == ranked
    assert got[0].cr3 == pytest.approx(sum(v for _, v in ranked[:3]) / len(clean))


def test_value_tiers_are_balanced(spark, sf_dir):
    tiers = Counter(r.tier for r in jobs.patent_value_tiers(spark, sf_dir).collect())
    assert set(tiers) == {1, 2, 3, 4, 5}
    assert max(tiers.values()) - min(tiers.values()) <= 0.1 * sum(tiers.values())


def test_diagnosis_rules(spark):
    cols = {f"{d}_score": 50.0 for d in pt.DIMENSIONS}
    cols.update(quantity_score=90.0, quality_score=85.0, legal_score=30.0, commercial_score=20.0)
    df = spark.createDataFrame([dict(enterprise_name="e", total_score=55.0, recent_share=0.1, **cols)])
    r = pt.diagnose_enterprises(df).collect()[0]
    assert r.strengths == ["quantity", "quality"]
    assert r.weaknesses == ["commercial", "legal"]
    assert set(r.flags) == {"legal_risk", "low_recent_activity", "weak_commercialisation"}
    assert r.quantity_grade == "strong" and r.overall_grade == "fair"


def test_topic_evolution_shape(spark, sf_dir):
    got = jobs.topic_evolution(spark, sf_dir).collect()
    assert got and all(len(r.terms) == len(r.weights) <= 8 for r in got)
    assert all("一种" not in r.terms and "方法" not in r.terms for r in got)
    assert all((r.previous_stage is None) == (r.overlap is None) for r in got)
