"""Evaluation and benchmark logs: skill trial summaries, trigger metrics, latency and paired comparisons.

All summaries are grouped aggregations; exact percentiles use Spark's
``percentile`` (linear interpolation at p(n-1)), whose per-group state is a
value -> count map combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.ranking import number_within
from quarry.operators.messages import strip_ws

BASELINE_CONFIGURATION = "without_skill"


def _stats(c: str, out: str) -> list[Column]:
    v = F.col(c).cast("double")
    n = F.count(v)
    return [
        F.round(F.avg(v), 4).alias(f"{out}_mean"),
        F.round(F.when(n == 1, F.lit(0.0)).otherwise(F.stddev_samp(v)), 4).alias(f"{out}_stddev"),
        F.round(F.min(v), 4).alias(f"{out}_min"),
        F.round(F.max(v), 4).alias(f"{out}_max"),
    ]


def eval_summary(trials: DataFrame, baseline: str = BASELINE_CONFIGURATION) -> DataFrame:
    """Mean, sample deviation and range of pass rate, time and tokens per skill and configuration."""
    rows = trials.withColumn("configuration", F.lower(strip_ws(F.col("configuration"))))
    agg = rows.groupBy("skill", "configuration").agg(
        F.count(F.lit(1)).alias("runs"), *_stats("pass_rate", "pass_rate"), *_stats("time_seconds", "time"),
        *_stats("tokens", "tokens"))
    base = agg.where(F.col("configuration") == baseline).select(
        F.col("skill").alias("_bskill"),
        *[F.col(f"{m}_mean").alias(f"_b_{m}") for m in ("pass_rate", "time", "tokens")])
    joined = agg.join(base, agg["skill"].eqNullSafe(base["_bskill"]), "left")
    return joined.select(
        *agg.columns,
        *[F.round(F.col(f"{m}_mean") - F.col(f"_b_{m}"), 4).alias(f"delta_{m}") for m in ("pass_rate", "time", "tokens")])


def trigger_metrics(trials: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per skill: queries passing the trigger check, and pooled precision, recall and accuracy."""
    triggered = F.coalesce(F.col("triggered"), F.lit(False))
    should = F.col("should_trigger")
    per_query = trials.groupBy("skill", "query", "should_trigger").agg(
        (F.count_if(triggered) / F.count(F.lit(1))).alias("_rate"))
    passed = ((F.col("should_trigger") & (F.col("_rate") >= threshold))
              | (~F.col("should_trigger") & (F.col("_rate") < threshold)))
    queries = per_query.groupBy("skill").agg(F.count(F.lit(1)).alias("queries"),
                                             F.count_if(F.coalesce(passed, F.lit(False))).alias("passed"))
    pooled = trials.groupBy("skill").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(triggered & should.eqNullSafe(True)).alias("_tp"),
        F.count_if(triggered & should.eqNullSafe(False)).alias("_fp"),
        F.count_if(~triggered & should.eqNullSafe(True)).alias("_fn"),
    )
    tp, fp, fn, n = F.col("_tp"), F.col("_fp"), F.col("_fn"), F.col("trials")
    tn = n - tp - fp - fn
    return queries.join(pooled, queries["skill"].eqNullSafe(pooled["skill"])).select(
        queries["skill"], "queries", "passed", "trials",
        F.when(tp + fp == 0, F.lit(1.0)).otherwise(tp / (tp + fp)).alias("precision"),
        F.when(tp + fn == 0, F.lit(1.0)).otherwise(tp / (tp + fn)).alias("recall"),
        F.when(n == 0, F.lit(0.0)).otherwise((tp + tn) / n).alias("accuracy"))


def latency_summary(samples: DataFrame) -> DataFrame:
    """Counts, errors, warm-hit rate, mean and p50/p95/p99 latency per backend, scenario and mode."""
    ok = F.when(F.col("success") & F.col("latency_ms").isNotNull(), F.col("latency_ms").cast("double"))
    agg = samples.groupBy("backend", "scenario", "mode").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(F.coalesce(F.col("warm_hit"), F.lit(False))).alias("_warm"),
        F.avg(ok).alias("_mean"),
        F.percentile(ok, [0.5, 0.95, 0.99]).alias("_p"),
    )
    return agg.select(
        "backend", "scenario", "mode", "count", "successes", (F.col("count") - F.col("successes")).alias("errors"),
        (F.col("_warm") / F.col("count")).alias("warm_hit_rate"),
        F.coalesce("_mean", F.lit(0.0)).alias("mean"),
        *[F.coalesce(F.col("_p")[i], F.lit(0.0)).alias(name) for i, name in enumerate(("p50", "p95", "p99"))])


def paired_comparison(samples: DataFrame) -> DataFrame:
    """Median write time of full and delta mode over paired cells, and their ratio."""
    usable = F.col("success") & ~F.col("profiled") & F.col("write_total_ms").isNotNull()
    pair_key = ["backend", "scenario", "input_file", "repetition"]
    cells = samples.where(usable).groupBy(*pair_key, "mode").agg(
        F.avg("write_total_ms").alias("value"), F.count(F.lit(1)).alias("_samples"))
    pairs = cells.groupBy(*pair_key).agg(
        F.max(F.when(F.col("mode") == "full", F.col("value"))).alias("_full"),
        F.max(F.when(F.col("mode") == "delta", F.col("value"))).alias("_delta"),
        F.sum(F.when(F.col("mode").isin("full", "delta"), F.col("_samples"))).alias("_paired_samples"))
    paired = pairs.where(F.col("_full").isNotNull() & F.col("_delta").isNotNull())
    stats = paired.groupBy("backend", "scenario").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("_paired_samples").alias("_kept"),
        F.percentile("_full", 0.5).alias("median_full"),
        F.percentile("_delta", 0.5).alias("median_delta"))
    totals = samples.groupBy("backend", "scenario").agg(F.count(F.lit(1)).alias("_all"))
    return stats.join(totals, ["backend", "scenario"]).select(
        "backend", "scenario", "pairs", (F.col("_all") - F.col("_kept")).cast("bigint").alias("dropped"),
        "median_full", "median_delta",
        F.when(F.col("median_full") != 0, F.col("median_delta") / F.col("median_full")).alias("ratio"))


def stratified_split(labels: DataFrame, label: str, holdout: float = 0.2, seed: int = 42,
                     key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Seeded holdout of max(1, floor(n * holdout)) rows per class.

    Rows are ordered within their class by a seeded hash of the key (ties by the
    key), and numbered with a range-partitioned numbering, so a large class is
    never sorted in one task. Returns (per-row assignment, per-class counts).
    """
    keyed = labels.select(key, label, F.xxhash64(F.lit(seed), F.col(key)).alias("_h"))
    numbered = number_within(keyed, [label], [F.col("_h"), F.col(key)], "_rn")
    sizes = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "holdout", F.greatest(F.lit(1), F.floor(F.col("n") * holdout)).cast("bigint"))
    s = sizes.select(F.col(label).alias("_class"), "holdout")
    assigned = numbered.join(s, numbered[label].eqNullSafe(s["_class"])).select(
        key, label, F.when(F.col("_rn") <= F.col("holdout"), F.lit("holdout")).otherwise(F.lit("train")).alias("split"))
    counts = sizes.select(label, "n", "holdout", (F.col("n") - F.col("holdout")).alias("train"))
    return assigned, counts
