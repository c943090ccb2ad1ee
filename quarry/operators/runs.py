"""Run analytics: cost, usage, per-user and per-thread reports over the runs table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import pricing
from quarry.functions.ranking import number_within, quantiles_within
from quarry.operators.feedback import kept_feedback

ACTIVE = ("pending", "running")
FAILED = ("error", "timeout")
RUN_STATUSES = ("pending", "running", "success", "error", "timeout", "interrupted")


def parse_instant(value) -> datetime:
    """An ``as_of`` parameter (ISO text or datetime) as an aware UTC datetime."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def ts_lit(value) -> Column:
    return F.lit(parse_instant(value)).cast("timestamp")


# ---------------------------------------------------------------- costs

def priced_entries(runs: DataFrame, prices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (run, usage-map entry), or one row with null entry for an empty map.

    Columns: run_id, kept columns, model key, entry counters, ``entry_price`` and the
    run's ``fallback_cost`` (run totals priced under model_name, no cache discount).
    """
    lookup = pricing.checked_lookup(prices)
    base = runs.select(
        "run_id", "model_name", "total_input_tokens", "total_output_tokens", "token_usage_by_model",
        *[c for c in keep if c not in ("run_id", "model_name", "total_input_tokens", "total_output_tokens")],
    )
    base = pricing.attach_price(base, "model_name", lookup, "_fallback_price")
    nonzero_totals = (F.coalesce(F.col("total_input_tokens"), F.lit(0)) != 0) | (
        F.coalesce(F.col("total_output_tokens"), F.lit(0)) != 0
    )
    base = base.withColumn(
        "fallback_cost",
        F.when(
            F.col("_fallback_price").isNotNull() & nonzero_totals,
            pricing.totals_cost(F.col("_fallback_price"), F.col("total_input_tokens"), F.col("total_output_tokens")),
        ),
    ).drop("_fallback_price")
    exploded = base.select(
        "*", F.explode_outer("token_usage_by_model").alias("entry_model", "entry")
    ).drop("token_usage_by_model")
    exploded = pricing.attach_price(exploded, "entry_model", lookup, "entry_price")
    entry = F.col("entry")
    return exploded.withColumn(
        "entry_cost",
        F.when(
            F.col("entry_price").isNotNull(),
            pricing.entry_cost(F.col("entry_price"), entry["input_tokens"], entry["output_tokens"],
                               entry["cache_read_tokens"]),
        ),
    ).withColumn(
        "entry_counts",
        F.col("entry_price").isNotNull()
        & ((F.coalesce(entry["input_tokens"], F.lit(0)) != 0) | (F.coalesce(entry["output_tokens"], F.lit(0)) != 0)),
    )


def run_costs(runs: DataFrame, prices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Estimated spend per run, rounded to 6 places; null when nothing prices it.

    A run's cost sums its usage-map entries that have a price and nonzero input or
    output; without such entries its totals are priced under ``model_name``.
    """
    extra = [c for c in keep if c != "run_id"]
    entries = priced_entries(runs, prices, keep=extra)
    agg = entries.groupBy("run_id").agg(
        F.sum(F.when(F.col("entry_counts"), F.col("entry_cost"))).alias("_entries_cost"),
        F.count_if(F.col("entry_counts")).alias("_entries"),
        F.any_value("fallback_cost").alias("_fallback"),
        *[F.any_value(c).alias(c) for c in extra],
    )
    cost = F.when(F.col("_entries") > 0, F.col("_entries_cost")).otherwise(F.col("_fallback"))
    return agg.select("run_id", *extra, F.round(cost, 6).alias("cost"))


# ---------------------------------------------------------------- windows of days

def day_window(as_of, days: int, offset_minutes: int) -> tuple[datetime, datetime, datetime, datetime]:
    """(first local day, last local day, start instant, end instant) of the report window."""
    local_now = parse_instant(as_of) + timedelta(minutes=offset_minutes)
    last_day = datetime(local_now.year, local_now.month, local_now.day, tzinfo=timezone.utc)
    first_day = last_day - timedelta(days=days - 1)
    start = first_day - timedelta(minutes=offset_minutes)
    end = last_day + timedelta(days=1) - timedelta(minutes=offset_minutes)
    return first_day, last_day, start, end


def local_day(ts: Column, offset_minutes: int) -> Column:
    return F.to_date(ts + F.expr(f"INTERVAL {int(offset_minutes)} MINUTES"))


def runs_in_window(runs: DataFrame, as_of, days: int = 14, offset_minutes: int = 0) -> DataFrame:
    """Runs created within the report window, with their local ``day``.

    The instant range filter is pushed into the Parquet scan.
    """
    _, _, start, end = day_window(as_of, days, offset_minutes)
    return runs.where(
        (F.col("created_at") >= F.lit(start).cast("timestamp")) & (F.col("created_at") < F.lit(end).cast("timestamp"))
    ).withColumn("day", local_day(F.col("created_at"), offset_minutes))


def daily_usage(runs: DataFrame, prices: DataFrame, as_of, days: int = 14, offset_minutes: int = 0) -> DataFrame:
    """Runs, tokens and cost per local day of the window, one row per day even if empty."""
    first_day, _, _, _ = day_window(as_of, days, offset_minutes)
    window_runs = runs_in_window(runs, as_of, days, offset_minutes)
    costed = run_costs(window_runs, prices, keep=["day", "total_tokens"])
    per_day_tokens = window_runs.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.coalesce("total_input_tokens", F.lit(0))).alias("input_tokens"),
        F.sum(F.coalesce("total_output_tokens", F.lit(0))).alias("output_tokens"),
        F.sum(F.coalesce("total_tokens", F.lit(0))).alias("total_tokens"),
    )
    per_day_cost = costed.groupBy("day").agg(F.sum(F.coalesce("cost", F.lit(0.0))).alias("_cost"))
    spark = runs.sparkSession
    spine = spark.range(days).select(F.date_add(F.lit(first_day.date()), F.col("id").cast("int")).alias("day"))
    priced = pricing.has_usable_price(prices)
    return (
        spine.join(per_day_tokens, "day", "left")
        .join(per_day_cost, "day", "left")
        .select(
            "day",
            F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
            F.coalesce("input_tokens", F.lit(0)).cast("bigint").alias("input_tokens"),
            F.coalesce("output_tokens", F.lit(0)).cast("bigint").alias("output_tokens"),
            F.coalesce("total_tokens", F.lit(0)).cast("bigint").alias("total_tokens"),
            F.when(priced, F.round(F.coalesce("_cost", F.lit(0.0)), 6)).cast("double").alias("cost"),
        )
    )


def usage_by_model(runs: DataFrame, prices: DataFrame, as_of, days: int = 14, offset_minutes: int = 0) -> DataFrame:
    """Tokens, input tokens, cache reads, runs and cost per model key in the window."""
    window_runs = runs_in_window(runs, as_of, days, offset_minutes)
    entries = priced_entries(window_runs, prices, keep=["total_tokens"])
    e = F.col("entry")
    from_map = entries.where(F.col("entry_model").isNotNull()).select(
        F.col("entry_model").alias("model"),
        F.coalesce(e["total_tokens"], F.lit(0)).alias("tokens"),
        F.coalesce(e["input_tokens"], F.lit(0)).alias("input_tokens"),
        F.coalesce(e["cache_read_tokens"], F.lit(0)).alias("cache_read_tokens"),
        F.col("entry_cost").alias("cost"),
    )
    from_model = entries.where(
        F.col("entry_model").isNull() & F.col("model_name").isNotNull() & (F.col("total_tokens") > 0)
    ).select(
        F.col("model_name").alias("model"),
        F.col("total_tokens").alias("tokens"),
        F.lit(0).cast("bigint").alias("input_tokens"),
        F.lit(0).cast("bigint").alias("cache_read_tokens"),
        F.col("fallback_cost").alias("cost"),
    )
    return from_map.unionByName(from_model).groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("input_tokens").cast("bigint").alias("input_tokens"),
        F.sum("cache_read_tokens").cast("bigint").alias("cache_read_tokens"),
        F.round(F.sum("cost"), 6).alias("cost"),
    ).select("model", "runs", "tokens", "input_tokens", "cache_read_tokens", "cost")


# ---------------------------------------------------------------- per user / thread

def user_run_stats(runs: DataFrame, threads: DataFrame, prices: DataFrame) -> DataFrame:
    """Headline counters per user found in runs or threads."""
    costed = run_costs(runs.where(F.col("user_id").isNotNull()), prices,
                       keep=["user_id", "status", "thread_id", "total_tokens"])
    per_user_runs = costed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status").isin(*ACTIVE)).alias("active_runs"),
        F.count_if(F.col("status").isin(*FAILED)).alias("failed_runs"),
        F.sum(F.coalesce("total_tokens", F.lit(0))).alias("total_tokens"),
        F.sum("cost").alias("_cost"),
    )
    per_user_threads = threads.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_threads")
    )
    priced = pricing.has_usable_price(prices)
    return per_user_runs.join(per_user_threads, "user_id", "full").select(
        "user_id",
        F.coalesce("total_runs", F.lit(0)).cast("bigint").alias("total_runs"),
        F.coalesce("active_runs", F.lit(0)).cast("bigint").alias("active_runs"),
        F.coalesce("failed_runs", F.lit(0)).cast("bigint").alias("failed_runs"),
        F.coalesce("total_threads", F.lit(0)).cast("bigint").alias("total_threads"),
        F.coalesce("total_tokens", F.lit(0)).cast("bigint").alias("total_tokens"),
        F.when(priced, F.round(F.coalesce("_cost", F.lit(0.0)), 6)).cast("double").alias("total_cost"),
    )


def thread_usage(runs: DataFrame, include_active: bool = False) -> DataFrame:
    """Token totals of each thread's finished runs, by model and by caller."""
    statuses = ["success", "error"] + (["running"] if include_active else [])
    counted = runs.where(F.col("status").isin(*statuses))
    sums = counted.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("total_runs"),
        *[F.sum(c).cast("bigint").alias(c) for c in (
            "total_tokens", "total_input_tokens", "total_output_tokens",
            "lead_agent_tokens", "subagent_tokens", "middleware_tokens")],
    )
    has_map = F.coalesce(F.size("token_usage_by_model"), F.lit(0)) > 0
    fallback_key = F.when(
        F.col("model_name").isNull() | (F.col("model_name") == ""), F.lit("unknown")
    ).otherwise(F.col("model_name"))
    per_model_items = counted.select(
        "thread_id",
        F.when(
            has_map,
            F.transform(
                F.map_entries("token_usage_by_model"),
                lambda kv: F.struct(kv["key"].alias("model"),
                                    F.coalesce(kv["value"]["total_tokens"], F.lit(0)).alias("tokens")),
            ),
        ).otherwise(
            F.array(F.struct(fallback_key.alias("model"), F.coalesce("total_tokens", F.lit(0)).alias("tokens")))
        ).alias("items"),
    ).select("thread_id", F.explode("items").alias("item"))
    per_model = per_model_items.groupBy("thread_id", F.col("item.model").alias("model")).agg(
        F.sum("item.tokens").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("runs")
    )
    by_model = per_model.groupBy("thread_id").agg(
        F.map_from_entries(F.collect_list(F.struct("model", F.struct("tokens", "runs")))).alias("by_model")
    )
    return sums.join(by_model, "thread_id", "left").select(
        "thread_id", "total_runs", "total_tokens", "total_input_tokens", "total_output_tokens",
        "lead_agent_tokens", "subagent_tokens", "middleware_tokens", "by_model",
    )


def list_runs(runs: DataFrame, threads: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Every user's runs, newest first and numbered for paging, with title, duration and cost."""
    now = ts_lit(as_of)
    cols = ["user_id", "thread_id", "status", "model_name", "created_at", "updated_at",
            "total_tokens", "message_count", "error"]
    costed = run_costs(runs, prices, keep=cols)
    titles = threads.select(F.col("thread_id").alias("_t_id"), F.col("display_name").alias("thread_title"))
    end = F.when(F.col("status").isin(*ACTIVE), now).otherwise(F.col("updated_at"))
    duration = F.greatest(
        (F.unix_micros(end) - F.unix_micros(F.col("created_at"))) / F.lit(1e6), F.lit(0.0)
    )
    enriched = costed.join(titles, costed["thread_id"] == titles["_t_id"], "left").select(
        "user_id", "run_id", "thread_id", "thread_title", "status", "model_name", "created_at",
        duration.cast("double").alias("duration_seconds"),
        F.coalesce("total_tokens", F.lit(0)).cast("bigint").alias("total_tokens"),
        F.coalesce("message_count", F.lit(0)).cast("bigint").alias("message_count"),
        "cost",
        F.when(F.col("error").isNull() | (F.col("error") == ""), F.lit(None).cast("string"))
        .otherwise(F.substring("error", 1, 300)).alias("error_excerpt"),
    )
    numbered = number_within(enriched, ["user_id"], [F.col("created_at").desc(), F.col("run_id").desc()], "position")
    return numbered.select(
        "user_id", F.col("position").cast("bigint").alias("position"), "run_id", "thread_id", "thread_title",
        "status", "model_name", "created_at", "duration_seconds", "total_tokens", "message_count", "cost",
        "error_excerpt",
    )


def duplicate_active_runs(runs: DataFrame) -> DataFrame:
    """Active runs superseded by a newer active run of the same thread."""
    active = runs.where(F.col("status").isin(*ACTIVE)).select("run_id", "thread_id", "created_at")
    w = Window.partitionBy("thread_id")
    newest = F.max(F.struct("created_at", "run_id")).over(w)
    return active.withColumn("_newest", newest).where(F.col("_newest.run_id") != F.col("run_id")).select(
        "run_id", "thread_id", "created_at", F.col("_newest.run_id").alias("newer_run_id")
    )


def stale_active_runs(runs: DataFrame, as_of, grace_seconds: int = 10) -> DataFrame:
    """Active runs whose worker lease is missing or expired before ``as_of - grace``."""
    now = parse_instant(as_of)
    cutoff = F.lit(now - timedelta(seconds=grace_seconds)).cast("timestamp")
    lease = F.col("lease_expires_at")
    return runs.where(F.col("status").isin(*ACTIVE) & (lease.isNull() | (lease < cutoff))).select(
        "run_id", "thread_id", "status", "owner_worker_id",
        F.when(lease.isNull(), F.lit("missing")).otherwise(F.lit("expired")).alias("lease_state"),
        F.floor((F.lit(int(now.timestamp() * 1_000_000)) - F.unix_micros(lease)) / F.lit(1_000_000))
        .cast("bigint").alias("overdue_seconds"),
    )


def top_users_by_tokens(runs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most tokens, with their run counts."""
    per_user = runs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum(F.coalesce("total_tokens", F.lit(0))).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("runs"),
    )
    w = Window.orderBy(F.col("tokens").desc(), F.col("user_id").asc())
    # The global window runs over the already aggregated per-user table, limited first.
    top = per_user.orderBy(F.col("tokens").desc(), F.col("user_id").asc()).limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "tokens", "runs")


def monthly_run_summary(runs: DataFrame) -> DataFrame:
    """Count, sum, average, minimum and maximum of run tokens by UTC month and status."""
    return runs.groupBy(F.trunc("created_at", "month").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("total_tokens").cast("bigint").alias("sum_tokens"),
        F.avg("total_tokens").alias("avg_tokens"),
        F.min("total_tokens").cast("bigint").alias("min_tokens"),
        F.max("total_tokens").cast("bigint").alias("max_tokens"),
    )


def status_by_model_pivot(runs: DataFrame) -> DataFrame:
    """Run counts per model (rows) and status (columns), plus the model's total tokens."""
    counts = [F.count(F.when(F.col("status") == s, F.lit(1))) for s in RUN_STATUSES]
    agg = runs.groupBy("model_name").agg(
        *[F.when(c > 0, c).cast("bigint").alias(s) for c, s in zip(counts, RUN_STATUSES)],
        F.sum("total_tokens").cast("bigint").alias("total_tokens"),
    )
    return agg


def model_scorecard(runs: DataFrame, feedback: DataFrame, prices: DataFrame) -> DataFrame:
    """Success rate, speed, ratings and cost per successful run of each model, over its finished runs."""
    name = F.lower(F.trim("model_name"))
    finished = runs.where(F.col("status").isin("success", "error", "timeout")).withColumn(
        "model", F.when(name != "", name).otherwise(F.lit("unknown")))
    seconds = F.greatest(F.lit(0), F.unix_micros("updated_at") - F.unix_micros("created_at")) / 1_000_000
    succeeded = F.col("status") == "success"
    medians = quantiles_within(finished.where(succeeded).select("model", seconds.alias("seconds")), ["model"], "seconds", [0.5], ["median_seconds"])
    ratings = kept_feedback(feedback).join(finished.select("thread_id", "run_id", "model"), ["thread_id", "run_id"]).groupBy("model").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg((F.col("rating") == 1).cast("int")).alias("positive_share"))
    costs = run_costs(finished, prices, keep=["model"]).groupBy("model").agg(F.sum("cost").alias("cost"))
    totals = finished.groupBy("model").agg(F.count(F.lit(1)).alias("runs"), F.count_if(succeeded).alias("successes"))
    return totals.join(medians, "model", "left").join(ratings, "model", "left").join(costs, "model", "left").select(
        "model", "runs", "successes", (F.col("successes") / F.col("runs")).alias("success_rate"), "median_seconds",
        F.coalesce("ratings", F.lit(0)).alias("ratings"), "positive_share", "cost",
        F.try_divide("cost", "successes").alias("cost_per_success"))


def run_token_distribution(runs: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram bins and box-plot statistics of total tokens per status."""
    values = runs.where(F.col("total_tokens").isNotNull()).select(
        "status", F.col("total_tokens").cast("double").alias("v")
    )
    stats = values.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(
        "status", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"), "max",
    )
    width = (F.col("max") - F.col("min")) / F.lit(bins)
    binned = values.join(stats.select("status", "min", "max"), "status").select(
        "status",
        F.when(F.col("max") == F.col("min"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("v") - F.col("min")) / width).cast("int") + 1, F.lit(bins))
        ).alias("bin"),
    ).groupBy("status", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    lo = F.col("min") + (F.col("bin") - 1) * width
    hi = F.col("min") + F.col("bin") * width
    return grid.join(binned, ["status", "bin"], "left").select(
        "status", "bin",
        F.when(F.col("max") == F.col("min"), F.col("min")).otherwise(lo).alias("lo"),
        F.when(F.col("max") == F.col("min"), F.col("max")).otherwise(hi).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "n", "min", "q1", "median", "q3", "max",
    )


# ---------------------------------------------------------------- errors and returning users

def error_pattern(error: Column) -> Column:
    """An error's telling line with every id in it replaced by ``#``; ``unknown`` for blank errors.

    The telling line is the first that isn't blank or, after a traceback, the first later one that isn't indented.
    An id is a stretch of letters, digits and hyphens that holds a digit; three digits alone are a status code.
    """
    lines = F.filter(F.split(error, r"\r\n|[\n\r]"), lambda line: line.rlike(r"(?U)\S"))
    after = F.get(F.filter(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda line: ~line.rlike(r"^(?U)\s")), F.lit(0))
    first = F.get(lines, F.lit(0))
    message = F.when(first.startswith("Traceback"), F.coalesce(after, first)).otherwise(first)
    word = "A-Za-z0-9-"
    masked = F.regexp_replace(message, rf"(?<![{word}])(?![0-9]{{3}}(?![{word}]))[A-Za-z-]*+[0-9][{word}]*+", "#")
    return F.coalesce(F.nullif(F.regexp_replace(F.regexp_replace(masked, r"(?U)\s+", " "), "^ | $", ""), F.lit("")), F.lit("unknown"))


def recurring_errors(runs: DataFrame) -> DataFrame:
    """Failed runs grouped by what their error says: how many, whom they hit, since when and the latest one."""
    failed = runs.where(F.col("status").isin("error", "timeout")).withColumn("pattern", error_pattern(F.col("error")))
    found = failed.groupBy("pattern").agg(
        F.count("*").alias("runs"), F.countDistinct("thread_id").alias("threads"), F.countDistinct("user_id").alias("users"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
        F.max(F.struct("created_at", "run_id"))["run_id"].alias("latest_run"))
    total = failed.agg(F.count("*").alias("_all"))  # one row
    return found.join(F.broadcast(total)).withColumn("share", F.col("runs") / F.col("_all")).drop("_all")


def user_retention(runs: DataFrame) -> DataFrame:
    """Per week of the first run and week since then: the users who started, and how many of them had a run."""
    monday = F.to_date(F.date_trunc("week", "created_at"))
    active = runs.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select("user_id", monday.alias("at")).distinct()
    first = active.groupBy("user_id").agg(F.min("at").alias("cohort"))
    counts = active.join(first, "user_id").groupBy("cohort", "at").agg(F.count("*").alias("active"))
    # From here on there is at most one row for each two weeks of the table.
    users = counts.where(F.col("at") == F.col("cohort")).select("cohort", F.col("active").alias("users"))
    last = counts.agg(F.max("at").alias("_last"))
    weeks = users.join(F.broadcast(last)).select("cohort", "users", F.explode(F.sequence(
        F.lit(0), F.expr("int(datediff(_last, cohort) div 7)"))).alias("week"))
    found = counts.select("cohort", F.expr("int(datediff(at, cohort) div 7)").alias("week"), "active")
    return weeks.join(found, ["cohort", "week"], "left").select(
        "cohort", "week", "users", F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("users")).alias("retention"))
