"""Classification of run errors and model failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import json as J

#: Error codes and phrases that model providers document, by failure class; the first match decides.
PHRASES = {
    "quota": r"insufficient[_ ](quota|balance)|exceeded your current quota|billing_|credit balance|arrearage",
    "burst_rate": r"burst_?rate|rate increased too quickly",
    "auth": r"(incorrect|invalid)[_ ]api[_ ]key|api key not valid|authentication_?error|permission_(error|denied)"
            r"|unauthenticated",
    "busy": r"rate_?limit|resource_exhausted|throttl|overloaded|too many requests",
    "transient": r"timed out|time-?out|connection ?(error|reset|refused|aborted|closed)|remoteprotocolerror|readerror"
                 r"|internalservererror",
}
#: HTTP status codes by failure class, for errors without a known phrase.
STATUS_CODES = {"quota": (402,), "auth": (401, 403), "busy": (429, 503, 529), "transient": (408, 409, 425, 500, 502, 504)}
#: A status code is a number after one of these words, not any number in a stack trace.
STATUS = r"(?i)(?:\b(?:error|status|code|http(?:/[0-9.]+)?)|<title>)[\s\":=(]*([1-5][0-9]{2})\b"
# Provider finish or stop reasons that mean a safety stop.
SAFETY_REASONS = ("content_filter", "refusal", "SAFETY", "BLOCKLIST", "PROHIBITED_CONTENT", "SPII", "RECITATION",
                  "IMAGE_SAFETY", "IMAGE_PROHIBITED_CONTENT", "IMAGE_RECITATION")


def failure_class(text: Column, phrases: dict[str, str] | None = None) -> Column:
    """quota, burst_rate, auth, busy or transient by what the error says, then by its status code; else generic."""
    text = F.coalesce(text, F.lit(""))
    status = F.regexp_extract(text, STATUS, 1)
    tests = [(name, text.rlike(f"(?i){pattern}")) for name, pattern in (phrases or PHRASES).items()]
    tests += [(name, status.isin(*map(str, codes))) for name, codes in STATUS_CODES.items()]
    return F.coalesce(*[F.when(test, F.lit(name)) for name, test in tests], F.lit("generic"))


def retryable(cls: Column) -> Column:
    return cls.isin("burst_rate", "transient", "busy")


def classify_run_failures(runs: DataFrame, events: DataFrame) -> DataFrame:
    """One row per failure: run errors, ``run.error`` and ``llm.error`` events, and safety stops."""
    run_errors = runs.where(F.col("error").isNotNull() & (F.col("error") != "")).select(
        "run_id", "thread_id", F.lit("run").alias("source"), F.lit(None).cast("bigint").alias("seq"),
        F.col("error").alias("text"), F.col("stop_reason").alias("reason"),
    )
    ev = events.where(F.col("event_type").isin("run.error", "llm.error")).dropDuplicates(["thread_id", "seq"])
    event_errors = ev.select(
        "run_id", "thread_id", F.col("event_type").alias("source"), "seq", F.col("content").alias("text"),
        F.lit(None).cast("string").alias("reason"),
    )
    ai = events.where(F.col("event_type") == "llm.ai.response").dropDuplicates(["thread_id", "seq"])
    finish = J.get(J.parse("content"), "$.response_metadata.finish_reason", "string")
    safety_events = ai.select(
        "run_id", "thread_id", F.lit("llm.ai.response").alias("source"), "seq",
        F.lit(None).cast("string").alias("text"), finish.alias("reason"),
    ).where(F.col("reason").isin(*SAFETY_REASONS))
    rows = run_errors.unionByName(event_errors).unionByName(safety_events)
    safety = F.coalesce(F.col("reason").isin(*SAFETY_REASONS), F.lit(False))
    cls = F.when(F.col("text").isNull() & safety, F.lit("safety")).otherwise(failure_class(F.col("text")))
    return rows.select(
        "run_id", "thread_id", "source", "seq",
        cls.alias("failure_class"),
        (retryable(cls) & ~safety).alias("retryable"),
        safety.alias("safety_stop"),
        F.substring(F.col("text"), 1, 300).alias("excerpt"),
    )
