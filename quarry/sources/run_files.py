"""Event logs kept as JSON Lines: one file for each run or more, one event per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT = ("thread_id string, run_id string, user_id string, seq bigint, event_type string, category string, "
         "content string, metadata string, created_at string")


def read_run_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The events of all files under ``folder``, and the broken lines (path and value).

    A line is broken if it isn't a whole JSON object or a field has the wrong type, such as a time that is
    none.  Blank lines are skipped.  Texts that hold JSON stay the text they are.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"), "value").where(~F.col("value").rlike(r"^\s*$"))
    # Only a whole JSON value parses as a variant; from_json would keep what comes before a cut.
    parsed = lines.withColumn("event", F.when(
        F.coalesce(F.schema_of_variant(F.try_parse_json("value")).startswith("OBJECT"), F.lit(False)),
        F.from_json("value", EVENT, {"mode": "PERMISSIVE"})))
    at = F.try_to_timestamp("event.created_at")
    good = F.col("event").isNotNull() & (at.isNotNull() | F.col("event.created_at").isNull())
    events = parsed.where(good).select("event.*").withColumn("created_at", F.try_to_timestamp("created_at"))
    return events, parsed.where(~good).select("path", "value")
