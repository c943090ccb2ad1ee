"""Keyed incremental recomputation for Structured Streaming.

Several streaming jobs must end with exactly the result of their batch version,
whatever the micro-batch split, the arrival order or a restart. They share one
pattern, run in ``foreachBatch``:

1. The micro-batch is appended to a *log* folder under ``batch_id=<n>`` (an
   overwrite of that folder, so a retried batch replaces its own attempt), with a
   ``bucket`` partition derived from the key so later reads prune by key.
2. The keys touched by the batch are collected as a DataFrame (never to the driver).
3. The log rows of those keys, from batches up to and including this one, are
   read back and the batch job's own ``compute`` runs on them.
4. The recomputed rows are written to the *result* folder under ``batch_id=<n>``.

The current result is, per key, the rows of the newest batch that touched it
(:func:`latest`). The streaming checkpoint records which batches committed, so a
restart resumes after the last one and replays an unfinished batch idempotently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def run_keyed(stream: DataFrame, keys: Sequence[str], compute: Callable[[DataFrame], DataFrame], base: str,
              checkpoint: str, available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Start the keyed recomputation of ``compute`` over ``stream``; outputs go under ``base``."""
    log_dir, result_dir, touched_dir = f"{base}/log", f"{base}/result", f"{base}/touched"
    key_list = list(keys)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = batch.withColumn("bucket", bucket_of(key_list, buckets))
        staged.write.mode("overwrite").partitionBy("bucket").parquet(f"{log_dir}/batch_id={batch_id}")
        log = spark.read.parquet(log_dir).where(F.col("batch_id") <= batch_id)
        touched = log.where(F.col("batch_id") == batch_id).select(*key_list, "bucket").distinct()
        rows = log.join(touched, [*key_list, "bucket"], "left_semi").drop("batch_id", "bucket")
        touched.drop("bucket").write.mode("overwrite").parquet(f"{touched_dir}/batch_id={batch_id}")
        compute(rows).write.mode("overwrite").parquet(f"{result_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest(spark: SparkSession, base: str, keys: Sequence[str]) -> DataFrame:
    """The current result: per key, the rows written by the newest batch that touched it.

    A key whose newest recomputation produced no rows has no rows, even if an
    older batch wrote some.
    """
    newest = spark.read.parquet(f"{base}/touched").groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    result = spark.read.parquet(f"{base}/result")
    return result.join(newest, [*keys, "batch_id"], "left_semi").drop("batch_id")
