"""How many texts travel to a Python worker at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Spark's own limits are 10,000 rows and 64 MB; texts then take hundreds of megabytes in a worker.
ROWS, BYTES = 1_000, 16 * 2**20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same documents; from now on their session hands texts to Python in batches of bounded size."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES))
    return docs
