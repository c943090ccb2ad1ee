"""Readers and writers for the platform's Parquet tables.

``read_table(spark, root, name)`` reads ``<root>/<name>.parquet``; callers select
columns and filter afterwards, and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import session

#: Bytes up to which a table is cheaper to deal out than to scan in few tasks.
SMALL_TABLE = 128 * 2**20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One platform table as a DataFrame (lazy; columns are pruned by the plan)."""
    return spread(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a small table out to the cluster's cores.

    A table stored as one small file would otherwise run all per-row work before the
    first shuffle in a single task. Tables above ``SMALL_TABLE`` bytes are never moved:
    they scan in splits of their own. Filters and column pruning still reach the scan.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    stored = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if stored <= SMALL_TABLE and df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, root, n) for n in names)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back.

    Reading the written files back cuts the lineage, so later steps (and retries
    after a lost executor) start from durable data instead of recomputing.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # An empty partitioned table has no file to take the schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_output(spark: SparkSession, df: DataFrame, job: str, part: str,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Write one output of a job to a fresh folder under the work root."""
    return write_snapshot(df, session.new_output(spark, job, part), partition_by)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_state(spark: SparkSession, job: str, root: str, name: str) -> str:
    """The folder in which a streaming job over one table keeps its results and progress.

    A table stored as a folder grows by new files, so its job resumes. One stored as a single file
    grows by being replaced, which a file stream doesn't notice; each version of it has its own state.
    """
    hpath, fs = _hadoop_path(spark, f"{root.rstrip('/')}/{name}.parquet")
    status = fs.getFileStatus(hpath)
    version = "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"
    return session.job_state(spark, job, root, version)


def read_table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One platform table as a file stream, its schema taken from the table and enforced on read.

    A table stored as a folder is streamed from that folder; a table stored as a
    single file is streamed from its parent folder filtered to that file name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
