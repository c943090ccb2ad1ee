"""Pointer chasing over parent links, by pointer jumping.

Each round joins every unresolved row with the current target's state, doubling the
distance covered, so a chain of length L resolves in about log2(L) joins.  Rows that
stop making progress sit on or lead into a cycle.  Each round's state is written to
the checkpoint directory, so lineage stays short and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import session


def resolve_chains(nodes: DataFrame, id_col: str, parent_col: str, max_rounds: int = 64) -> DataFrame:
    """For each node: (id, root_id, depth, status) following ``parent_col`` links.

    ``status`` is 'ok' when a node without a parent is reached, 'broken' when a link
    names a missing node (root is then the last existing node), and 'cycle' when a
    node repeats (root and depth null).
    """
    session.checkpoint_dir(nodes.sparkSession)
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")).dropDuplicates(["id"])
    exists = base.select(F.col("id").alias("_pid"), F.lit(True).alias("_present"))
    state = base.join(exists, base["parent"] == exists["_pid"], "left").select(
        "id",
        F.when(F.col("parent").isNull() | F.col("_present").isNull(), F.col("id")).otherwise(F.col("parent"))
        .alias("target"),
        F.when(F.col("parent").isNull() | F.col("_present").isNull(), F.lit(0)).otherwise(F.lit(1))
        .cast("bigint").alias("steps"),
        F.when(F.col("parent").isNull(), F.lit("ok"))
        .when(F.col("_present").isNull(), F.lit("broken")).alias("status"),
    ).checkpoint()
    pending = state.where(F.col("status").isNull()).count()
    rounds = 0
    while pending > 0 and rounds < max_rounds:
        rounds += 1
        nxt = state.select(
            F.col("id").alias("_t"), F.col("target").alias("_t_target"), F.col("steps").alias("_t_steps"),
            F.col("status").alias("_t_status"),
        )
        open_rows = state.where(F.col("status").isNull())
        done_rows = state.where(F.col("status").isNotNull())
        advanced = open_rows.join(nxt, open_rows["target"] == nxt["_t"], "left").select(
            "id",
            F.col("_t_target").alias("target"),
            (F.col("steps") + F.col("_t_steps")).alias("steps"),
            F.col("_t_status").alias("status"),
        )
        state = done_rows.unionByName(advanced).checkpoint()
        now_pending = state.where(F.col("status").isNull()).count()
        if now_pending == pending:
            break
        pending = now_pending
    return state.select(
        F.col("id").alias(id_col),
        F.when(F.col("status").isNull(), F.lit(None).cast("string")).otherwise(F.col("target")).alias("root_" + id_col),
        F.when(F.col("status").isNull(), F.lit(None).cast("bigint")).otherwise(F.col("steps")).alias("depth"),
        F.coalesce(F.col("status"), F.lit("cycle")).alias("status"),
    )
