"""Transcript curation jobs over ``<root>/thread_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import session
from quarry.operators import transcripts as tr
from quarry.sources.tables import read_table, write_output


def _messages(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, "thread_messages")


def select_dialogue(spark: SparkSession, root: str) -> DataFrame:
    """User and assistant exchanges worth remembering."""
    return tr.select_dialogue(_messages(spark, root))


def feedback_signals(spark: SparkSession, root: str) -> DataFrame:
    """Corrections and praise in each thread's latest dialogue."""
    return tr.feedback_signals(tr.select_dialogue(_messages(spark, root)))


def classify_tool_results(spark: SparkSession, root: str) -> DataFrame:
    """Status, error type, recoverability and next action of every tool result."""
    return tr.classify_tool_results(_messages(spark, root))


def audit_commands(spark: SparkSession, root: str) -> DataFrame:
    """Block, warn or pass verdicts of logged shell commands."""
    return tr.audit_commands(_messages(spark, root))


def audit_writes(spark: SparkSession, root: str) -> DataFrame:
    """File writes not preceded by a read of the current version."""
    return tr.audit_writes(_messages(spark, root))


def split_for_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Prefix to summarize and suffix to keep in long threads."""
    return tr.split_for_compaction(_messages(spark, root), 40, 20)


def diff_todos(spark: SparkSession, root: str) -> DataFrame:
    """Actions between successive todo lists."""
    return tr.diff_todos(_messages(spark, root))


def replay_state(spark: SparkSession, root: str) -> DataFrame:
    """Each thread's state rebuilt from its writes."""
    return tr.replay_state(_messages(spark, root))


def transcript_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repaired message lists, written as a new message table."""
    return write_output(spark, tr.transcript_repair(_messages(spark, root)), "transcript_repair", "thread_messages")
