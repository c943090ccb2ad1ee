"""Exports written as JSON Lines read back exactly as the records they were built from."""

from __future__ import annotations

from conftest import rows_of
from quarry.operators import events as ev
from quarry.plans import events as event_jobs
from quarry.sources.tables import read_table


def test_thread_history_round_trip(spark, odd_dir):
    built = ev.history_records(read_table(spark, odd_dir, "run_events"), read_table(spark, odd_dir, "runs"),
                               read_table(spark, odd_dir, "feedback"))
    exported = event_jobs.thread_history_export(spark, odd_dir)
    assert rows_of(exported) == rows_of(built)
