"""Paging and merging of message histories, on small made-up threads."""

from __future__ import annotations

from quarry.operators.histories import history_page, history_pages, merge_histories

MESSAGES = "thread_id string, pos long, message_id string, tool_call_id string, hidden boolean"


def test_following_cursors_visits_every_message_once(spark):
    messages = spark.createDataFrame([("a", i * 3) for i in range(23)] + [("b", 5)], "thread_id string, seq long").cache()
    pages = {(r.thread_id, r.direction, r.page): r for r in history_pages(messages, 10).collect()}
    for direction in ("before", "after"):
        seen, cursor, page = [], None, 1
        while True:
            row = pages["a", direction, page]
            ask = {"before_seq": cursor} if direction == "before" else {"after_seq": -1 if cursor is None else cursor}
            seqs = [r.seq for r in history_page(messages.where("thread_id = 'a'"), 10, **ask).collect()]
            assert (seqs[0], seqs[-1], len(seqs)) == (row.first_seq, row.last_seq, row.messages)
            seen += seqs
            cursor, page = row.next_cursor, page + 1
            if cursor is None:
                break
        assert sorted(seen) == [i * 3 for i in range(23)]
    assert pages["b", "before", 1].next_cursor is None and len(pages) == 8


def merged(spark, stored, live):
    rows = [[("t", pos, own, call, hidden) for pos, own, call, hidden in part] for part in (stored, live)]
    found = merge_histories(*[spark.createDataFrame(part, MESSAGES) for part in rows]).orderBy("position").collect()
    assert [r.position for r in found] == list(range(len(found)))
    return [(r.source, r.pos) for r in found]


def test_live_messages_go_before_the_next_shared_one(spark):
    stored = [(0, "a", None, None), (1, "b", None, None), (2, "c", None, None), (3, "d", "", None)]
    live = [(10, "x", None, None), (11, "b", None, None), (12, None, None, None), (13, "y", None, None), (14, "d", None, None), (15, "z", None, None)]
    assert merged(spark, stored, live) == [
        ("stored", 0), ("live", 11), ("stored", 2), ("live", 12), ("live", 13), ("live", 14), ("live", 15)]


def test_hidden_copies_and_repeats(spark):
    stored = [(0, "a", None, False), (1, "b", None, True), (2, "b", None, False), (3, "b", None, True), (4, "same", None, None)]
    live = [(10, "a", None, True), (11, "b", None, None), (12, None, "same", None)]
    # The hidden live copy of a doesn't replace the visible one; an id and a call of the same name differ.
    assert merged(spark, stored, live) == [("stored", 0), ("live", 11), ("stored", 4), ("live", 12)]


def test_lists_that_share_nothing_follow_each_other(spark):
    stored, live = [(0, "a", None, None), (1, None, None, None)], [(0, None, None, None), (1, "b", None, None)]
    assert merged(spark, stored, live) == [("stored", 0), ("stored", 1), ("live", 0), ("live", 1)]
    assert merged(spark, stored, []) == [("stored", 0), ("stored", 1)]
    assert merged(spark, [], live) == [("live", 0), ("live", 1)]
