"""Small text and record helpers used around the message and document jobs.

* ``neutralize_markup``: escape the angle brackets of control tags a model could be tricked by.
* ``defuse_markup``: the same up to unclosed tags and with plain markers made harmless, for stored messages.
* ``normalize_timestamps``: bring legacy epoch numbers, epoch strings and naive values to UTC.
* ``edit_documents``: read a line range, or replace the first or every literal match.
* ``assemble_messages``: rebuild streamed message text from its chunks.
* ``merge_ordered_sets`` and ``merge_references``: order-keeping unions.
* ``stalled_goals``: streaks of unsatisfied goal evaluations that repeat the same blocker and answer.
* ``route_by_keywords`` and ``apply_policy``: keyword routing and allow/deny policies.

All are built-in expressions; the ones that fold a short ordered list per key use
``aggregate`` over that key's sorted array.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOUNDARY_MARKERS = ("<<<USER_INPUT>>>", "<<<END_USER_INPUT>>>")  # markers wrapped around untrusted user text


def neutralize_markup(text: Column, tags: Sequence[str], wrap: bool = False) -> Column:
    """Escape ``<tag ...>`` and ``</tag>`` of the listed tags and defuse boundary markers.

    Other HTML stays. With ``wrap`` the text is wrapped in the boundary markers,
    once: already wrapped text is not wrapped again.
    """
    out = text
    for tag in tags:
        out = F.regexp_replace(out, rf"(?i)<(/?)({tag})(\b[^>]*)>", "&lt;$1$2$3&gt;")
    opening, closing = BOUNDARY_MARKERS
    wrapped = out.startswith(opening) & out.endswith(closing)
    inner = F.when(wrapped, F.substring(out, len(opening) + 1, F.length(out) - len(opening) - len(closing))) \
        .otherwise(out)
    for marker in BOUNDARY_MARKERS:
        inner = F.replace(inner, F.lit(marker), F.lit(marker.replace("<<<", "<\u200b<<")))
    if wrap:
        return F.concat(F.lit(opening), inner, F.lit(closing))
    return F.when(wrapped, F.concat(F.lit(opening), inner, F.lit(closing))).otherwise(inner)


def defuse_markup(text: Column, tags: Sequence[str]) -> Column:
    """Escape every angle bracket of the listed tags, closed or not, and rewrite markers of user input.

    A tag ends at the next ``>`` or with the text.  Other markup stays, and a second pass changes nothing.
    """
    opening = rf"<\s*/?\s*(?:{'|'.join(re.escape(tag) for tag in tags)})\b"
    pieces = F.split(text, ">", -1)  # at most one tag begins in each piece that matters: it goes on to the end

    def escaped(piece: Column, i: Column) -> Column:
        before = F.regexp_extract(piece, rf"(?isU)^(.*?){opening}", 1)
        tag = F.replace(F.substring(piece, F.length(before) + 1, F.length(piece)), F.lit("<"), F.lit("&lt;"))
        is_last = i == F.size(pieces) - 1
        return F.when(piece.rlike(rf"(?iU){opening}"), F.concat(before, tag, F.when(is_last, "").otherwise("&gt;"))).otherwise(
            F.concat(piece, F.when(is_last, "").otherwise(">")))

    out = F.array_join(F.transform(pieces, escaped), "")
    for marker in ("BEGIN USER INPUT", "END USER INPUT"):
        out = F.replace(out, F.lit(f"--- {marker} ---"), F.lit(f"[{marker}]"))
    return out


def normalize_timestamp(c: Column) -> Column:
    """A UTC timestamp from an epoch number (seconds, or milliseconds when above 1e11), a ten-digit
    epoch string or an ISO text without zone (read as UTC); other text passes through as null."""
    s = F.trim(c.cast("string"))
    seconds = F.when(s.rlike(r"^[0-9]{10}$"), s.cast("double")).when(
        s.rlike(r"^[0-9]+(\.[0-9]+)?$"),
        F.when(s.cast("double") > 1e11, s.cast("double") / 1000).otherwise(s.cast("double")))
    iso = F.try_to_timestamp(F.regexp_replace(s, "T", " "))
    return F.coalesce(F.timestamp_micros((seconds * 1_000_000).cast("bigint")), iso)


def normalize_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns as UTC timestamps; the session time zone must be UTC (see quarry.session)."""
    return df.select(*[normalize_timestamp(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def edit_documents(files: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits (path, op, start_line, end_line, search, replace) to files (path, text).

    ``op`` 'read' returns the inclusive 1-based line range; 'replace_first' and
    'replace_all' replace literal matches of ``search``. An empty search changes
    nothing; a missing match is reported in ``error``.
    """
    joined = edits.join(files, "path", "left")
    lines = F.split(F.col("text"), "\n", -1)
    start = F.greatest(F.coalesce(F.col("start_line"), F.lit(1)), F.lit(1))
    end = F.least(F.coalesce(F.col("end_line"), F.size(lines)), F.size(lines))
    read = F.array_join(F.slice(lines, start, F.greatest(end - start + 1, F.lit(0))), "\n")
    found = F.instr(F.col("text"), F.col("search"))
    first = F.when(found > 0, F.concat(F.substring(F.col("text"), 1, found - 1), F.col("replace"),
                                        F.expr("substring(text, instr(text, search) + length(search))")))
    every = F.replace(F.col("text"), F.col("search"), F.col("replace"))
    empty = F.coalesce(F.col("search"), F.lit("")) == ""
    result = (F.when(F.col("text").isNull(), F.lit(None))
              .when(F.col("op") == "read", read)
              .when(empty, F.col("text"))
              .when(F.col("op") == "replace_first", F.coalesce(first, F.col("text")))
              .when(F.col("op") == "replace_all", every))
    error = (F.when(F.col("text").isNull(), F.lit("file not found"))
             .when(F.col("op").isin("replace_first", "replace_all") & ~empty & (found == 0), F.lit("no match"))
             .when(~F.col("op").isin("read", "replace_first", "replace_all"), F.lit("unknown operation")))
    return joined.select(*edits.columns, result.alias("result"), error.alias("error"))


def assemble_messages(chunks: DataFrame) -> DataFrame:
    """Text per (thread_id, message_id) from streamed chunks ordered by ``seq``; tool chunks are ignored.

    A chunk that starts with the text so far and is longer replaces it (a
    cumulative chunk); any other chunk is appended. One message's chunks are
    folded as one sorted array.
    """
    rows = chunks.where(F.col("type") != "tool").groupBy("thread_id", "message_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "text"))).alias("_c"))
    folded = F.aggregate("_c", F.lit(""), lambda acc, c: F.when(
        c["text"].startswith(acc) & (F.length(c["text"]) > F.length(acc)), c["text"]).otherwise(
        F.concat(acc, F.coalesce(c["text"], F.lit("")))))
    return rows.select("thread_id", "message_id", folded.alias("text"), F.size("_c").alias("chunks"))


def merge_ordered_sets(writes: DataFrame, key: str, order: str, items: str) -> DataFrame:
    """Per ``key``: the union of the ``items`` arrays of its writes, each item at its first-seen position."""
    exploded = writes.select(key, order, F.posexplode(items).alias("_i", "item"))
    first = exploded.groupBy(key, "item").agg(F.min(F.struct(order, "_i")).alias("_at"))
    return first.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_at", "item"))).alias("_s")).select(
        key, F.transform("_s", lambda s: s["item"]).alias("items"))


def merge_references(entries: DataFrame) -> DataFrame:
    """Union of chapter reference lists per report, deduplicated by URL (else by name), renumbered from 1.

    Entries: report, chapter, number, name, url. The first occurrence (chapter,
    then number) of each reference keeps its place.
    """
    ident = F.coalesce(F.nullif(F.trim("url"), F.lit("")), F.concat(F.lit("name:"), F.lower(F.trim("name"))))
    keyed = entries.withColumn("_id", ident)
    first = keyed.groupBy("report", "_id").agg(F.min(F.struct("chapter", "number", "name", "url")).alias("_f"))
    w = Window.partitionBy("report").orderBy(F.col("_f.chapter"), F.col("_f.number"), F.col("_id"))
    return first.select("report", F.row_number().over(w).alias("number"), F.col("_f.name").alias("name"),
                        F.col("_f.url").alias("url"))


def stalled_goals(evaluations: DataFrame, max_streak: int = 3) -> DataFrame:
    """Streak of unsatisfied evaluations repeating the same blocker and the same last answer.

    Evaluations: thread_id, seq, satisfied, blocker, last_text. The streak counts
    consecutive unsatisfied evaluations with an unchanged (blocker, answer hash);
    the first one counts 0. ``stalled`` marks streaks reaching ``max_streak``.
    """
    order = Window.partitionBy("thread_id").orderBy("seq")
    sig = F.when(~F.col("satisfied"), F.concat_ws("\u0000", F.coalesce("blocker", F.lit("")),
                                                    F.sha2(F.coalesce("last_text", F.lit("")), 256)))
    rows = evaluations.withColumn("_sig", sig)
    changed = F.coalesce(~F.col("_sig").eqNullSafe(F.lag("_sig").over(order)), F.lit(True)) | F.col("_sig").isNull()
    rows = rows.withColumn("_island", F.sum(changed.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    island = Window.partitionBy("thread_id", "_island").orderBy("seq")
    streak = F.when(F.col("_sig").isNull(), F.lit(0)).otherwise(F.row_number().over(island) - 1)
    return rows.select("thread_id", "seq", streak.alias("streak"), (streak >= max_streak).alias("stalled"))


def route_by_keywords(messages: DataFrame, routes: Sequence[tuple[str, int, Sequence[str]]],
                      top_k: int = 3) -> DataFrame:
    """Routes (name, priority, keywords) whose keyword appears in each thread's latest user message.

    The route list is configuration, so it is compiled into one column
    expression: no join, and the ranking runs over each message's own short array.
    """
    latest = messages.where(F.col("type") == "human").groupBy("thread_id").agg(
        F.max_by("content", "pos").alias("_text"))
    text = F.lower(F.coalesce(F.col("_text"), F.lit("")))
    matched = F.array(*[
        F.when(_any_contains(text, keywords),
               F.struct(F.lit(-priority).alias("k"), F.lit(name).alias("name"), F.lit(priority).alias("priority")))
        for name, priority, keywords in routes])
    ranked = F.slice(F.sort_array(F.filter(matched, lambda r: r.isNotNull())), 1, top_k)
    return latest.select("thread_id", F.posexplode(ranked).alias("_i", "_r")).select(
        "thread_id", (F.col("_i") + 1).alias("rank"), F.col("_r.name").alias("name"),
        F.col("_r.priority").alias("priority"))


def _any_contains(text: Column, keywords: Sequence[str]) -> Column:
    out = F.lit(False)
    for k in keywords:
        out = out | text.contains(k.lower())
    return out


def apply_policy(requests: DataFrame, owner: str, allow: Sequence[str] | None = None,
                 deny: Sequence[str] = ()) -> DataFrame:
    """The owner's requests (owner, tool) marked allowed or denied; deny wins.

    ``allow`` None (no policy or no allow list) allows every tool; an empty list allows none.
    """
    mine = requests.where(F.col("owner") == owner)
    denied = F.col("tool").isin(*deny) if deny else F.lit(False)
    allowed = F.lit(True) if allow is None else (F.col("tool").isin(*allow) if allow else F.lit(False))
    return mine.withColumn("decision", F.when(denied, "denied").when(allowed, "allowed").otherwise("denied"))
