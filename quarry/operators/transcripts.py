"""Transcript curation over stored message lists: dialogue selection, feedback signals, result and
command classification, write audits, compaction splits, todo diffs, state replay and full repair.

Everything is built-in expressions and window functions partitioned by thread.
"""

from __future__ import annotations

import errno
import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.operators import messages as msg

UPLOAD_BLOCK = r"(?is)<(uploaded_files|current_uploads)>.*?</\1>\n*"
CLARIFY_TOOL = "ask_clarification"

#: How users say that an answer missed the point, in English and Chinese (regular expressions).
CORRECTIONS = (
    r"(?i)\bnot what i (asked|meant|said|wanted)\b",
    r"(?i)('s|\b(is|was|are|were|looks?|seems?)) (still )?(wrong|incorrect|mistaken|not right)\b",
    r"(?i)\byou('ve| have)? (forgot(ten)?|ignored|missed|misread|misunderstood|mixed up)\b",
    r"(?i)\bredo\b|\b(correct|fix|revert|undo) (it|that|this|your)\b",
    r"(?i)^\s*no[,.!]? (i|it|not|that|the|use|you)\b",
    "不对|错了|搞错|弄错|有误|不正确|不是我要的|重做|请重新",
)
#: How users say that an answer was good.
PRAISE = (
    r"(?i)\b(amazing|awesome|brilliant|excellent|(?<!not )perfect)\b",
    r"(?i)\b(good|great|nice|excellent) (answer|job|work)\b|\bwell done\b",
    r"(?i)\bworks (fine|great|perfectly|well)\b",
    r"(?i)\b(thanks|thank you)\b",
    r"(?i)\bwhat i (asked for|had in mind|needed)\b",
    "谢谢|太好了|太棒了|做得好|很满意",
)


def _any_match(text: Column, patterns: Sequence[str]) -> Column:
    out = F.lit(False)
    for p in patterns:
        out = out | F.coalesce(text.rlike(p), F.lit(False))
    return out


# ---------------------------------------------------------------- dialogue for memory

def select_dialogue(messages: DataFrame, max_chars: int = 1000) -> DataFrame:
    """User messages and call-free AI answers worth remembering, per thread, in order.

    Hidden messages are dropped unless they answer a clarification question; upload
    blocks are stripped, and a message left empty by that drops the answer that
    follows it. Threads need both a user and an assistant message. Texts are cut
    to ``max_chars`` and HTML-escaped for rendering.
    """
    order = msg.thread_window("pos")
    has_calls = F.coalesce(F.size("tool_calls"), F.lit(0)) > 0
    asked = F.exists(F.coalesce(F.col("tool_calls"), F.array().cast(J.CALLS_TYPE)),
                     lambda c: c["name"] == CLARIFY_TOOL)
    rows = messages.withColumn("_prev_asked", F.lag(asked).over(order)).withColumn(
        "_prev_tool", F.lag("name").over(order))
    answer_to_question = F.coalesce(F.col("_prev_asked"), F.lit(False)) | F.coalesce(
        F.col("_prev_tool") == CLARIFY_TOOL, F.lit(False))
    visible = F.coalesce(~F.col("hidden"), F.lit(True)) | answer_to_question
    text = msg.strip_ws(F.regexp_replace(F.coalesce("content", F.lit("")), UPLOAD_BLOCK, ""))
    kept = rows.where(visible & ((F.col("type") == "human") | ((F.col("type") == "ai") & ~has_calls))).select(
        "thread_id", "pos", "type", text.alias("text"))
    upload_only = (F.col("type") == "human") & (F.col("text") == "")
    kept = kept.withColumn("_after_upload_only", F.lag(upload_only).over(order))
    chosen = kept.where(~upload_only & ~((F.col("type") == "ai") & F.coalesce("_after_upload_only", F.lit(False)))
                        & (F.col("text") != ""))
    roles = chosen.groupBy("thread_id").agg(F.count_if(F.col("type") == "human").alias("_h"),
                                            F.count_if(F.col("type") == "ai").alias("_a"))
    escaped = F.substring("text", 1, max_chars)
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = F.replace(escaped, F.lit(ch), F.lit(ent))
    return chosen.join(roles.where((F.col("_h") > 0) & (F.col("_a") > 0)), "thread_id", "left_semi").select(
        "thread_id", "pos", F.when(F.col("type") == "human", "user").otherwise("assistant").alias("role"),
        F.col("text"), escaped.alias("rendered"))


def feedback_signals(dialogue: DataFrame, last: int = 6, corrections: Sequence[str] = CORRECTIONS,
                     praise: Sequence[str] = PRAISE) -> DataFrame:
    """Per thread: correction or praise among the user messages of its last ``last`` dialogue messages.

    A correction suppresses praise.
    """
    recent = dialogue.withColumn("_r", F.row_number().over(
        Window.partitionBy("thread_id").orderBy(F.col("pos").desc()))).where(
        (F.col("_r") <= last) & (F.col("role") == "user"))
    flags = recent.groupBy("thread_id").agg(
        F.max(_any_match(F.col("text"), corrections).cast("int")).alias("_c"),
        F.max(_any_match(F.col("text"), praise).cast("int")).alias("_p"))
    correction = F.col("_c") == 1
    return flags.select("thread_id", correction.alias("correction"), (~correction & (F.col("_p") == 1)).alias("praise"))


# ---------------------------------------------------------------- tool results

# What each kind of failure means for the caller: whether trying again can help, and what to do next.
NEXT_STEPS = {
    "credentials": (False, "check_credentials"), "permission": (False, "change_target"), "not_found": (True, "check_path"),
    "rate_limit": (True, "retry_later"), "unavailable": (True, "retry"), "bad_request": (True, "correct_arguments"),
    "storage": (False, "free_space"), "no_results": (True, "refine_query"), "program": (True, "fix_code"), "unknown": (False, "inspect_error"),
}
# HTTP status codes with a meaning of their own; other 4xx codes blame the request, other 5xx codes the server.
HTTP_STATUS = {401: "credentials", 407: "credentials", 403: "permission", 404: "not_found", 410: "not_found",
               408: "unavailable", 429: "rate_limit"}
# Operating-system errors; tools report them in the system's own words.
SYSTEM_ERRORS = {
    "permission": [errno.EACCES, errno.EPERM, errno.EROFS], "not_found": [errno.ENOENT, errno.ENOTDIR],
    "unavailable": [errno.ECONNRESET, errno.ECONNREFUSED, errno.ETIMEDOUT, errno.EHOSTUNREACH, errno.ENETUNREACH, errno.EPIPE],
    "storage": [errno.ENOSPC, errno.EDQUOT, errno.EFBIG],
}


def _http_status(content: Column, parsed: Column) -> Column:
    """The HTTP error code that a result states in a JSON field, a page title or after a word such as "error"."""
    fields = [J.get(parsed, path, "int") for path in ("$.error.code", "$.error.status", "$.status_code", "$.status", "$.code")]
    title = F.regexp_extract(content, r"(?i)<title>\s*([45][0-9]{2})\b", 1)
    named = F.regexp_extract(content, r"(?i)\b(?:error|failed|http(?:/[0-9.]+)?|status(?: code)?)\W{0,3}([45][0-9]{2})\b", 1)
    code = F.coalesce(*[F.when(f.between(400, 599), f) for f in fields], F.expr("cast(null as int)"))
    return F.coalesce(code, F.nullif(title, F.lit("")).cast("int"), F.nullif(named, F.lit("")).cast("int"))


def _failure_kind(content: Column, parsed: Column) -> Column:
    """Status codes decide before texts, and the system's own words before general ones."""
    code, kind = _http_status(content, parsed), F.when(F.lit(False), "")
    for status, name in HTTP_STATUS.items():
        kind = kind.when(code == status, name)
    kind = kind.when(code < 500, "bad_request").when(code >= 500, "unavailable")
    for name, numbers in SYSTEM_ERRORS.items():
        kind = kind.when(content.rlike("(?i)" + "|".join(re.escape(os.strerror(n)) for n in numbers)), name)
    return (kind.when(content.rlike(r"(?im)^\s*no (results|matches)\b"), "no_results")
            .when(content.rlike(r"(?m)^[\w.]+(Error|Exception)\b"), "program")
            .when(content.rlike(r"(?i)\bnot found\b"), "not_found")
            .when(content.rlike(r"(?i)\btime(d )?out\b"), "unavailable").otherwise("unknown"))


def classify_tool_results(messages: DataFrame) -> DataFrame:
    """Status, error type, recoverability and next action of every tool result.

    A result failed if its status says so, or if its content is a JSON object with an error or an HTTP error page.
    """
    results = messages.where(F.col("type") == "tool")
    content = F.coalesce(F.col("content"), F.lit(""))
    parsed = J.parse(content)
    says_so = J.is_object(parsed) & (J.get(parsed, "$.error").isNotNull() | (J.get(parsed, "$.status") == "error"))
    failed = ((F.coalesce("status", F.lit("")) != "success") | F.coalesce(says_so, F.lit(False))
              | content.rlike(r"(?i)<title>\s*[45][0-9]{2}\b"))
    kinds = results.select("thread_id", "pos", "name", content.rlike(r"(?i)\b(partial|truncated|showing first)\b").alias("partial"),
                           F.when(failed, _failure_kind(content, parsed)).alias("error_type"))
    steps = F.create_map(*[x for kind, (again, step) in NEXT_STEPS.items()
                           for x in (F.lit(kind), F.struct(F.lit(again).alias("again"), F.lit(step).alias("step")))])
    step = steps[F.col("error_type")]
    return kinds.select(
        "thread_id", "pos", "name",
        F.when(F.col("error_type").isNotNull(), "error").when(F.col("partial"), "partial").otherwise("success").alias("result_status"),
        "error_type", step["again"].alias("recoverable"), F.coalesce(step["step"], F.lit("continue")).alias("next_action"))


# ---------------------------------------------------------------- shell commands and writes

_SH = r"(?:ba|da|k|z)?sh\b"
_SHELL = rf"\s*(?:sudo\s+)?(?:/\S*/)?{_SH}"
_ARGS = r"(?:[^;&|\n]*\s)?"  # any arguments of the same command
_SYSTEM = r"/+(?:bin|boot|etc|lib\w*|sbin|usr)/"
_ROOTS = (r"(?:/+(?:(?:bin|boot|dev|etc|home|lib\w*|opt|root|sbin|srv|usr|var)/*)?|(?:~|\$HOME|\$\{HOME\})/*)\*?"
          r"(?=[\s;&|)]|$)")
_RECURSIVE = rf"\brm\s(?={_ARGS}(?:-[a-zA-Z]*[rR]|--recursive))"
_WRITES_TO = rf"(?:>\|?\s*|\btee\s+{_ARGS})"
# Command rules: (verdict, rule name, pattern); "block" outranks "warn".
COMMAND_RULES = [
    ("block", "recursive_root_delete", _RECURSIVE + _ARGS + _ROOTS),
    ("block", "recursive_root_delete", rf"\bfind\s+(?:-[HLP]\s+)*{_ROOTS}[^;&|\n]*\s-(?:delete|exec\s+rm)\b"),
    ("block", "system_file_write", rf"{_WRITES_TO}{_SYSTEM}|>\s*/dev/(?:sd|hd|nvme|mem)"),
    ("block", "startup_file_write", _WRITES_TO + r"(?:\S*[/~])?\."
     r"(?:bashrc|bash_profile|bash_login|profile|zshrc|zshenv|zprofile|ssh/authorized_keys)\b"),
    ("block", "secret_read", r"/etc/(?:g?shadow|sudoers)\b|/proc/(?:self|[0-9]+)/environ\b"),
    ("block", "network_shell", rf"/dev/(?:tcp|udp)/|\b(?:nc|ncat|netcat)\s{_ARGS}-\w*[ce]\s+\S*{_SH}"),
    ("block", "filesystem_format", r"\bmkfs(\.\w+)?\b"),
    ("block", "raw_disk_write", r"\bdd\b.*\bof=/dev/"),
    ("block", "pipe_to_shell", rf"^(?:[^'\"|]++|'[^']*'|\"[^\"]*\"|\|(?!{_SHELL}))*+\|{_SHELL}"),
    ("block", "output_as_command", r"(?:^|[;&|\n]|\beval\s)\s*[\"']?(?:\$\(|`)\s*(?:curl|wget|base64|python3?|perl|"
     rf"{_SH})|(?:\b{_SH}|\bsource|(?:^|\s)\.)\s+<\(\s*(?:curl|wget)\b"),
    ("block", "library_override", r"\bLD_(?:PRELOAD|LIBRARY_PATH)="),
    ("block", "fork_bomb", r"([\w:.]+)\s*\(\)\s*\{\s*\1\s*\|\s*\1\s*&\s*\}|"
     r"\bwhile\s+(?:true|:)\s*;\s*do\s[^;\n]*&\s*done\b"),
    ("block", "world_writable_root", r"\bchmod\s+(?:-R|--recursive)\s+0?777\s+/(\s|$)"),
    ("warn", "world_writable", r"\bchmod\s+(?:-\S+\s+)*0?777\b"),
    ("warn", "privilege", r"\b(?:sudo|doas)\b|(?:^|[;&|\n])\s*su\s"),
    ("warn", "private_key", r"\.ssh/id_\w+(?![\w.]*\.pub\b)"),
    ("warn", "recursive_delete", _RECURSIVE),
    ("warn", "search_path", r"\bPATH="),
    ("warn", "package_install", r"\b(pip3?|npm|apt(-get)?|yum|brew)\s+install\b"),
    ("warn", "force_push", r"\bgit\s+push\b.*--force"),
]
# Parts of a command between unquoted separators (; && || | and newlines).
COMMAND_PART = r"(?:[^;&|\n'\"]|'[^']*'|\"[^\"]*\")+"
# What a shell is told to run as its argument, and single words in quotes.
SHELL_ARGUMENT = rf"(?s)\b{_SH}\s+(?:-\w+\s+)*-\w*c\s+([\"'])(.*?)\1"
QUOTED_WORD = r"([\"'])([^\s\"';&|<>]*)\1"


def _broken_rule(texts: Column, verdict: str, rule: str, pattern: str) -> Column:
    """The rule's name and verdict if any of the texts matches its pattern, else null."""
    return F.when(F.exists(texts, lambda text: text.rlike(pattern)), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))


def audit_commands(messages: DataFrame, max_chars: int = 10_000) -> DataFrame:
    """Verdict of every logged shell command: the worst of the whole command, each unquoted part and each text
    that it hands to another shell.

    Quotes around a single word change nothing for a shell, so the rules read such words without them. Empty
    commands, those with a NUL and those longer than ``max_chars`` are blocked unread.
    """
    cmds = msg.calls(messages).where(F.col("name") == "bash").select(
        "thread_id", "pos", "index", J.get(J.parse("args"), "$.command").alias("command"))
    rejected = (F.col("command").isNull() | (msg.strip_ws(F.col("command")) == "")
                | F.col("command").contains("\u0000") | (F.length("command") > max_chars))
    text = F.when(rejected, F.lit("")).otherwise(F.col("command"))
    texts = F.concat(F.array(text), F.regexp_extract_all(text, F.lit(COMMAND_PART), 0),
                     F.regexp_extract_all(text, F.lit(SHELL_ARGUMENT), 2))
    plain = cmds.select("*", rejected.alias("_rejected"), F.transform(
        texts, lambda t: F.regexp_replace(t, QUOTED_WORD, "$2")).alias("_texts"))
    broken = plain.withColumn("_broken", F.array_compact(F.array(*[_broken_rule(F.col("_texts"), *r) for r in COMMAND_RULES])))
    verdicts = F.col("_broken.verdict")
    return broken.select(
        "thread_id", "pos", "index", "command",
        F.when(F.col("_rejected") | F.array_contains(verdicts, "block"), "block").when(F.size(verdicts) > 0, "warn")
        .otherwise("pass").alias("verdict"),
        F.when(F.col("_rejected"), F.array(F.lit("rejected_input"))).otherwise(F.array_distinct("_broken.rule")).alias("rules"))


READS = ("read_file",)
WRITES = ("write_file", "str_replace")


def audit_writes(messages: DataFrame) -> DataFrame:
    """File writes not preceded, since the file last changed, by a read of it in the same thread.

    A write to a path the thread never touched before creates a new file and is
    not flagged; an edit (``str_replace``) of an unseen path is.
    """
    ops = msg.calls(messages).where(F.col("name").isin(*READS, *WRITES)).select(
        "thread_id", "pos", "index", "name", J.get(J.parse("args"), "$.path").alias("path")).where(
        F.col("path").isNotNull())
    before = Window.partitionBy("thread_id", "path").orderBy("pos", "index").rowsBetween(Window.unboundedPreceding, -1)
    seq = F.struct("pos", "index")
    ops = ops.withColumn("_last_read", F.max(F.when(F.col("name").isin(*READS), seq)).over(before)).withColumn(
        "_last_write", F.max(F.when(F.col("name").isin(*WRITES), seq)).over(before))
    writes = ops.where(F.col("name").isin(*WRITES))
    unseen = F.col("_last_read").isNull() & F.col("_last_write").isNull()
    stale = F.col("_last_read").isNull() | (F.col("_last_write").isNotNull() & (F.col("_last_write") > F.col("_last_read")))
    flagged = F.when(unseen, F.col("name") == "str_replace").otherwise(stale)
    return writes.select("thread_id", "pos", "index", "name", "path", flagged.alias("flagged"),
                         F.when(unseen & (F.col("name") == "write_file"), "new_file")
                         .when(flagged & unseen, "never_read").when(flagged, "changed_since_read")
                         .otherwise("read_first").alias("reason"))


# ---------------------------------------------------------------- compaction

def split_for_compaction(messages: DataFrame, trigger: int = 40, keep: int = 20) -> DataFrame:
    """In threads with more than ``trigger`` messages, mark the prefix to summarize and the suffix to keep.

    The cut starts ``keep`` messages from the end and moves back while it would
    start the kept part with a tool result, so a call always stays with its
    results. Context reminders in the prefix are kept too.
    """
    order = msg.thread_window("pos")
    rows = messages.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("thread_id"))).withColumn(
        "_i", F.row_number().over(order) - 1)
    # The cut is the last non-tool message at or before the nominal start.
    nominal = F.col("_n") - keep
    anchor = F.max(F.when((F.col("type") != "tool") & (F.col("_i") <= nominal), F.col("_i"))).over(
        Window.partitionBy("thread_id"))
    rows = rows.withColumn("_cut", F.when(F.col("_n") > trigger, F.coalesce(anchor, F.lit(0))))
    reminder = (F.col("type") == "system") & F.coalesce(F.col("content").startswith(msg.REMINDER_PREFIX),
                                                        F.lit(False))
    part = (F.when(F.col("_cut").isNull(), "keep").when(F.col("_i") >= F.col("_cut"), "keep")
            .when(reminder, "keep").otherwise("summarize"))
    return rows.select("thread_id", "pos", "type", part.alias("part"))


# ---------------------------------------------------------------- todos and state

def todo_versions(messages: DataFrame) -> DataFrame:
    """Every write_todos call's list, numbered per thread."""
    calls = msg.calls(messages).where(F.col("name") == "write_todos")
    todos = F.from_json(F.col("args"), "todos array<struct<content:string,status:string>>")["todos"]
    return calls.select("thread_id", "pos", "index", todos.alias("todos")).where(F.col("todos").isNotNull()) \
        .withColumn("version", F.row_number().over(msg.thread_window("pos", "index")))


def diff_todos(messages: DataFrame) -> DataFrame:
    """start, complete, update and remove actions between each thread's successive todo lists.

    Items match first by text (the k-th copy of a text with the k-th), then the
    leftovers by position. A matched item whose status becomes in_progress is
    started, completed is completed; a position match with new text is updated;
    a previous item left unmatched is removed; a new one is added.
    """
    v = todo_versions(messages)
    items = v.select("thread_id", "version", F.posexplode("todos").alias("i", "item")).select(
        "thread_id", "version", "i", F.col("item.content").alias("text"), F.col("item.status").alias("status"))
    items = items.withColumn("_k", F.row_number().over(
        Window.partitionBy("thread_id", "version", "text").orderBy("i")))
    prev = items.select(F.col("thread_id").alias("pt"), (F.col("version") + 1).alias("pv"), F.col("i").alias("pi"),
                        F.col("text").alias("ptext"), F.col("status").alias("pstatus"), F.col("_k").alias("pk"))
    by_text = items.join(prev, (F.col("thread_id") == F.col("pt")) & (F.col("version") == F.col("pv"))
                         & F.col("text").eqNullSafe(F.col("ptext")) & (F.col("_k") == F.col("pk")), "full").select(
        F.coalesce("thread_id", "pt").alias("thread_id"), F.coalesce("version", "pv").alias("version"),
        "i", "text", "status", "pi", "ptext", "pstatus")
    matched = by_text.where(F.col("i").isNotNull() & F.col("pi").isNotNull())
    new_left = by_text.where(F.col("pi").isNull()).select("thread_id", "version", "i", "text", "status")
    old_left = by_text.where(F.col("i").isNull()).select(
        F.col("thread_id").alias("pt"), F.col("version").alias("pv"), "pi", "ptext", "pstatus")
    versions = v.select(F.col("thread_id").alias("pt"), F.col("version").alias("pv"))
    old_left = old_left.join(versions, ["pt", "pv"], "left_semi")
    by_pos = new_left.join(old_left, (F.col("thread_id") == F.col("pt")) & (F.col("version") == F.col("pv"))
                           & (F.col("i") == F.col("pi")), "full").select(
        F.coalesce("thread_id", "pt").alias("thread_id"), F.coalesce("version", "pv").alias("version"),
        "i", "text", "status", "pi", "ptext", "pstatus")
    both = matched.unionByName(by_pos)
    action = (F.when(F.col("pi").isNull(), "add")
              .when(F.col("i").isNull(), "remove")
              .when(~F.col("text").eqNullSafe(F.col("ptext")), "update")
              .when((F.col("status") == "in_progress") & ~F.col("pstatus").eqNullSafe(F.lit("in_progress")), "start")
              .when((F.col("status") == "completed") & ~F.col("pstatus").eqNullSafe(F.lit("completed")), "complete"))
    return both.select("thread_id", "version", F.coalesce("i", "pi").alias("position"),
                       F.coalesce("text", "ptext").alias("text"), action.alias("action")).where(
        F.col("action").isNotNull())


def replay_state(messages: DataFrame) -> DataFrame:
    """Each thread's state from its message writes, one row per thread.

    Messages are keyed by id (position for id-less rows): a later write of an id
    replaces the earlier one in its first position, and a write with empty
    content and no calls removes it. ``title`` keeps the last non-null derived
    title; ``tool_status`` merges the last status of every tool.
    """
    keyed = messages.withColumn("_id", F.coalesce("message_id", F.concat(F.lit("#"), F.col("pos").cast("string"))))
    per_id = keyed.groupBy("thread_id", "_id").agg(
        F.min("pos").alias("_first"), F.max_by(F.struct("type", "content", "tool_calls"), "pos").alias("_last"))
    removed = (F.coalesce(F.col("_last.content"), F.lit("")) == "") & (
        F.coalesce(F.size("_last.tool_calls"), F.lit(0)) <= 0) & (F.col("_last.type") != "tool")
    live = per_id.where(~removed)
    # One state record per thread: its live messages in first-write order (a conversation's length).
    state = live.groupBy("thread_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("_first").alias("pos"), F.col("_id").alias("id"), F.col("_last.type").alias("type"),
        F.col("_last.content").alias("content")))).alias("messages"))
    tools = messages.where((F.col("type") == "tool") & F.col("name").isNotNull()).groupBy("thread_id", "name").agg(
        F.max_by("status", "pos").alias("status")).groupBy("thread_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "status"))).alias("tool_status"))
    titles = msg.derive_titles(messages)
    return state.join(titles, "thread_id", "left").join(tools, "thread_id", "left").select(
        "thread_id", "title", "messages", F.size("messages").alias("message_count"), "tool_status")


# ---------------------------------------------------------------- full repair

def transcript_repair(messages: DataFrame) -> DataFrame:
    """Repaired message table: one merged system message first, then every call followed by its result."""
    system = msg.coalesce_system_messages(messages).select(
        "thread_id", F.lit(-1).cast("bigint").alias("_order"), F.lit(None).cast("bigint").alias("source_pos"),
        F.lit("system").alias("type"), "content", F.lit(None).cast("string").alias("tool_call_id"),
        F.lit("coalesced").alias("kind"))
    repaired = msg.repair_tool_calls(messages.where(F.col("type") != "system"))
    src = messages.select("thread_id", F.col("pos").alias("source_pos"), F.col("content").alias("_content"))
    body = repaired.join(src, ["thread_id", "source_pos"], "left").select(
        "thread_id", F.col("new_pos").alias("_order"), "source_pos", "type",
        F.when(F.col("kind") == "added", F.lit("Error: the tool call was interrupted before it returned a result."))
        .otherwise(F.col("_content")).alias("content"), "tool_call_id", "kind")
    rows = system.unionByName(body)
    return rows.select("thread_id", (F.row_number().over(msg.thread_window("_order")) - 1).cast("bigint")
                       .alias("pos"), "source_pos", "type", "content", "tool_call_id", "kind")
