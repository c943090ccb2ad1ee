"""A user's own SQL over loaded tables, one statement at a time, exported as CSV, JSON and Markdown."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.joins import small_side
from quarry.sources.tables import write_snapshot

RESULT = "statement int, line bigint, markdown string, available array<string>"
#: SQL functions that call any Java method, which a user's statement must not.
FORBIDDEN = re.compile(r"\b(java_method|reflect|try_reflect)\s*\(", re.IGNORECASE)


def query_only(session: SparkSession, statement: str) -> DataFrame:
    """The result of a statement that only reads loaded tables; anything else is an error."""
    if FORBIDDEN.search(statement):
        raise ValueError("statements can't call Java methods")
    text = statement.strip().rstrip(";")
    # In brackets only a query is valid SQL, not a command.  The line break ends a trailing comment.
    return session.sql(f"SELECT * FROM (\n{text}\n)")


def _numbered(result: DataFrame, folder: str) -> DataFrame:
    """The written result with columns c0, c1, ... and line, which counts its rows from 1 in order."""
    named = result.toDF(*[f"c{i}" for i in range(len(result.columns))])
    # A column of nothing but NULL has no type that can be written.
    typed = [F.col(name).cast("string").alias(name) if kind == "void" else F.col(name) for name, kind in named.dtypes]
    rows = write_snapshot(named.select(*typed, F.monotonically_increasing_id().alias("place")), f"{folder}/rows")
    # Places are consecutive within each task of the ordered result, and tasks are in order: one row for each.
    task = F.shiftright("place", 33)
    sizes = rows.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("task", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return rows.join(small_side(starts), task == F.col("task")).withColumn(
        "line", F.col("before") + F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1).drop("task", "before", "place")


def _distinct_names(names: Sequence[str]) -> list[str]:
    """The column names, with a number after those that occurred before."""
    found: list[str] = []
    for name in names:
        new, n = name, 1
        while new in found:
            n += 1
            new = f"{name}_{n}"
        found.append(new)
    return found


def _write_lines(rows: DataFrame, line: Column, header: Sequence[str], path: str) -> None:
    """Text files that, read in the order of their names, hold the header and then a line for each row, in order."""
    lines = rows.select("line", line.alias("value"))
    if header:
        top = [(i - len(header), text) for i, text in enumerate(header)]
        lines = rows.sparkSession.createDataFrame(top, "line long, value string").unionAll(lines)
    lines.orderBy("line").select("value").write.mode("errorifexists").text(path)


def _csv_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if re.search(r'[,"\s]', name) else name


def export_result(result: DataFrame, folder: str) -> DataFrame:
    """Write a result, in order, under ``folder`` as csv, json and markdown; returns its lines of Markdown."""
    names = _distinct_names(result.columns)
    rows = _numbered(result, folder)
    columns = [F.col(f"c{i}") for i in range(len(names))]
    nested = [kind.startswith(("array", "map", "struct", "variant")) for _, kind in rows.drop("line").dtypes]
    flat = [F.to_json(c) if deep else c for c, deep in zip(columns, nested, strict=True)]
    cells = [F.coalesce(F.replace(c.cast("string"), F.lit("|"), F.lit("\\|")), F.lit("")) for c in flat]
    markdown = F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
    _write_lines(rows, F.to_csv(F.struct(*flat), {"escape": '"'}), [",".join(map(_csv_name, names))], f"{folder}/csv")
    _write_lines(rows, F.to_json(F.struct(*[c.alias(name) for c, name in zip(columns, names, strict=True)]), {"ignoreNullFields": "false"}),
                 [], f"{folder}/json")
    escaped = [name.replace("|", "\\|") for name in names]
    _write_lines(rows, markdown, [f"| {' | '.join(escaped)} |", f"| {' | '.join('---' for _ in names)} |"], f"{folder}/markdown")
    return rows.select("line", markdown.alias("markdown"))


def run_statements(session: SparkSession, tables: dict[str, DataFrame], statements: Sequence[str], folder: str) -> DataFrame:
    """Run each statement over the named tables and export what it gives to a folder of its own under ``folder``.

    The tables belong to ``session``, in which they become views; give the user's statements a session of
    their own.  Returns a row per result row: statement (from 1), line and its line of Markdown.  A statement
    that fails doesn't stop the others; it gives one row with line 0 and the names of all available columns.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    session.conf.set("spark.sql.runSQLOnFiles", "false")  # only loaded tables can be read
    available = sorted(f"{name}.{column}" for name, table in tables.items() for column in table.columns)
    found = [session.createDataFrame([], RESULT)]
    for number, statement in enumerate(statements, 1):
        try:
            lines = export_result(query_only(session, statement), f"{folder}/{number}")
            found.append(lines.select(F.lit(number).alias("statement"), "line", "markdown", F.lit(None).cast("array<string>").alias("available")))
        except (PySparkException, ValueError):
            found.append(session.createDataFrame([(number, 0, None, available)], RESULT))
    return reduce(DataFrame.unionByName, found)
