"""Uploaded tables: CSV files read as named DataFrames for an analysis session."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import path_exists


def table_name(path: str, taken: set[str]) -> str:
    """A SQL-safe table name from a file name: non-word characters become '_', a leading digit gets
    't_', and a clash gets '_1', '_2', ..."""
    stem = os.path.splitext(os.path.basename(path.rstrip("/")))[0]
    name = re.sub(r"\W", "_", stem) or "t"
    if name[0].isdigit():
        name = f"t_{name}"
    base, i = name, 0
    while name in taken:
        i += 1
        name = f"{base}_{i}"
    taken.add(name)
    return name


def read_csv_tables(spark: SparkSession, paths: Sequence[str]) -> dict[str, DataFrame]:
    """One DataFrame per CSV file (header row, inferred types), keyed by its table name.

    Missing files and files of other types are skipped.
    """
    tables: dict[str, DataFrame] = {}
    taken: set[str] = set()
    for path in paths:
        if not path.lower().endswith((".csv", ".tsv")) or not path_exists(spark, path):
            continue
        sep = "\t" if path.lower().endswith(".tsv") else ","
        df = spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)
        tables[table_name(path, taken)] = df
    return tables
