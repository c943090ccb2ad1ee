"""JSON helpers over Spark's VARIANT type.

Text columns holding JSON are parsed once with ``try_parse_json`` (bad or cut-off
text gives null) and fields are read with ``try_variant_get``, which never fails on
a type mismatch.  Everything stays in the JVM.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

CALLS_TYPE = "array<struct<id:string,name:string,args:string>>"


def parse(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c)


def get(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def kind(v: Column) -> Column:
    """The variant's top-level JSON type name: OBJECT, ARRAY, STRING, BIGINT, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field_kind(v: Column, key: str) -> Column:
    """JSON type of a top-level field; null when the key is missing, 'VOID' for JSON null."""
    return kind(F.try_variant_get(v, f"$.{key}", "variant"))


def _json_key_path(key: str) -> str:
    return "$['" + key.replace("'", "") + "']"


def matches_filters(v: Column, filters: dict[str, Any]) -> Column:
    """Type-strict equality of top-level keys, all keys ANDed.

    An integer filter matches only JSON integers; a float matches any number;
    strings and booleans match only their own type; ``None`` matches JSON null,
    never a missing key.  Null or unparsable JSON matches nothing.
    """
    cond = is_object(v)
    for key, want in filters.items():
        path = _json_key_path(key)
        sub = F.try_variant_get(v, path, "variant")
        k = kind(sub)
        if want is None:
            test = k == "VOID"
        elif isinstance(want, bool):
            test = (k == "BOOLEAN") & (F.try_variant_get(v, path, "boolean") == F.lit(want))
        elif isinstance(want, int):
            test = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") & (
                F.try_variant_get(v, path, "bigint") == F.lit(want)
            )
        elif isinstance(want, float):
            test = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT") & (
                F.try_variant_get(v, path, "double") == F.lit(want)
            )
        elif isinstance(want, str):
            test = (k == "STRING") & (F.try_variant_get(v, path, "string") == F.lit(want))
        else:
            raise ValueError(f"unsupported filter value for {key!r}: {want!r}")
        cond = cond & F.coalesce(test, F.lit(False))
    return cond
