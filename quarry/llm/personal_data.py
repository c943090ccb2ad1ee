"""Personal data in text, also where it is written in disguise.

Plain identifiers are found in the text as it stands.  To find disguised ones, a chain of rewriting
steps makes a normalised copy: look-alike characters become ASCII, spelled digits become digits, and
``name at host dot org`` gets its signs back.  Every step remembers which source characters each
rewritten piece came from, so identifiers found in the copy are reported where they stand in the
source.  Plain findings always stay; a disguised one is added where it overlaps none of its kind.

Positions count characters (code points) from 0, ends exclusive.  Defined cases: a null text counts
as empty, an empty text has no findings, repeated rows each get their own.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9][0-9 .-]{6,}")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _is_card(digits: str) -> bool:
    """16 to 19 digits whose Luhn sum is a multiple of ten."""
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_plain(text: str) -> dict[str, list[Span]]:
    """Identifiers of each kind, leftmost first and without overlaps within a kind."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text))
    for run in _NUMBERS.finditer(text):  # IPs and cards lie within one run of these characters
        if run[0].count(".") >= 3:
            found["ip"] += [m.span() for m in _IP.finditer(text, *run.span())
                            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        if len(run[0]) >= 16:
            found["card"] += [m.span() for m in _CARD.finditer(text, *run.span())
                              if _is_card(m[0].replace(" ", "").replace("-", ""))]
    found["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdecimal, m[0])) <= 15]
    return found


class Rewritten:
    """A text after some of its parts were replaced, with the way back to source positions."""

    def __init__(self, source: str, changes: list[tuple[int, int, str]]):
        parts, at, length = [], 0, 0
        self._starts, self._changes = [], []
        for start, end, new in changes:
            parts += [source[at:start], new]
            length += start - at
            self._starts.append(length)
            self._changes.append((length, length + len(new), start, end))
            length += len(new)
            at = end
        self.text = "".join([*parts, source[at:]])

    def _source_char(self, position: int) -> Span:
        i = bisect_right(self._starts, position) - 1
        if i < 0:
            return position, position + 1
        _, new_end, start, end = self._changes[i]
        return (start, end) if position < new_end else (p := end + position - new_end, p + 1)

    def back(self, span: Span) -> Span:
        return self._source_char(span[0])[0], self._source_char(span[1] - 1)[1]


# Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХοανΑΒΕΗΙΚΜΝΟΡΤΧ",
                       "aeopcyxijsdhABEKMHOPCTXoavABEHIKMNOPTX", strict=True))
_INVISIBLE = "­​‌‍⁠﻿"
_ODD_CHARS = re.compile(rf"[{''.join(_LOOKALIKES)}{_INVISIBLE}！-～]|(?![0-9])\d")


def _plain_char(char: str) -> str:
    if char in _INVISIBLE:
        return ""
    if char in _LOOKALIKES:
        return _LOOKALIKES[char]
    if "！" <= char <= "～":  # full-width forms follow the order of ASCII
        return chr(ord(char) - 0xFEE0)
    return str(unicodedata.decimal(char, char))


def _characters(text: str) -> list[tuple[int, int, str]]:
    if text.isascii():
        return []
    return [(*m.span(), _plain_char(m[0])) for m in _ODD_CHARS.finditer(text)]


_DIGITS = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = "|".join(_DIGITS)
_SPELLED = re.compile(rf"(?:\bplus[ ]+)?\b(?:{_DIGIT})(?:(?:[ ,-]+|[ ]+(?:dot|point)[ ]+)(?:{_DIGIT}))+\b")
_SPELLED_PART = re.compile(rf"(plus|dot|point|{_DIGIT})[ ,-]*")
_SIGNS = _DIGITS | {"plus": "+", "dot": ".", "point": "."}


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Runs of two or more digit words; separators within a run go, words and signs get their character."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capitals have longer lower-case forms
        lowered = "".join(c.lower() if c.isascii() else c for c in text)
    if sum(lowered.count(word) for word in _DIGITS) < 2:
        return []
    changes = []
    for run in _SPELLED.finditer(lowered):
        for part in _SPELLED_PART.finditer(lowered, *run.span()):
            changes.append((part.start(), part.end(), _SIGNS[part[1]]))
    return changes


_OPEN, _CLOSE = r"[ ]?[\[({<][ ]?", r"[ ]?[\])}>][ ]?"
_AT_DOT = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|[ ]at[ ](?=[a-z0-9-]+(?:[ ]dot[ ]|{_OPEN}(?:dot|\.){_CLOSE})))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.){_CLOSE}|[ ]dot[ ])", re.IGNORECASE)
_AT_DOT_HINT = re.compile(r"[ \[({<](?:dot|\.)[ \])}>]|[\[({<][ ]?(?:at|@)[ ]?[\])}>]", re.IGNORECASE)


def _at_and_dot(text: str) -> list[tuple[int, int, str]]:
    if not _AT_DOT_HINT.search(text):
        return []
    return [(*m.span(), "@" if m["at"] else ".") for m in _AT_DOT.finditer(text)]


STEPS: tuple[Callable[[str], list[tuple[int, int, str]]], ...] = (_characters, _spelled_digits, _at_and_dot)


def find_disguised(text: str) -> dict[str, list[Span]]:
    """Identifiers that only show after rewriting, at their source positions."""
    layers = []
    for step in STEPS:
        current = layers[-1].text if layers else text
        if changes := step(current):
            layers.append(Rewritten(current, changes))
    if not layers:
        return {kind: [] for kind in KINDS}
    found = find_plain(layers[-1].text)
    for layer in reversed(layers):
        found = {kind: [layer.back(span) for span in spans] for kind, spans in found.items()}
    return found


def find_all(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """(plain findings, plain and disguised findings), each sorted by start."""
    plain = find_plain(text or "")
    disguised = find_disguised(text or "")
    every = {kind: sorted(spans + [(a, b) for a, b in disguised[kind] if all(b <= s or e <= a for s, e in spans)])
             for kind, spans in plain.items()}
    return plain, every


def _joined(found: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in found[kind])


_FINDINGS = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long"


def _findings(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        plain, every = find_all(text)
        rows.append((*(len(plain[kind]) for kind in KINDS), hashlib.sha256(_joined(plain).encode()).hexdigest(),
                     _joined(every), sum(map(len, every.values())) - sum(map(len, plain.values()))))
    return pd.DataFrame(rows, columns=[part.split()[0] for part in _FINDINGS.split(", ")])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts of plain findings per kind, their digest, and all spans.

    ``spans`` lists ``kind:start:end`` of plain and disguised findings, ``base_sha256`` is the digest
    of such a list of the plain ones alone, ``n_disguised`` counts what rewriting added.
    """
    findings = F.pandas_udf(_findings, _FINDINGS)
    return docs.select("doc_id", findings("text").alias("found")).select("doc_id", "found.*")


def _masked(texts: pd.Series) -> pd.Series:
    def mask(text: str | None) -> str | None:
        if not text:
            return text
        spans = sorted((start, end, kind) for kind, found in find_all(text)[1].items() for start, end in found)
        parts, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    return texts.map(mask)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every finding replaced by its kind in brackets; null texts stay null."""
    return docs.withColumn("text", F.pandas_udf(_masked, "string")("text"))
