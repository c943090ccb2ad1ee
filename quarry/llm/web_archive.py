"""Web archives (WARC 1.1) and a globally ordered index of their captures.

Pages become WARC records in gzip files.  A page whose payload an earlier page id already holds is a
``revisit`` record that refers to it; payloads under 100 bytes are always stored.  Reading takes the
records apart again by their stated lengths.  The index is made by external merging: every archive
gives a sorted run of captures, the runs are dealt out by ranges of URL key and time, and each range
merges its parts of the runs with a loser tree.

Defined cases: a null html is an empty payload, a null URL an empty one; repeated rows give repeated
records; an empty table gives no archive and an empty index; equal keys and times go by page id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.sources.tables import write_output

#: Payloads of fewer bytes are stored again instead of referring to an equal one.
REVISIT_BYTES = 100
#: Captures that one task merges, more or less; their number sets the number of ranges.
RANGE_CAPTURES = 200_000
_BREAK = "\r\n"
_RECORD_END = _BREAK * 2


def url_key(url: str = "url") -> Column:
    """Sort key of a URL: host names from the top level down, then path and query; no scheme or fragment."""
    clean = F.coalesce(F.col(url), F.lit(""))
    host = F.lower(F.regexp_extract(clean, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = F.regexp_extract(clean, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _headers(*lines: tuple[str, Column | str]) -> Column:
    """Header lines, without those whose value is null."""
    return F.concat_ws(_BREAK, *[F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))
                                 for name, value in lines])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, url, html, captured_at) as WARC files under ``path``."""
    html = F.coalesce(F.col("html"), F.lit(""))
    digest = F.sha2(html, 256)
    narrow = pages.select("page_id", digest.alias("digest"), F.octet_length(html).alias("size")).where(
        F.col("size") >= REVISIT_BYTES)
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # The page id joins the key, so pages with one common payload spread over all tasks.
    revisits = narrow.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.select("page_id", "url", "captured_at", html.alias("html"), digest.alias("digest")).join(
        revisits, ["page_id", "digest"], "left")

    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK" + _BREAK), _headers(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.octet_length("html").cast("string"))),
        F.lit(_RECORD_END))

    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    block = F.concat(F.col("http"), F.when(is_revisit, "").otherwise(F.col("html")))
    record = F.concat(F.lit("WARC/1.1" + _BREAK), _headers(
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("page_id")),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        ("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Refers-To", name("refers_to")),
        ("WARC-Profile", F.when(is_revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("block").cast("string"))), F.lit(_RECORD_END), F.col("block"))
    (rows.withColumn("http", http).withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", _RECORD_END).option("compression", "gzip").text(path))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split(_BREAK)[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record; ``pieces`` are the archive cut at each blank line.

    An archive whose last payload ends in a line break is cut one break early, which leaves a piece of
    its own after the last record; line breaks before a record's headers are therefore skipped.
    """
    end, held = _RECORD_END.encode(), bytearray()
    headers: dict[str, str] | None = None
    for piece in pieces:
        held += piece + end
        while True:
            if headers is None:
                head, blank, rest = held.lstrip(_BREAK.encode()).partition(end)
                if not blank:
                    break
                headers, held = _fields(bytes(head)), bytearray(rest)
            length = int(headers["content-length"])
            if len(held) < length + len(end):
                break
            yield headers, bytes(held[:length])
            del held[:length + len(end)]
            headers = None
            if not held:
                break


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


_CAPTURE = "url string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, its payload measured and hashed; a revisit states both of the page it refers to."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple[Any, ...]] = []
        for headers, block in split_records(piece for frame in frames for piece in frame["value"]):
            http, _, payload = block.partition(_RECORD_END.encode())
            if headers["warc-type"] == "revisit":
                size, digest = int(_fields(http)["content-length"]), headers["warc-payload-digest"].removeprefix("sha256:")
            else:
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            rows.append((headers["warc-target-uri"], headers.get("warc-date"), _page(headers.get("warc-record-id")),
                         size, digest, headers["warc-type"], _page(headers.get("warc-refers-to"))))
            if len(rows) == 5_000:
                yield _frame(rows)
                rows = []
        yield _frame(rows)

    pieces = spark.read.option("lineSep", _RECORD_END).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInPandas(read, _CAPTURE)


def _frame(rows: Sequence[tuple[Any, ...]], schema: str = _CAPTURE) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[part.split()[0] for part in schema.split(", ")])
    return frame.astype({name: "Int64" for name in ("page_id", "refers_to") if name in frame})


class LoserTree:
    """Merges sorted sequences; each inner node remembers the loser of its match, so a row costs one path."""

    def __init__(self, runs: Sequence[Sequence[Any]], key):
        self._runs, self._key = [iter(run) for run in runs], key
        self._heads = [next(run, None) for run in self._runs]
        self._losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._replay(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` goes first; -1 stands for a place not played for yet and wins every match."""
        if a < 0 or b < 0:
            return a < 0
        if self._heads[a] is None or self._heads[b] is None:
            return self._heads[b] is None and (self._heads[a] is not None or a < b)
        return (self._key(self._heads[a]), a) < (self._key(self._heads[b]), b)

    def _replay(self, winner: int) -> None:
        node = (winner + len(self._runs)) // 2
        while node > 0:
            if self._before(self._losers[node], winner):
                winner, self._losers[node] = self._losers[node], winner
            node //= 2
        self._losers[0] = winner

    def __iter__(self) -> Iterator[Any]:
        while self._runs and (row := self._heads[first := self._losers[0]]) is not None:
            yield row
            self._heads[first] = next(self._runs[first], None)
            self._replay(first)


def capture_index(captures: DataFrame) -> DataFrame:
    """Captures in global order of URL key, time and page id, so each URL's history is in one place.

    Ranges are cut by all three, so the history of one very frequent URL spans several tasks, and their
    number grows with the captures, so a task's memory doesn't.
    """
    spark = captures.sparkSession
    order = ["url_key", "captured_at", "page_id"]
    runs = write_output(spark, captures.withColumn("url_key", url_key()).withColumn("run", F.spark_partition_id())
                        .sortWithinPartitions(*order), "web-archive", "runs")
    schema = "url_key string, run int, " + _CAPTURE
    names = [part.split()[0] for part in schema.split(", ")]
    places = [names.index(name) for name in order]

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, list[tuple[Any, ...]]] = {}
        for frame in frames:
            for row in zip(*(frame[name].astype(object).where(frame[name].notna(), None) for name in names), strict=True):
                parts.setdefault(row[1], []).append(row)

        def key(row: tuple[Any, ...]) -> tuple[Any, ...]:
            return tuple((row[i] is not None, row[i]) for i in places)

        for part in parts.values():
            part.sort(key=key)  # a shuffle may swap the blocks of a run; sorted stretches cost one pass
        merged = iter(LoserTree(list(parts.values()), key))
        while rows := [row for _, row in zip(range(5_000), merged, strict=False)]:
            yield _frame(rows, schema)

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // RANGE_CAPTURES))
    return runs.select(*names).repartitionByRange(tasks, *order).mapInPandas(merge, schema).drop("run")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages as archives, read them back and return the ordered index of their captures."""
    spark = pages.sparkSession
    path = session.new_output(spark, "web-archive", "warc")
    write_archives(pages, path)
    return capture_index(read_archives(spark, path))
