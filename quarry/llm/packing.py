"""Packing documents into fixed-length token sequences by hierarchical best fit.

Every document becomes its token ids and an end id; only longer ones are cut, into full sequences
and a rest.  Pieces are packed best-fit decreasing in many tasks at once.  Bins that are nearly full,
or too full to join with the emptiest other one, are done; the remaining bins become the items of
the next round, in fewer tasks, until no round merges any.  Only item numbers and lengths travel
between rounds.

Defined cases: a null or empty text is one piece that holds the end id alone; repeated rows are
packed separately; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from math import ceil
from operator import add
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import in_small_batches
from quarry.sources.tables import write_output

#: Pieces packed together in one task, and how many tasks' open bins meet in the next round.
TASK_ITEMS, FAN_IN = 20_000, 8
#: A bin is done when no more than this share of it is empty.
SLACK = 0.002
#: Bytes of words and ids that a Python worker remembers between texts.
REMEMBERED_BYTES = 96 * 2**20


class WordEncoder:
    """Token ids of texts, each distinct word encoded once as long as it is remembered.

    The tokenizer never joins text across a space or line feed, so a text's ids are those of its
    space-separated words in a row.  Nor does it join letters with punctuation that follows them.
    Ids are held as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._ids: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}
        self._bytes = 0
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        #: Which ids end a stretch of letters; None if the vocabulary doesn't tell.
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool) if suffix else None
        if suffix:
            self._ends[[at for token, at in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode_each(self, words: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words made of letters alone: they are encoded as one text and cut where words end."""
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self._ends[ids]) + 1)).tolist()
        if len(ends) != len(words):  # letters that the tokenizer takes for something else
            return self._encode_each(words)
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _encode_new(self, words: list[str]) -> None:
        """Remember the ids of words, and of their letters without the punctuation that follows."""
        letters, others, parted, stems = set(), set(), [], []
        for word in words:
            stem = word if word.isalpha() else word.rstrip(string.punctuation)
            # Lower-casing splits the dotted capital I in two; letters beyond Cyrillic may be newer than the tokenizer.
            if self._ends is None or not stem.isalpha() or stem[-1] >= "\u0530" or "\u0130" in stem:
                others.add(word)
            elif stem is word:
                letters.add(word)
            else:
                parted.append(word)
                stems.append(stem)
        tails = [word[len(stem):] for word, stem in zip(parted, stems)]
        letters.update(self._recalled(set(stems).difference(letters)))
        others.update(self._recalled(set(tails).difference(others)))
        for encode, found, size in ((self._encode_letters, list(letters), 1_000), (self._encode_each, list(others), 20_000)):
            for i in range(0, len(found), size):
                self._remember(found[i:i + size], encode(found[i:i + size]))
        ids = self._ids.__getitem__
        self._remember(parted, list(map(add, map(ids, stems), map(ids, tails))))

    def _remember(self, words: list[str], ids: list[bytes]) -> None:
        self._ids.update(zip(words, ids, strict=True))
        # Both objects and their place in the dictionary take about 130 bytes beside their contents.
        self._bytes += sum(map(len, words)) + sum(map(len, ids)) + 130 * len(words)

    def _recalled(self, words: set[str]) -> list[str]:
        """What is left of the words when those remembered from before the last turn are taken over."""
        words = words.difference(self._ids)
        known = [word for word in words if word in self._earlier]
        self._remember(known, [self._earlier[word] for word in known])
        return list(words.difference(known))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if self._bytes > REMEMBERED_BYTES // 2:
            # Words that keep occurring are taken over from here; the others are forgotten at the next turn.
            self._earlier, self._ids, self._bytes = self._ids, {}, 0
        self._encode_new(self._recalled(set().union(*words)))
        look_up = self._ids.__getitem__
        return (b"".join(map(look_up, row)) for row in words)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(tokenizer_json)


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and ids_crc32 (of the ids as 32-bit integers)."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(texts: pd.Series) -> pd.Series:
        encoder, rows = _encoder(tokenizer.value), []
        for i in range(0, len(texts), 250):
            for ids in encoder.encode([text or "" for text in texts.iloc[i:i + 250]]):
                ids += end
                cuts = range(0, len(ids), 4 * length)
                rows.append([{"piece": n, "start": at // 4, "length": len(part := ids[at:at + 4 * length]) // 4,
                              "ids_crc32": zlib.crc32(part)} for n, at in enumerate(cuts)])
        return pd.Series(rows, dtype=object)

    cut = F.pandas_udf(pieces, "array<struct<piece int, start long, length long, ids_crc32 long>>")
    return in_small_batches(docs).select("doc_id", F.explode_outer(cut("text")).alias("p")).select("doc_id", "p.*")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every item, packed best-fit decreasing."""
    room: dict[int, list[int]] = {}  # free space -> bins that have it
    free_sizes = 0  # bit n is set while some bin has n free
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            into = room[free].pop()
            if not room[free]:
                free_sizes &= ~(1 << free)
        else:
            free, into, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = into, capacity - free
        if free > size:
            room.setdefault(free - size, []).append(into)
            free_sizes |= 1 << (free - size)
    return bins, offsets


def _pack_round(items: DataFrame, capacity: int, tasks: int) -> DataFrame:
    """Pack whole bins (all rows that share ``bin``) into fuller ones."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({c: pd.Series(dtype="int64") for c in ("item", "bin", "fill", "offset")}), *frames])
        names, first, which = np.unique(rows["bin"].to_numpy(np.int64), return_index=True, return_inverse=True)
        fills = rows["fill"].to_numpy(np.int64)[first]
        into, shift = best_fit(fills, capacity)
        opened = int(into.max()) + 1 if len(into) else 0
        # A new bin takes the name of the old one at its start.
        new_names = np.empty(opened, np.int64)
        new_names[into[shift == 0]] = names[shift == 0]
        new_fills = np.bincount(into, weights=fills, minlength=opened).astype(np.int64)
        yield pd.DataFrame({"item": rows["item"].to_numpy(np.int64), "bin": new_names[into][which],
                            "fill": new_fills[into][which], "offset": rows["offset"].to_numpy(np.int64) + shift[which]})

    return items.repartition(tasks, "bin").mapInPandas(pack, "item long, bin long, fill long, offset long")


def assign_sequences(items: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place items (item, length) in bins: item, sequence_id and offset."""
    spark = items.sparkSession
    done = [items.where(F.col("length") >= capacity).select("item", F.col("item").alias("bin"), F.lit(0).cast("long").alias("offset"))]
    open_items = items.where(F.col("length") < capacity).select(
        "item", F.col("item").alias("bin"), F.col("length").alias("fill"), F.lit(0).cast("long").alias("offset"))
    bins = open_items.count()
    tasks = ceil(bins / TASK_ITEMS)
    while bins:
        packed = write_output(spark, _pack_round(open_items, capacity, tasks), "packing", "round")
        emptiest, after = packed.agg(F.min("fill"), F.count(F.when(F.col("offset") == 0, 1))).first()
        is_open = (F.col("fill") < capacity * (1 - SLACK)) & (F.col("fill") + emptiest <= capacity)
        if tasks == 1 or (after == bins and tasks < 2 * ceil(bins / TASK_ITEMS)):
            is_open = F.lit(False)
        done.append(packed.where(~is_open).select("item", "bin", "offset"))
        open_items = packed.where(is_open)
        bins = open_items.where("offset = 0").count()
        tasks = max(ceil(tasks / FAN_IN), ceil(bins / TASK_ITEMS))
    return reduce(DataFrame.unionAll, done).select("item", F.col("bin").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece with its place: the columns of ``cut_into_pieces``, sequence_id and offset."""
    pieces = write_output(docs.sparkSession, cut_into_pieces(docs, tokenizer_path, length, end_id)
                          .withColumn("item", F.monotonically_increasing_id()), "packing", "pieces")
    return pieces.join(assign_sequences(pieces.select("item", "length"), length), "item").drop("item")
