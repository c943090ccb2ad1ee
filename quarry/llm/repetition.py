"""Runs of repeating words, found with suffix trees.

A run is a stretch of consecutive words that repeats its first ``period`` words at least once more
and can't be extended.  Every run holds a Lyndon root: a word sequence that is smaller than each of its
own endings, under some order of the words or its reverse, and whose length is the period.  One linear
scan per order names one candidate root for each word; how far its period goes on to either side is the
longest common extension of two positions.  Suffix trees of the words and of their reversal answer that
in constant time: it is the depth of the lowest node between two leaves on a tour of the tree.

Both copies of a period of six words or more, and a run of twelve words of any shorter period, repeat
phrases of six words.  So trees are built only for stretches that such phrases cover without a gap;
most documents have none.  A tree takes about half a kilobyte for each word of such a stretch.

Defined cases: a null or empty text, or one of white space, has no words and no runs, and its collapsed
text is empty; repeated rows are treated alike; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import in_small_batches

#: Words in the phrases that lead to runs: half of the shortest run.
PHRASE = 6
SHORTEST_RUN = 2 * PHRASE

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """Suffix tree of a sequence of numbers from 0 up, built from left to right by Ukkonen's algorithm.

    ``rank`` is the place of each suffix in ascending order, the empty one included.
    """

    def __init__(self, letters: list[int]):
        self._letters = [*letters, -1]  # an end that occurs nowhere else and is smaller than all
        self._build()
        leaves, lowest = self._tour()
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self._minima = [np.array(lowest, np.int32)]  # of 1, 2, 4, ... values in a row
        while (width := 1 << len(self._minima)) <= len(leaves):
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:len(leaves) - width + 1], last[width // 2:]))

    def _build(self) -> None:
        """Inner nodes are numbered from 0, the root; the leaf of suffix n is ~n."""
        letters = self._letters
        children: list[dict[int, int]] = [{}]
        starts, lengths, links, leaf_starts = [0], [0], [0], []
        node = edge = along = 0  # the place that the next letter extends: ``along`` letters down an edge
        for i, letter in enumerate(letters):
            unlinked = 0
            while len(leaf_starts) <= i:
                if not along:
                    edge = i
                child = children[node].get(letters[edge])
                if child is None:
                    children[node][letter] = ~len(leaf_starts)
                    leaf_starts.append(i)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    if child >= 0 and along >= lengths[child]:
                        along -= lengths[child]
                        edge += lengths[child]
                        node = child
                        continue
                    start = starts[child] if child >= 0 else leaf_starts[~child]
                    if letters[start + along] == letter:
                        along += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    split = len(starts)
                    starts.append(start)
                    lengths.append(along)
                    links.append(0)
                    children.append({letters[start + along]: child, letter: ~len(leaf_starts)})
                    children[node][letters[edge]] = split
                    if child >= 0:
                        starts[child] += along
                        lengths[child] -= along
                    else:
                        leaf_starts[~child] += along
                    leaf_starts.append(i)
                    if unlinked:
                        links[unlinked] = split
                    unlinked = split
                if node:
                    node = links[node]
                elif along:
                    along -= 1
                    edge = len(leaf_starts)
        self._children, self._lengths = children, lengths

    def _tour(self) -> tuple[list[int], list[int]]:
        """The leaves in order and, for each, the depth of the lowest node between it and the one before."""
        leaves, lowest, depths = [], [], self._lengths
        waiting = [(0, 0)]
        while waiting:
            node, between = waiting.pop()
            if node < 0:
                leaves.append(~node)
                lowest.append(between)
                continue
            depth, below = depths[node], self._children[node]
            for letter in sorted(below, reverse=True):
                child = below[letter]
                if child > 0:
                    depths[child] += depth
                waiting.append((child, depth))
            waiting[-1] = (waiting[-1][0], between)
        del self._children, self._lengths
        return leaves, lowest

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters the suffixes at a and at b (different places) have in common."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self._minima[k][first[at]], self._minima[k][last[at] - (1 << int(k)) + 1])
        return found


def _next_below(ranks: list[int]) -> list[int]:
    """For each place the next one of lower rank, or -1."""
    found, open_places = [-1] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def runs_of(letters: list[int]) -> np.ndarray:
    """Rows of start, length and smallest period of all runs of at least ``SHORTEST_RUN`` letters."""
    size = len(letters)
    ahead, back = SuffixTree(letters), SuffixTree(letters[::-1])
    ranks = ahead.rank.tolist()
    ends = np.array([_next_below(ranks), _next_below([-rank for rank in ranks])])[:, :size].ravel()
    starts = np.tile(np.arange(size), 2)[ends >= 0]
    ends = ends[ends >= 0]
    before, after = back.common(size - starts, size - ends), ahead.common(starts, ends)
    periods = ends - starts
    lengths = before + periods + after
    found = np.stack([starts - before, lengths, periods], axis=1)
    return np.unique(found[lengths >= np.maximum(SHORTEST_RUN, 2 * periods)], axis=0)


def repeating_stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of stretches covered by phrases that occur in them more than once; no run crosses their ends."""
    if len(codes) < SHORTEST_RUN:
        return []
    phrases = codes[:len(codes) - PHRASE + 1].copy()
    for i in range(1, PHRASE):
        phrases = phrases * _FACTOR + codes[i:len(codes) - PHRASE + 1 + i]
    found, waiting = [], [(0, len(codes))]
    while waiting:
        start, end = waiting.pop()
        here = phrases[start:end - PHRASE + 1]
        order = np.argsort(here)
        equal = np.flatnonzero(here[order[1:]] == here[order[:-1]])
        if not len(equal):
            continue
        places = np.unique(np.concatenate([order[equal], order[equal + 1]]))
        breaks = np.flatnonzero(np.diff(places) > PHRASE)
        for first, last in zip(places[np.r_[0, breaks + 1]].tolist(), places[np.r_[breaks, len(places) - 1]].tolist(), strict=True):
            length = last + PHRASE - first
            if length >= SHORTEST_RUN:
                # Looking again pays only if much has gone.
                (waiting if length < 0.9 * (end - start) else found).append((start + first, start + first + length))
    return found


def _repetition(text: str | None) -> tuple[list[dict[str, int]], str]:
    """All runs of a text, by start and period, and the text with each run cut to its first period."""
    words = (text or "").encode().split()  # bytes are split at ASCII white space only
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found = []
    for start, end in repeating_stretches(codes):
        numbers: dict[bytes, int] = {}
        letters = [numbers.setdefault(word, len(numbers)) for word in words[start:end]]
        found.append(runs_of(letters) + [start, 0, 0])
    if not found:
        return [], b" ".join(words).decode()
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    starts, lengths, periods = runs.T
    dropped = np.cumsum(np.bincount(starts + periods, minlength=len(words) + 1)
                        - np.bincount(starts + lengths, minlength=len(words) + 1))
    kept = b" ".join([words[i] for i in np.flatnonzero(dropped[:len(words)] == 0).tolist()])
    return [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()], kept.decode()


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs (start, length, period; words count from 0) and the collapsed text."""
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_repetition(text) for text in texts], columns=["runs", "collapsed"])

    udf = F.pandas_udf(find, "runs array<struct<start long, length long, period long>>, collapsed string")
    return in_small_batches(docs).select("doc_id", udf("text").alias("found")).select("doc_id", "found.*")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Number of runs and the longest one of each document, with digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
