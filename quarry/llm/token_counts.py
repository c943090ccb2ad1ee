"""Token counts of whole documents under a subword model, huge ones encoded in overlapping chunks.

A document longer than a chunk is encoded piece by piece.  Neighbouring chunks overlap, and their
encodings are spliced where both begin a token at the same single space between two words: no token
of the vocabulary reaches across such a place, so both sides encode as they would in the whole text.
Where an overlap has no such place it is doubled, up to the rest of the document.

Defined cases: a null or empty text has no bytes and no tokens; repeated rows each get their count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a chunk, and of the first overlap tried.
CHUNK, OVERLAP = 100_000, 1_000
_SPACE = "▁"


@lru_cache(maxsize=2)
def _load(model: bytes):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
        raise ValueError("the vocabulary has tokens that reach across spaces; chunks can't be spliced")
    return processor


def _token_starts(processor, text: str) -> np.ndarray:
    """Start of every token, in characters of ``text``."""
    offsets = processor.encode(text, return_type="offset_mapping", return_bytes=False)["offsets"]
    return np.fromiter((start for start, _ in offsets), np.int64, len(offsets))


def _breaks(text: str, start: int, end: int) -> Iterator[int]:
    """Single spaces between two words in ``text[start:end]``."""
    at = text.find(" ", max(start, 1), end)
    while 0 <= at < len(text) - 1:
        if not text[at - 1].isspace() and not text[at + 1].isspace():
            yield at
        at = text.find(" ", at + 1, end)


def count_long(processor, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, of which no more than a chunk is encoded at a time unless it has no word breaks."""
    total, begin = 0, 0
    tokens = _token_starts(processor, text[:chunk])
    end = min(chunk, len(text))
    while end < len(text):
        width = overlap
        while True:
            next_begin = max(begin, end - width)
            next_end = min(len(text), next_begin + chunk + width)
            # The last break counts most: the longer both encodings agree, the shorter the rest.
            following = _token_starts(processor, text[next_begin:next_end]) + next_begin
            both = np.intersect1d(tokens + begin, following)
            common = both[np.isin(both, list(_breaks(text, next_begin + 1, end - 1)))]
            if len(common):
                cut = int(common[-1])
                total += int(np.searchsorted(tokens + begin, cut))
                # The token at the cut starts with the space that the model would put first itself.
                begin, tokens, end = cut, following[np.searchsorted(following, cut):] - cut, next_end
                break
            if next_begin == begin:  # nothing to splice so far: encode further
                end = min(len(text), begin + 2 * (end - begin))
                tokens = _token_starts(processor, text[begin + (begin > 0):end]) + (begin > 0)
                if begin:
                    tokens[0] = 0
                break
            width *= 2
    return total + len(tokens)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    The model file is read here and sent to the tasks, so only this process needs ``model_path``.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        processor = _load(model.value)
        counts = np.zeros(len(texts), np.int64)
        short = []
        for i, text in enumerate(texts):
            if text and len(text) > CHUNK:
                counts[i] = count_long(processor, text)
            elif text:
                short.append(i)
        for i in range(0, len(short), 256):
            part = short[i:i + 256]
            counts[part] = [len(ids) for ids in processor.encode([texts.iat[j] for j in part], num_threads=1)]
        return pd.Series(counts)

    return docs.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
