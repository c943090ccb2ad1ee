"""Language identification in two steps: first the family, then the language within it.

Texts are described by the frequencies of their letter pairs.  Linear support vector machines, one
for each two classes, vote: one set of them tells language families apart, others tell apart the
languages of one family.

Defined cases: a text that is null or has no letters is ``und`` with score 0; so is every text when
there was nothing to learn from; with one language to learn it is the answer for all other texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import in_small_batches
from quarry.sources.tables import write_output

#: Language families by code; a language not named here is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
#: About how many distinct texts of each language are learned from.
SAMPLE = 1_000
#: Buckets of letter pairs (a prime).
FEATURES = 2_039

# a-z are 1 to 26, bytes of other characters follow, everything else separates words.
_CLASS = np.zeros(256, np.int64)
_CLASS[ord("a"):ord("z") + 1] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)


def letter_pairs(text: str | None) -> np.ndarray:
    """Square roots of the shares of letter pairs, word edges included, over the whole text."""
    classes = _CLASS[np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8)]
    pairs = classes[:-1] * 155 + classes[1:]
    counts = np.bincount(pairs[pairs > 0] % FEATURES, minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1))


def _has_letters(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class Vote:
    """Linear machines for each two of ``classes``; a positive margin speaks for the first."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.empty((0, FEATURES)))
    offsets: np.ndarray = field(default_factory=lambda: np.empty(0))

    def decide(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the winning class and a confidence from 0 to 1 for each row."""
        margins = texts @ self.weights.T + self.offsets
        votes = np.zeros((len(texts), len(self.classes)))
        for i, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            trust = 1 / (1 + np.exp(-2 * np.clip(margins[:, i], -30, 30)))
            votes[:, a] += trust
            votes[:, b] += 1 - trust
        return votes.argmax(axis=1), votes.max(axis=1) / max(len(self.classes) - 1, 1) if len(self.classes) > 1 \
            else np.ones(len(texts))


@dataclass
class LanguageModel:
    families: Vote
    languages: list[Vote]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = np.array([i for i, text in enumerate(texts) if self.languages and _has_letters(text)], np.int64)
        for part in np.array_split(known, len(known) // 500 + 1):
            if not len(part):
                continue
            features = np.stack([letter_pairs(texts[i]) for i in part])
            family, trust = self.families.decide(features)
            for number in np.unique(family):
                inside = family == number
                language, share = self.languages[number].decide(features[inside])
                scores[part[inside]] = trust[inside] * share
                for i, which in zip(part[inside], language, strict=True):
                    names[i] = self.languages[number].classes[which]
        return names, scores


def _fit(samples: DataFrame, column: str, classes: list[str]) -> Vote:
    machines = []
    for first, second in combinations(classes, 2):
        rows = samples.where(F.col(column).isin(first, second)).select(
            "features", (F.col(column) == first).cast("double").alias("label"))
        machines.append(LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(rows))
    if not machines:
        return Vote(classes)
    return Vote(classes, np.stack([m.coefficients.toArray() for m in machines]), np.array([m.intercept for m in machines]))


def train(labelled: DataFrame, families: dict[str, tuple[str, ...]] | None = None, sample: int = SAMPLE) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows without a language don't count, copies count once."""
    spark = labelled.sparkSession
    family_of = {code: name for name, codes in (families or FAMILIES).items() for code in codes}
    rows = in_small_batches(labelled).where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "lang", "text", F.xxhash64("text").alias("text_hash"))
    counts = dict(rows.select("lang", "text_hash").distinct().groupBy("lang").count().collect())  # one row per language
    if not counts:
        return LanguageModel(Vote([]), [])
    # A text takes part if its hash falls within its language's share.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    place = F.pmod("text_hash", F.lit(1_000_000)) / 1_000_000
    describe = F.pandas_udf(lambda texts: texts.map(letter_pairs), "array<double>")
    family = F.create_map(*[F.lit(x) for lang in counts for x in (lang, family_of.get(lang, lang))])
    samples = write_output(spark, rows.where(place < share[F.col("lang")]).dropDuplicates(["lang", "text_hash"]).select(
        "lang", family[F.col("lang")].alias("family"), describe("text").alias("features")), "language", "samples")
    samples = samples.withColumn("features", array_to_vector("features")).cache()
    groups: dict[str, list[str]] = {}
    for lang, name in sorted(samples.select("lang", "family").distinct().collect()):
        groups.setdefault(name, []).append(lang)
    model = LanguageModel(_fit(samples, "family", list(groups)), [_fit(samples, "lang", langs) for langs in groups.values()])
    samples.unpersist()
    return model


def _predictions(docs: DataFrame, model: LanguageModel) -> Column:
    shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"name": names, "score": scores})

    return F.pandas_udf(predict, "name string, score double")("text")


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with columns ``lang_pred`` and ``lang_score``; only their text is looked at."""
    return docs.withColumn("_found", _predictions(docs, model)).select(
        *docs.columns, F.col("_found.name").alias("lang_pred"), F.col("_found.score").alias("lang_score"))


def drop_unknown(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text has a language, all columns kept.

    A model that learned nothing tells no languages apart; then every text with letters stays.
    """
    if not model.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return docs.where(_predictions(docs, model)["name"] != UNKNOWN)
