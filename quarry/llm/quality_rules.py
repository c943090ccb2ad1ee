"""Text quality by a sparse ensemble of rules.

Shallow trees are grown over a few statistics of the text; every path from a root to a node is one
rule, a conjunction of comparisons.  A logistic model with a lasso penalty weighs the rules and drops
most of them.  What is left is one plain column expression over the statistics.

Defined cases: a null text counts as empty and gets the score of its (zero) statistics; with no labels
every score is 0.5, with labels of one class only it is that class's share, never quite 0 or 1;
repeated rows each get a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import write_output

#: What is counted in a text; all are later divided by its characters or words.
_COUNTED = {
    "symbols": r"[^\p{L}\p{N}\s.,;:'\"()?-]",
    "capitals": r"\p{Lu}",
    "digits": r"[0-9]",
    "lines": r"\n",
    "sentences": r"[.?!](?=\s|$)",
    "words": r"\S+",
    "repeats": r"(?<!\S)(\S+) (?=\1(?!\S))",
}
STATISTICS = ("characters", "word_length", "symbol_share", "capital_share", "digit_share", "line_share",
              "sentence_share", "repeat_share")

#: A rule: statistic, whether it must be at most (else above) the bound, and the bound.
Rule = frozenset[tuple[int, bool, float]]


def add_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the documents and the statistics of their whole texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(*columns, F.length(text).alias("_length"),
                          *[F.regexp_count(text, F.lit(pattern)).alias(f"_{name}") for name, pattern in _COUNTED.items()])
    length, words = (F.greatest(F.col(c), F.lit(1)) for c in ("_length", "_words"))
    return counted.select(
        *columns, F.log1p("_length").alias("characters"), (F.col("_length") / words).alias("word_length"),
        (F.col("_symbols") / length).alias("symbol_share"), (F.col("_capitals") / length).alias("capital_share"),
        (F.col("_digits") / length).alias("digit_share"), (F.col("_lines") / words).alias("line_share"),
        (F.col("_sentences") / words).alias("sentence_share"), (F.col("_repeats") / words).alias("repeat_share"))


_SPLIT = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def tree_rules(description: str) -> Iterator[Rule]:
    """A rule for every node below the root of a tree that Spark describes in indented lines."""
    path: list[tuple[int, tuple[int, bool, float]]] = []
    for line in description.splitlines():
        if split := _SPLIT.match(line):
            depth = len(split[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (int(split[2]), split[3] == "<=", float(split[4]))))
            yield frozenset(step for _, step in path)


def as_column(rule: Rule) -> Column:
    """The rule as 1.0 or 0.0 over the statistics' columns."""
    tests = [F.col(STATISTICS[i]) <= bound if at_most else F.col(STATISTICS[i]) > bound
             for i, at_most, bound in sorted(rule)]
    return reduce(and_, tests).cast("double")


def fit_score(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> Column:
    """A column expression for the chance of label 1, learned from the statistics and ``label`` (0 or 1)."""
    counts = dict(labelled.groupBy("label").count().collect())
    if len(counts) < 2:
        return F.lit((counts.get(1, 0) + 1) / (sum(counts.values()) + 2))
    rows = labelled.select(array_to_vector(F.array(*STATISTICS)).alias("features"), F.col("label").cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.5, seed=7).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)}, key=sorted)
    if not rules:
        return F.lit(counts[1] / sum(counts.values()))
    answers = labelled.select(array_to_vector(F.array(*map(as_column, rules))).alias("features"),
                              F.col("label").cast("double")).cache()
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(answers)
    answers.unpersist()
    total = F.lit(float(model.intercept))
    for rule, weight in zip(rules, model.coefficients.toArray().tolist(), strict=True):
        if weight and math.isfinite(weight):
            total = total + as_column(rule) * weight
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, *columns: str) -> DataFrame:
    """``doc_id``, ``columns`` and ``score`` (0 to 1) of every document.

    Labels (doc_id, quality) are used for the documents that satisfy ``learn_from`` only.
    """
    measured = write_output(docs.sparkSession, add_statistics(
        docs.withColumn("_learn", learn_from), "doc_id", *columns, "_learn"), "quality", "statistics")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label")).distinct()
    score = fit_score(measured.where("_learn").join(known, "doc_id").select("label", *STATISTICS))
    return measured.select("doc_id", *columns, score.alias("score"))
