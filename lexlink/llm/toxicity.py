"""Severity of toxic text by cumulative-link ordinal regression on sparse word features."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

WORD = re.compile(r"[^\W\d_]+")
# Lengths of the word beginnings that count as features beside whole words.
PREFIXES = (4, 5, 6)
# Labelled rows used for the fit, and features kept.
TRAINING_ROWS = 20_000
FEATURES = 2_000
# Labelled texts of the higher grades in which a feature must occur.
LEAST_TEXTS = 5
# Grades of toxic texts where the labels tell no more than toxic or not.
TOXIC_GRADES = 3
# Words whose features a task remembers.
REMEMBERED = 500_000


def word_features(word: str) -> list[str]:
    """A lower-cased word and its beginnings, which catch inflected and joined forms."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


@F.pandas_udf(ArrayType(StringType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted({f for w in set(WORD.findall((t or "").lower())) for f in word_features(w)})
                      for t in texts])


@dataclass
class OrdinalModel:
    """``P(grade > k) = sigmoid(score - thresholds[k])`` with one set of weights for all thresholds."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Probability of exceeding each threshold; one row per score."""
        return _sigmoid(np.asarray(score, float)[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, n_features: int, n_grades: int, penalty: float = 1e-4,
                steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood of ``grades`` (0 to ``n_grades - 1``)."""
    grades = np.asarray(grades, np.int64)
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    features = np.fromiter((f for r in rows for f in r), np.int64, len(of))
    # The first threshold, then the logarithms of the steps between thresholds, keep them in order.
    x = np.zeros(n_features + n_grades - 1)
    x[n_features] = 1.0
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weights, gaps = x[:n_features], np.exp(x[n_features + 1:])
        thresholds = x[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(of, weights[features], len(rows))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        p = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / p, lower * (1 - lower) / p
        by_threshold = (np.bincount(grades, up, n_grades)[:-1] - np.bincount(grades, low, n_grades)[1:]) / len(rows)
        gradient = np.concatenate([
            np.bincount(features, ((low - up) / len(rows))[of], n_features) - penalty * weights,
            [by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        x += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return x[:n_features], x[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(x[n_features + 1:]))])


def grade_by_extent(toxic: np.ndarray, n_marks: np.ndarray, grades: int = TOXIC_GRADES) -> np.ndarray:
    """Severity of texts that are only known to be toxic or not, by how many different marks of toxic text each holds.

    Harmless texts are 0. Toxic ones are divided into ``grades`` about equal parts,
    from 1 on; texts with equally many marks share a grade, so there may be fewer.
    """
    found = n_marks[toxic]
    if not len(found):
        return np.zeros(len(toxic), np.int64)
    cuts = np.unique(np.quantile(found, np.arange(1, grades) / grades, method="higher"))
    place = np.searchsorted(cuts[cuts > found.min()], n_marks, side="right")
    return np.where(toxic, 1 + place, 0)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        grade_col: str = "grade", max_rows: int = TRAINING_ROWS, max_features: int = FEATURES) -> OrdinalModel:
    """Fit on the texts of at most ``max_rows`` labelled ids, chosen by the hash of the id.

    The chosen labels are broadcast, so only their texts leave the scan. Equal
    texts count once, with their highest grade. Grades are integers from 0
    (harmless). Features that mark the higher grades are chosen by how much more
    often they occur there. If no grade is higher than 1, toxic texts get grades by
    how much in them marks toxic text. Rows with a null grade are left out. Without
    two different grades no text is judged toxic.
    """
    chosen = (labels.where(F.col(grade_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade"))
              .orderBy(F.xxhash64("id"), "id", "grade").limit(max_rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "id")
              .groupBy(F.xxhash64("text").alias("key")).agg(F.max("grade").alias("grade"), F.min("text").alias("text"))
              .select("key", "grade", _features("text").alias("features")).persist())
    sizes = {r["grade"]: r["n"] for r in sample.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    harmless, toxic = sizes.get(0, 0), sum(n for g, n in sizes.items() if g > 0)
    if not harmless or not toxic:
        sample.unpersist()
        return OrdinalModel({}, np.array([20.0]))
    in_toxic, in_harmless = F.col("toxic") / toxic, (F.col("harmless") + 1) / harmless
    marks = [r["f"] for r in (
        sample.select(F.explode("features").alias("f"), (F.col("grade") > 0).cast("int").alias("t"))
        .groupBy("f").agg(F.sum("t").alias("toxic"), F.sum(1 - F.col("t")).alias("harmless"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (in_toxic > 4 * in_harmless))
        .orderBy(F.desc(F.col("toxic") * F.log(in_toxic / in_harmless)), "f").limit(max_features).collect())]
    place = {f: i for i, f in enumerate(marks)}
    kept = (sample.select("key", "grade", F.array_intersect("features", F.array(*map(F.lit, marks)) if marks else
                                                            F.expr("array()").cast("array<string>")).alias("marks"))
            .orderBy("key").collect())
    sample.unpersist()
    grades = np.array([r["grade"] for r in kept])
    if grades.max() == 1:
        # Whole words only, because their beginnings would count them again.
        words = np.array([sum(not f.endswith("*") for f in r["marks"]) for r in kept])
        grades = grade_by_extent(grades > 0, words)
    weights, thresholds = fit_ordinal([[place[f] for f in r["marks"]] for r in kept], grades, len(marks),
                                      int(grades.max()) + 1)
    return OrdinalModel({f: float(w) for f, w in zip(marks, weights, strict=True)}, thresholds)


def score_toxicity(docs: DataFrame, model: OrdinalModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """``docs`` with a column ``toxicity``: a struct of ``severity`` and ``toxic``.

    ``severity`` is the expected grade, the sum over thresholds of the
    probability of exceeding them; ``toxic`` tells whether the first is
    exceeded with at least probability ``limit``. Every word of the text
    counts once. Null and empty texts have no features. A column of ``docs``
    named ``toxicity`` is replaced.
    """
    @F.pandas_udf("severity double, toxic boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, known = model.weights, {}
        for texts in batches:
            scores = []
            for text in texts:
                found = set()
                for word in set(WORD.findall((text or "").lower())):
                    marks = known.get(word)
                    if marks is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        marks = known[word] = tuple(f for f in word_features(word) if f in weights)
                    if marks:
                        found.update(marks)
                scores.append(sum(weights[f] for f in sorted(found)))
            above = model.above(np.array(scores))
            yield pd.DataFrame({"severity": above.sum(axis=1), "toxic": above[:, 0] >= limit})

    return docs.withColumn("toxicity", judge(F.col(text_col)))


def drop_toxic(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts judged toxic; columns are unchanged."""
    plain = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    return score_toxicity(plain, model).where("not toxicity.toxic").select("doc.*")
