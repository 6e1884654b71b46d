"""Text quality: ridge regression on random Fourier features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import written

#: Fourier features, width of the Gaussian kernel in standard deviations, ridge penalty per labelled row.
FEATURES, WIDTH, PENALTY = 192, 2.5, 1e-4
FOLDS, ROWS_PER_PART = 5, 100_000
_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*", b"!", b"|", b".,;:?", b"\n", b"<>{}=_/\\", bytes(range(128, 256)))
_GROUP_OF_BYTE = np.full(256, len(_GROUPS))
for _i, _group in enumerate(_GROUPS):
    _GROUP_OF_BYTE[list(_group)] = _i
STATISTICS = len(_GROUPS) + 7


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text: its length, kinds of characters, word lengths and repetition."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.split(b"\n")
    kinds = np.bincount(_GROUP_OF_BYTE, np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(_GROUPS) + 1)[:-1]
    n, n_words = max(len(data), 1), max(len(words), 1)
    return [*np.sqrt(kinds / n), np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(data) / n_words),
            len(set(words)) / n_words**0.9, len(set(zip(words, words[1:]))) / n_words, sum(map(eq, words, words[1:])) / n_words,
            1 - len(set(lines)) / len(lines)]


class FourierFeatures:
    """Random cosines whose products approximate a Gaussian kernel over standardised statistics."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(0)
        self.centre, self.spread = centre, np.where(spread > 1e-9, spread, 1.0)
        self.directions = random.normal(size=(len(centre), FEATURES)) / WIDTH
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, values: pd.Series) -> np.ndarray:
        scaled = np.clip((np.array(values.tolist(), float).reshape(-1, len(self.centre)) - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * (2 / FEATURES) ** 0.5
        return np.hstack([waves, np.ones((len(waves), 1))])


def isotonic(scores: np.ndarray, weights: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Never-falling steps that fit `means` best (pool adjacent violators): mean score and level of each step."""
    steps: list[list[float]] = []
    for x, w, y in zip(scores, weights, means):
        steps.append([x * w, w, y * w])
        while len(steps) > 1 and steps[-2][2] * steps[-1][1] >= steps[-1][2] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    total = np.array(steps)
    return total[:, 0] / total[:, 1], (total[:, 2] + 0.5) / (total[:, 1] + 1)


def _sums(rows: DataFrame, features: FourierFeatures) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per fold: product sums of the features, of features and label, and the number of rows."""
    schema, width = "fold int, sums binary", FEATURES + 1

    def of_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, width + 1, width))
        for batch in batches:
            z, fold, y = features(batch["statistics"]), batch["fold"].to_numpy(), batch["label"].to_numpy(float)
            for k in range(FOLDS):
                own = z[fold == k]
                sums[k, :width] += own.T @ own
                sums[k, width] += y[fold == k] @ own
        yield pd.DataFrame({"fold": range(FOLDS), "sums": [x.tobytes() for x in sums]})

    def of_fold(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x) for x in parts["sums"])
        return pd.DataFrame({"fold": parts["fold"].iloc[:1], "sums": [total.tobytes()]})

    summed = rows.mapInPandas(of_part, schema).groupBy("fold").applyInPandas(of_fold, schema).collect()
    sums = np.zeros((FOLDS, width + 1, width))
    for fold, values in summed:
        sums[fold] = np.frombuffer(values).reshape(width + 1, width)
    return sums[:, :width], sums[:, width], sums[:, width - 1, width - 1]


def _ridge(products: np.ndarray, labels: np.ndarray, n: float) -> np.ndarray:
    return np.linalg.solve(products + np.eye(len(products)) * (PENALTY * n + 1e-6), labels)


class QualityModel:
    """Calibrated chance that a text has label 1. Without features, every text gets 0.5."""

    def __init__(self, features: FourierFeatures | None = None, weights: np.ndarray | None = None,
                 steps: tuple[np.ndarray, np.ndarray] | None = None):
        self.features, self.weights, self.steps = features, weights, steps

    def score(self, text: Column) -> Column:
        """Score of each text, from 0 to 1. Null and empty texts are scored like any other."""
        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            if self.features is None or not len(texts):
                return pd.Series(0.5, texts.index)
            return pd.Series(np.interp(self.features(texts.map(statistics)) @ self.weights, *self.steps))

        return scores(text.cast("string"))


def quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", learn: Column | None = None) -> QualityModel:
    """Learn which texts have label 1.

    `docs` needs `doc_id, text`; `labels` needs `doc_id` and the label column (0, 1 or null).
    `learn`, a condition on `doc_id`, says which labels may be used. The model sees nothing
    but statistics of the text. It solves normal equations summed over all labelled rows,
    part by part; the scores of each fold under a model without that fold calibrate it.
    Repeated rows count as often as they come; rows with null doc_id are not learnt from.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": batch["text"].map(statistics)})

    known = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    known = known.mapInPandas(describe, "doc_id long, statistics array<double>")
    marked = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("double").alias("label")).dropna()
    marked = marked.filter(learn) if learn is not None else marked
    rows = written(known.join(marked, "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")))
    spread = [f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    n, *moments = rows.agg(F.count("*"), *spread).first()
    if not n:
        return QualityModel()
    features = FourierFeatures(*np.array(moments).reshape(2, STATISTICS))
    rows = rows.repartition(1 + n // ROWS_PER_PART)
    products, moments, counts = _sums(rows, features)
    left_out = np.array([_ridge(products.sum(0) - products[k], moments.sum(0) - moments[k], n - counts[k]) for k in range(FOLDS)])

    def try_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = (features(batch["statistics"]) * left_out[batch["fold"]]).sum(axis=1)
            yield pd.DataFrame({"score": np.clip(score, -1, 2).round(3), "label": batch["label"]})

    curve = (rows.mapInPandas(try_out, "score double, label double").groupBy("score")
             .agg(F.count("*"), F.avg("label")).orderBy("score").collect())  # 3,001 rows at most
    return QualityModel(features, _ridge(products.sum(0), moments.sum(0), n), isotonic(*np.array(curve, float).T))
