"""A text quality classifier: a kernel method whose training is one sum over the cluster.

Each document is described by statistics of its whole text. Random Fourier features map them to
a space where a linear model approximates a Gaussian kernel. Every task sums the normal equations
of its rows; the sums are added and solved once for ridge weights. Isotonic regression then turns
raw scores into probabilities, on rows that the weights have not seen.

What reaches the driver is bounded by the number of features and bins, never by the corpus.
"""

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
BINS = 1000

#: Kinds of bytes, numbered from 1; all others are 0.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t\r", "\n", ".,;:!?'\"()-", "#$%&*+/<=>@[\\]^_`{|}~")
_KIND_OF = np.zeros(256, dtype=np.int64)
for _i, _kind in enumerate(KINDS, 1):
    _KIND_OF[list(_kind.encode())] = _i
_KIND_OF[128:] = len(KINDS) + 1


def statistics(text: str | None) -> list[float]:
    """Shares of character kinds, word lengths and repetition over the whole text; null is empty."""
    text = text or ""
    octets = np.frombuffer(text.encode(), dtype=np.uint8)
    _, upper, lower, digit, blank, line, mark, symbol, other = np.bincount(_KIND_OF[octets], minlength=len(KINDS) + 2)
    size = max(1, len(octets))
    words = text.split()
    n, counts = max(1, len(words)), Counter(words)
    lines = text.split("\n")
    return [
        float(np.log1p(len(octets))),
        upper / max(1, upper + lower),
        digit / size,
        blank / size,
        line / size * 10,
        mark / size,
        symbol / size,
        other / size,
        (size - blank - line) / n / 10,
        len(counts) / n,
        float(np.log1p(n) - np.log1p(len(counts))),
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
    ]


N_STATISTICS = len(statistics(""))


def statistics_column(text: Column | str) -> Column:
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return described(text)


@dataclass(frozen=True)
class QualityModel:
    """Everything a task needs to score texts: a few thousand numbers."""

    centre: np.ndarray
    scale: np.ndarray
    base: float
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        directions = random.normal(0, 1 / KERNEL_WIDTH, (N_STATISTICS, N_FEATURES))
        phases = random.uniform(0, 2 * np.pi, N_FEATURES)
        standard = np.clip((stats - self.centre) / self.scale, -8, 8)
        return np.sqrt(2 / N_FEATURES) * np.cos(standard @ directions + phases)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.base + self.features(stats) @ self.weights

    def probability(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.steps)

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is of good quality."""

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series(self.probability(np.array([statistics(t) for t in texts]).reshape(-1, N_STATISTICS)))

        return scores(text)


def isotonic(x: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve nearest to the share of positives at each ``x`` (ascending)."""
    blocks: list[list[float]] = []
    for at, good, total in zip(x, positives, totals):
        blocks.append([at * total, good, total])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums, good, total = np.array(blocks).T
    return sums / total, good / total


def fit(examples: DataFrame) -> QualityModel:
    """Fit on ``stats, label, calibrate``: a third of the rows or fewer should have ``calibrate`` set.

    Rows without a label are ignored. Without any labelled row the model gives 0.5 to every text;
    without calibration rows, raw scores cut to 0..1 serve as probabilities.
    """
    examples = examples.where("label IS NOT NULL")
    stats = [F.col("stats")[i] for i in range(N_STATISTICS)]
    moments = examples.where("NOT calibrate").agg(F.avg("label"), *map(F.avg, stats), *map(F.stddev_pop, stats)).first()
    if moments[0] is None:
        nothing = np.zeros(N_STATISTICS)
        return QualityModel(nothing, nothing + 1, 0.5, np.zeros(N_FEATURES), (np.array([0.0, 1.0]), np.array([0.5, 0.5])))
    centre, scale = np.array(moments[1 : N_STATISTICS + 1]), np.array(moments[N_STATISTICS + 1 :])
    model = QualityModel(centre, np.where(scale > 1e-9, scale, 1.0), moments[0], np.zeros(N_FEATURES), (np.array([0.0, 1.0]), np.array([0.0, 1.0])))

    def normal_equations(batches):
        total = np.zeros((N_FEATURES, N_FEATURES + 1))
        for batch in batches:
            if batch.num_rows:
                z = model.features(np.array(batch.column("stats").to_pylist()))
                total += z.T @ np.column_stack([z, np.array(batch.column("label").to_pylist()) - model.base])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    sums = examples.where("NOT calibrate").select("stats", "label").mapInArrow(normal_equations, "sums array<double>")
    cells = sums.select(F.posexplode("sums").alias("cell", "value")).groupBy("cell").agg(F.sum("value").alias("value"))
    equations = np.zeros(N_FEATURES * (N_FEATURES + 1))
    for cell, value in cells.collect():
        equations[cell] = value
    equations = equations.reshape(N_FEATURES, -1)
    n = np.trace(equations[:, :-1])  # about the number of rows, as features have an expected norm of 1
    weights = np.linalg.solve(equations[:, :-1] + np.eye(N_FEATURES) * max(RIDGE * n, 1e-6), equations[:, -1])
    fitted = QualityModel(model.centre, model.scale, model.base, weights, model.steps)

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(fitted.raw(np.array(stats.tolist()).reshape(-1, N_STATISTICS)))

    bins = examples.where("calibrate").select(F.round(raw("stats") * BINS).alias("bin"), "label")
    curve = sorted(bins.groupBy("bin").agg(F.sum("label"), F.count("label")).collect())
    if not curve:
        return fitted
    at, good, total = np.array(curve, dtype=float).T
    return QualityModel(model.centre, model.scale, model.base, weights, isotonic(at / BINS, good, total))
