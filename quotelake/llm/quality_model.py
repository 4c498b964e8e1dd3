"""Text quality as a generalised additive model with pairwise interactions.

Texts are reduced to a few measured features. Training boosts shallow trees in turn, one feature at
a time and then one pair of features at a time; the trees of a feature add up to one lookup table
over its bins. A score is the logistic of the sum of a text's table entries, so every decision can
be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import whole_text

FEATURES = (
    "log_bytes", "word_bytes", "distinct_words", "doubled_words", "distinct_lines", "line_bytes",
    "upper", "digits", "exclamation", "separators", "other_signs", "blanks", "high_bytes", "control", "commas_and_stops",
)
#: Bytes whose share of the text is a feature, in the order of the last nine features.
BYTE_GROUPS = (
    range(65, 91), range(48, 58), b"!?", b"|/\\<>{}[]=_#*~^", b"\"$%&'()+-:;@`", b" \t\r\n", range(128, 256),
    [*range(9), 11, 12, *range(14, 32), 127], b",.",
)
GROUP_MATRIX = np.stack([np.isin(np.arange(256), list(g)) for g in BYTE_GROUPS], 1).astype(float)


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of FEATURES per UTF-8 text; all zero for an empty one."""
    rows = np.zeros((len(texts), len(FEATURES)))
    counts = np.zeros((len(texts), 256))
    for i, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        lines = [x for x in text.split(b"\n") if x.strip()]
        counts[i] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        rows[i, :6] = (
            np.log1p(len(text)), len(text) / len(words), len(set(words)) / len(words) ** 0.8,
            sum(map(eq, words, words[1:])) / len(words), len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)),
        )
    rows[:, 6:] = counts @ GROUP_MATRIX / np.maximum(counts.sum(1, keepdims=True), 1)
    return rows


@dataclass
class QualityModel:
    """Bin edges and lookup tables; small enough to travel with every task."""

    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]
    coarse: int

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, k], "right") for k, e in enumerate(self.edges)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(bins), self.bias)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for a, b, table in self.pairs:
            total += table[bins[:, a] // self.coarse, bins[:, b] // self.coarse]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _grow(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree over ordered bins: cuts at the best border, then each side again."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) if depth and len(g) > 1 else np.zeros(0)
    if not len(gains) or gains.max() <= _gain(g[-1], w[-1]) + 1e-9:
        return np.full(len(g), _leaf(g[-1], w[-1]))
    cut = int(gains.argmax()) + 1
    return np.concatenate([_grow(gradient[:cut], weight[:cut], depth - 1), _grow(gradient[cut:], weight[cut:], depth - 1)])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best pair of cuts of a two-way table: its gain, and the leaf value of each cell."""
    def corners(x):
        c = x.cumsum(0).cumsum(1)
        a, rows, columns = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return np.stack([a, rows - a, columns - a, c[-1, -1] - rows - columns + a])

    g, w = corners(gradient), corners(weight)
    gains = _gain(g, w).sum(0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values, table = _leaf(g[:, i, j], w[:, i, j]), np.empty_like(gradient)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = values
    return float(gains[i, j]), table


def boost(features: np.ndarray, labels: np.ndarray, *, bins: int = 64, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> QualityModel:
    """Fits the tables by cyclic boosting; without both labels, the score is the share of label 1."""
    rate_of_one = (labels.sum() + 0.5) / (len(labels) + 1)
    model = QualityModel(float(np.log(rate_of_one / (1 - rate_of_one))), [], [], [], bins // 8)
    for column in features.T:
        model.edges.append(np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if len(np.unique(labels)) < 2:
        return model
    binned, total = model.bins(features), np.full(len(labels), model.bias)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            g, w = slopes()
            step = rate * _grow(*(np.bincount(binned[:, k], x, len(table)) for x in (g, w)), depth=2)
            table += step
            total += step[binned[:, k]]
    small = binned // model.coarse
    shape = (8, 8)
    cells = {(a, b): small[:, a] * 8 + small[:, b] for a in range(len(FEATURES)) for b in range(a)}

    def quadrants(where: np.ndarray) -> tuple[float, np.ndarray]:
        return _quadrants(*(np.bincount(where, x, 64).reshape(shape) for x in slopes()))

    chosen = sorted(cells, key=lambda pair: -quadrants(cells[pair])[0])[:pairs]
    model.pairs = [(a, b, np.zeros(shape)) for a, b in chosen]
    for _ in range(rounds // 3):
        for a, b, table in model.pairs:
            step = rate * quadrants(cells[a, b])[1]
            table += step
            total += step.ravel()[cells[a, b]]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000) -> QualityModel:
    """Trains on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts they name.

    At most ``max_rows`` labelled documents are used, those with the smallest hashed ids: a stable
    sample whose features fit the driver however large the corpus is. Null labels are ignored.
    """
    chosen = (
        labels.filter("quality is not null and doc_id is not null")
        .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_rows)
    )
    rows = docs.select("doc_id", whole_text().cast("binary").alias("text")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(text_features(batch.column(2).to_pylist()).tolist())],
                ["doc_id", "quality", "features"],
            )

    found = rows.select("doc_id", "quality", "text").mapInArrow(measure, "doc_id long, quality double, features array<double>").toPandas()
    found = found.sort_values("doc_id")  # sums in a fixed order give the same model on every run
    features = np.array(found["features"].tolist()).reshape(len(found), len(FEATURES))
    return boost(features, found["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, from its text alone.

    Empty and null texts get the score of a text whose features are all zero.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                scores = model.score(text_features(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text")).mapInArrow(
        score, "doc_id long, score double"
    )
