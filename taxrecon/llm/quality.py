"""Text quality classifier: a generalised additive model with pairwise interactions.

Every feature of a text falls into one of a few dozen bins, and the model is a lookup table per
feature plus a small two-dimensional table for the feature pairs that matter most. The tables are
learnt by boosting: shallow trees on one feature at a time, in turn, then on the chosen pairs.
A score is the logistic function of the sum of the looked-up values.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import sampled, slices, texts

FEATURES = (
    "log_chars", "upper", "digits", "symbols", "stops", "spaces", "non_ascii", "word_length", "distinct_words",
    "top_word", "repeated_next", "odd_word_ends", "log_line_words", "repeated_lines", "words_per_stop",
)
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_STOP = np.isin(_CODES, [ord(c) for c in ".,;:?!'\"()-"])
_SPACE = np.isin(_CODES, [9, 10, 11, 12, 13, 32])
_SYMBOL = (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~_DIGIT & ~_STOP


def features(text: str) -> list[float]:
    """The values of FEATURES for one whole text; all 0 for an empty one."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    size, n = len(raw), len(words)
    seen = np.bincount(raw, minlength=256)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    return [
        np.log1p(len(text)),
        seen[_UPPER].sum() / max(1, seen[_LETTER].sum()),
        seen[_DIGIT].sum() / size,
        seen[_SYMBOL].sum() / size,
        seen[_STOP].sum() / size,
        seen[_SPACE].sum() / size,
        seen[128:].sum() / size,
        len(text) / n,
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(not w[-1].isalnum() for w in words) / n,
        np.log1p(n / len(lines)),
        1 - len(set(lines)) / len(lines),
        n / (1 + text.count(".") + text.count("?")),
    ]


def _leaves(grad: np.ndarray, hess: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """Values of a shallow tree over ordered bins: the best cut, then the best in each half."""
    g, h = grad.cumsum(), hess.cumsum()
    if depth and len(grad) > 1:
        gain = g[:-1] ** 2 / (h[:-1] + smooth) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + smooth)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g[-1] ** 2 / (h[-1] + smooth) + 1e-12:
            return np.concatenate(
                [_leaves(grad[part], hess[part], depth - 1, smooth) for part in (slice(None, cut), slice(cut, None))]
            )
    return np.full(len(grad), g[-1] / (h[-1] + smooth))


def _pair_leaves(grad: np.ndarray, hess: np.ndarray, smooth: float) -> tuple[np.ndarray, float]:
    """Values of the best four-leaf tree over two features: a cut of the first, then of each side."""
    best, values = -1.0, np.zeros_like(grad)
    for cut in range(1, len(grad)):
        sides = []
        for part in (slice(None, cut), slice(cut, None)):
            sides.append(_leaves(grad[part].sum(0), hess[part].sum(0), 1, smooth))
        gain = sides[0] @ grad[:cut].sum(0) + sides[1] @ grad[cut:].sum(0)
        if gain > best:
            best, values = gain, np.concatenate([np.tile(sides[0], (cut, 1)), np.tile(sides[1], (len(grad) - cut, 1))])
    return values, best


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, a table per pair of features, and a start value."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.start)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], values[:, j], side="right")]
        coarse = [np.searchsorted(e, values[:, j], side="right") for j, e in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def fit(
    values: np.ndarray, good: np.ndarray, bins: int = 48, coarse_bins: int = 10, rounds: int = 150, pairs: int = 6,
    rate: float = 0.15, smooth: float = 5.0,
) -> AdditiveModel:
    """Boost the tables on feature ``values`` (a row per text) and 0/1 labels ``good``.

    With no rows, every score is 0.5; with labels of one kind only, scores lean to that kind.
    """
    start = float(np.log((good.sum() + 0.5) / ((1 - good).sum() + 0.5)))
    if not len(good):
        values = np.zeros((1, len(FEATURES)))
    cut = lambda n: [np.unique(np.quantile(c, np.arange(1, n) / n)) for c in values.T]
    edges, coarse_edges = cut(bins), cut(coarse_bins)
    model = AdditiveModel(start, edges, [np.zeros(len(e) + 1) for e in edges], coarse_edges, {})
    if not len(good):
        return model
    fine = [np.searchsorted(e, c, side="right") for e, c in zip(edges, values.T)]
    total = np.full(len(good), start)

    def slopes(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(codes, good - p, size), np.bincount(codes, p * (1 - p), size)

    for _ in range(rounds):
        for codes, table in zip(fine, model.tables):
            step = rate * _leaves(*slopes(codes, len(table)), 2, smooth)
            table += step
            total += step[codes]

    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(coarse_edges, values.T)]
    joint = {}
    for a, b in combinations(range(len(coarse)), 2):
        shape = (len(coarse_edges[a]) + 1, len(coarse_edges[b]) + 1)
        joint[a, b] = (coarse[a] * shape[1] + coarse[b], shape)

    def tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        codes, shape = joint[pair]
        return _pair_leaves(*(s.reshape(shape) for s in slopes(codes, shape[0] * shape[1])), smooth)

    chosen = sorted(joint, key=lambda pair: -tree(pair)[1])[:pairs]
    model.pairs = {pair: np.zeros(joint[pair][1]) for pair in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            step = rate * tree(pair)[0]
            model.pairs[pair] += step
            total += step.ravel()[joint[pair][0]]
    return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = pa.array([features(t) for t in texts(batch, "text")], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), rows], names=["id", "features"])


def train(
    df: DataFrame, id: str, text: str, labels: DataFrame, label: str, most_rows: int = 30_000
) -> AdditiveModel:
    """Fit the model on the rows of ``df`` that ``labels`` marks 1 (good) or 0 by the same ``id``.

    About ``most_rows`` labelled rows are used (all, if there are fewer), chosen by a hash of the
    id. Null ids, labels other than 0 and 1 and ids without a text row are ignored. An id with
    several labels counts once for each.
    """
    marks = labels.select(F.col(id).alias("id"), F.col(label).cast("double").alias("good")).where("good in (0, 1)")
    share = F.lit(min(1.0, most_rows / max(1, marks.count())))
    rows = df.where(sampled(id, share)).select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]
    known = rows.join(marks.where(sampled("id", share)).select("id").distinct(), "id", "left_semi")
    known = known.mapInArrow(_feature_rows, f"id {kind}, features array<double>")
    table = known.join(marks, "id").orderBy("id", "good").select("features", "good").toArrow()
    values = np.array(table["features"].to_pylist()).reshape(-1, len(FEATURES))
    return fit(values, table["good"].to_numpy())


def score_quality(df: DataFrame, model: AdditiveModel, text: str, keep: list[str], least_score: float = 0.3) -> DataFrame:
    """The columns ``keep`` of every row with ``score`` and ``predicted`` (1 from ``least_score`` on).

    Null and empty texts are scored alike, from features of 0. Repeated rows get equal scores, and
    other columns of ``df`` play no part.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__text"):
            values = shared.value.score(np.array([features(t) for t in texts(batch, "__text")]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(values), pa.array((values >= least_score).astype(np.int32))],
                names=[*batch.schema.names[1:], "score", "predicted"],
            )

    rows = df.select(F.col(text).alias("__text"), *keep)
    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in rows.dtypes[1:]), "score double", "predicted int"])
    return rows.mapInArrow(score, schema)


def keep_good(df: DataFrame, model: AdditiveModel, text: str, least_score: float = 0.3) -> DataFrame:
    """The rows of ``df``, all columns as they are, that score ``least_score`` or more."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            values = shared.value.score(np.array([features(t) for t in texts(batch, text)]))
            yield batch.filter(pa.array(values >= least_score))

    return df.mapInArrow(keep, df.schema)
