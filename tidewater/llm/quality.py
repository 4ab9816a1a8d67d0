"""Grading documents by ordinal regression on hashed text.

Ratings are ordered grades. One weight for each hashed feature is shared by all grades, and
ordered thresholds cut the weighted sum into them (a cumulative-link model), which gives the
expected grade and the chance of a grade or better.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
#: Ratings that the model is fitted on at most, chosen by a hash of the id. Everything is scored.
FIT_ROWS = 16_000
#: Features count if their frequency on both sides of a threshold differs by so many standard errors.
LEAST_DEVIATION = 8.0
#: Bytes of a word's beginning that count as a feature, for word families.
STEM_BYTES = 4
#: Bytes by kind: small letters (and all of other scripts), capitals, digits; marks stay.
KINDS = bytes(
    ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord("a") if 97 <= b <= 122 or b > 127 else b for b in range(256))


def features(text: bytes) -> np.ndarray:
    """Hashed features of a UTF-8 text: its words, their beginnings, and, by tenths of all
    words, how they end (in kinds of characters) and how often one repeats the last."""
    words = text.lower().split()
    found = set(map(crc32, set(words)))
    found.update(crc32(stem, 1) for stem in {w[:STEM_BYTES] for w in words})
    if words:
        endings = Counter(w[-3:] for w in text.translate(KINDS).split())
        found.update(crc32(b"%b %d" % (end, 10 * n // len(words)), 2) for end, n in endings.items() if 10 * n >= len(words))
        repeated = sum(map(bytes.__eq__, words, words[1:]))
        found.add(crc32(b"%d" % (10 * repeated // len(words)), 3))
    return np.unique(np.fromiter(found, np.int64, len(found)) % FEATURES)


class OrdinalModel(NamedTuple):
    """``weights`` by feature, and rising ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, sums: np.ndarray) -> np.ndarray:
        """The chance of a grade above each threshold, a column each."""
        return _sigmoid(sums[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def telling_features(rows: list[np.ndarray], grades: np.ndarray, grade_count: int) -> np.ndarray:
    """Features whose frequency changes between lower and higher grades by more than chance."""
    counts = np.stack([np.bincount(np.concatenate([r for r, g in zip(rows, grades) if g == grade] or [np.empty(0, np.int64)]), minlength=FEATURES)
                       for grade in range(grade_count)])
    texts = np.bincount(grades, minlength=grade_count)
    telling = np.zeros(FEATURES, bool)
    for cut in range(1, grade_count):
        below, above = texts[:cut].sum(), texts[cut:].sum()
        if below and above:
            pooled = (counts.sum(axis=0) + 1) / (below + above + 2)
            apart = counts[cut:].sum(axis=0) / above - counts[:cut].sum(axis=0) / below
            telling |= np.abs(apart) > LEAST_DEVIATION * np.sqrt(pooled * (1 - pooled) * (1 / above + 1 / below))
    return np.flatnonzero(telling)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, grade_count: int, rounds: int = 80, batch: int = 256, rate: float = 0.02,
                decay: float = 1e-5) -> OrdinalModel:
    """Fits the cumulative-link model to feature lists and grades from 0 on, by adaptive
    gradient steps over small batches. Frequent grades weigh less by the root of their share."""
    known = telling_features(rows, grades, grade_count)
    place = np.full(FEATURES, -1)
    place[known] = np.arange(len(known))
    columns = [p[p >= 0] for p in (place[row] for row in rows)]
    share = np.bincount(grades, minlength=grade_count)
    importance = np.sqrt(len(rows) / grade_count / np.maximum(share, 1))
    weights = np.zeros(len(known))
    cuts = np.r_[-1.0, np.zeros(grade_count - 2)]  # the first threshold, then logarithms of the gaps to the next ones
    moments = [np.zeros((2, len(known))), np.zeros((2, len(cuts)))]
    random, step = np.random.default_rng(11), 0
    for _ in range(rounds):
        shuffled = random.permutation(len(rows))
        for start in range(0, len(rows), batch):
            step += 1
            chosen = shuffled[start:start + batch]
            grade, size = grades[chosen], np.arange(len(chosen))
            owner, column = np.repeat(size, [len(columns[i]) for i in chosen]), np.concatenate([columns[i] for i in chosen])
            thresholds = np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])])
            sums = np.bincount(owner, weights[column], len(chosen))
            upto = np.c_[np.zeros(len(chosen)), _sigmoid(thresholds - sums[:, None]), np.ones(len(chosen))]
            low, high = upto[size, grade], upto[size, grade + 1]
            weight, chance = importance[grade] / len(chosen), np.maximum(high - low, 1e-9)
            by_threshold = np.zeros(grade_count + 1)
            np.add.at(by_threshold, grade + 1, -weight * high * (1 - high) / chance)
            np.add.at(by_threshold, grade, weight * low * (1 - low) / chance)
            tails = np.cumsum(by_threshold[1:-1][::-1])[::-1]  # a gap moves all thresholds after it
            gradients = (np.bincount(column, (weight * (1 - low - high))[owner], len(known)) + decay * weights,
                         tails * np.r_[1, np.exp(cuts[1:])])
            for value, gradient, (mean, square) in zip((weights, cuts), gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    full = np.zeros(FEATURES, np.float32)
    full[known] = weights
    return OrdinalModel(full, np.cumsum(np.r_[cuts[0], np.exp(cuts[1:])]))


def train(docs: DataFrame, ratings: DataFrame, grade_count: int, id_col: str = "doc_id", text_col: str = "text",
          fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fits the model to ``ratings`` (id, grade from 0 to ``grade_count - 1``) of ``docs``.

    At most about ``fit_rows`` ratings are used, chosen by a hash of their ids. Ratings that
    are null or name no document don't count; with none left all documents score alike.
    """
    valid = ratings.where(F.col(id_col).isNotNull() & F.col("grade").between(0, grade_count - 1)).select(id_col, "grade")
    share = min(1.0, fit_rows / max(1, valid.count()))
    chosen = valid.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).join(chosen, id_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(x.as_py()).astype(np.int32).tobytes() for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(rows, pa.binary())], ["id", "grade", "features"])

    kind = texts.schema[id_col].dataType.simpleString()
    rated = texts.select("text", id_col, F.col("grade").cast("int")).mapInArrow(extract, f"id {kind}, grade int, features binary").toArrow()
    order = np.lexsort([rated["grade"].to_numpy(), rated["id"].to_numpy()])  # the same model in every run
    rows = rated["features"].to_pylist()
    return fit_ordinal([np.frombuffer(rows[i], np.int32) for i in order], rated["grade"].to_numpy()[order], grade_count)


def grade_documents(docs: DataFrame, model: OrdinalModel, good: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``good_chance``, the chance of grade ``good`` or better.

    Whole texts are scored; a null text counts as empty. Repeated rows score alike, and
    columns named like the results are replaced.
    """
    new = ("expected_grade", "good_chance")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, good_chance double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for series in texts:
            sums = np.fromiter((known.weights[features(t)].sum(dtype=np.float64) for t in series), np.float64, len(series))
            above = known.above(sums)
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "good_chance": above[:, good - 1]})

    scored = docs.select(*(c for c in docs.columns if c not in new), score(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("__score"))
    return scored.select(*(c for c in docs.columns if c not in new), "__score.*")
