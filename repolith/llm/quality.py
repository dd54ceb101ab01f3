"""Document quality by a factorisation machine.

A text is a sparse vector of hashed words, structure statistics and length. The
machine gives each feature a weight and a short factor vector; the product of
two factor vectors weighs the pair. The sum over all pairs takes time linear in
the features: half of (the square of the sum less the sum of the squares).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolith.llm.words import encode, mix, word_hashes

WORD_SLOTS = 1 << 15
BINS = 16
_LOWER, _UPPER, _DIGIT, _OTHER = (
    np.isin(np.arange(256), list(group))
    for group in (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!\"#$%&'()*+/:;<=>?@[\\]^_`{|}~")
)
_STATISTICS = 9
SIZE = WORD_SLOTS + _STATISTICS * BINS


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers and their values; an empty text has its statistics only."""
    data = encode(text)
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = word_hashes(data)
    n, n_words = max(1, len(data)), max(1, len(words))
    distinct = len(np.unique(words))
    lines = data.split(b"\n")
    shares = (
        chars[_UPPER].sum() / max(1, chars[_LOWER].sum() + chars[_UPPER].sum()),
        chars[_DIGIT].sum() / n,
        4 * chars[_OTHER].sum() / n,
        distinct / n_words,
        len(set(lines)) / len(lines),
        math.log2(1 + distinct / math.sqrt(n_words)) / 6,
        math.log2(1 + n / n_words) / 8,
        math.log2(1 + n / len(lines)) / 16,
        math.log2(n) / 24,
    )
    bins = [WORD_SLOTS + i * BINS + min(BINS - 1, int(share * BINS)) for i, share in enumerate(shares)]
    slots, counts = np.unique(mix(words) >> np.uint64(64 - 15), return_counts=True)
    weights = np.log1p(counts)
    weights /= max(1e-9, np.sqrt((weights**2).sum()))
    return (
        np.concatenate((slots.astype(np.int32), np.array(bins, np.int32))),
        np.concatenate((weights, np.full(_STATISTICS, 0.5))).astype(np.float32),
    )


@dataclass
class FactorisationMachine:
    """Weights of the features and of their pairs; ``bias`` alone is the prior."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, slots: np.ndarray, values: np.ndarray) -> float:
        parts = self.factors[slots] * values[:, None]
        pairs = (parts.sum(axis=0) ** 2 - (parts**2).sum(axis=0)).sum() / 2
        return float(self.bias + self.weights[slots] @ values + pairs)

    def score(self, text: str | None) -> float:
        """Chance of good quality, from 0 to 1."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.margin(*features(text))))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 8, epochs: int = 12, rate: float = 0.1) -> FactorisationMachine:
    """Fit by AdaGrad on (feature numbers, values, label 0 or 1). Without rows every score is 0.5."""
    random = np.random.default_rng(7)
    good = sum(label for *_, label in rows)
    model = FactorisationMachine(
        math.log((good + 1) / (len(rows) - good + 1)),
        np.zeros(SIZE, np.float32),
        random.normal(0, 0.01, (SIZE, rank)).astype(np.float32),
    )
    seen_weights, seen_factors = np.full(SIZE, 1e-3, np.float32), np.full((SIZE, rank), 1e-3, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = [rows[i] for i in order[at : at + 64]]
            slots = np.concatenate([x[0] for x in batch])
            values = np.concatenate([x[1] for x in batch])
            sizes = [len(x[0]) for x in batch]
            starts = np.cumsum([0, *sizes[:-1]])
            parts = model.factors[slots] * values[:, None]
            sums = np.add.reduceat(parts, starts)
            pairs = (sums**2 - np.add.reduceat(parts**2, starts)).sum(axis=1) / 2
            margin = model.bias + np.add.reduceat(model.weights[slots] * values, starts) + pairs
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - [x[2] for x in batch]
            each = (np.repeat(error, sizes) * values / len(batch)).astype(np.float32)
            used, place = np.unique(slots, return_inverse=True)
            step = np.bincount(place, each, len(used)) + 1e-6 * model.weights[used]
            seen_weights[used] += step**2
            model.weights[used] -= rate * step / np.sqrt(seen_weights[used])
            slopes = each[:, None] * (np.repeat(sums, sizes, axis=0) - parts)
            step = np.stack([np.bincount(place, column, len(used)) for column in slopes.T], axis=1)
            step += 1e-5 * model.factors[used]
            seen_factors[used] += step**2
            model.factors[used] -= rate * step / np.sqrt(seen_factors[used])
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents, the same ones on every run.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in
    either are left out. Only the text of a document is looked at.
    """
    sample = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )

    def extract(texts: pa.Array) -> pa.Array:
        found = [features(text.as_py()) for text in texts]
        return pa.array([slots.tobytes() + values.tobytes() for slots, values in found], pa.binary())

    # The sample has a bounded number of small rows.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = chosen.select("doc_id", "quality", F.arrow_udf(extract, "binary")("text").alias("features")).limit(sample_rows).collect()
    rows.sort(key=lambda row: (row.doc_id, row.quality, bytes(row.features)))
    fitted = []
    for row in rows:
        half = len(row.features) // 2
        fitted.append((np.frombuffer(row.features[:half], np.int32), np.frombuffer(row.features[half:], np.float32), row.quality))
    return fit(fitted)


def with_quality(docs: DataFrame, model: FactorisationMachine, column: str = "quality_score") -> DataFrame:
    """``docs`` with the model's score of ``text`` in ``column``; null and empty texts are scored too."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return docs.withColumn(column, F.arrow_udf(score, "double")("text"))


def drop_low_quality(docs: DataFrame, model: FactorisationMachine, least: float = 0.5) -> DataFrame:
    """``docs`` whose score is ``least`` or more, with the same columns."""
    scored = with_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("quality_score") >= least).select("row.*")
