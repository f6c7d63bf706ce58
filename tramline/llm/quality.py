"""Quality of documents by a factorisation machine.

A document is a sparse vector: hashed words, structure statistics (length, shares of kinds of bytes, word length,
repetition) and metadata columns, each statistic in one of 32 steps.  The score adds a weight for each entry and one for
each pair of entries, the latter as the product of two short factor vectors.  With s = sum(v*x), the sum over all pairs is
(s*s - sum(v*v*x*x)) / 2, so scoring takes time in proportion to the entries, not to their pairs.

Null and empty texts have statistics but no words, and get a score like any other.  Equal rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.llm.text_arrays import find_words, hash_spans, text_runs

WORD_BITS = 14
STEPS = 32
# Kinds of bytes: other, lower case, upper case, digit, blank, line break, beyond ASCII, mark.
KINDS = np.array(
    [
        6 if b > 127 else 1 if chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit()
        else 4 if b in (9, 32) else 5 if b in (10, 13) else 7 if b > 32 else 0
        for b in range(256)
    ]
)
STATISTICS = 8 + 4


@dataclass
class Rows:
    """Sparse rows: the entries of row i lie from first[i] to first[i + 1]."""

    column: np.ndarray
    value: np.ndarray
    first: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.first[rows] - first[:-1], sizes) + np.arange(first[-1])
        return Rows(self.column[at], self.value[at], first)


def width(metadata: int) -> int:
    return (1 << WORD_BITS) + STEPS * (STATISTICS + metadata)


def size_step(amount: np.ndarray) -> np.ndarray:
    """Step of a size on a logarithmic scale; the last step is for what is unknown."""
    known = np.nan_to_num(np.abs(amount.astype(float)), nan=0, posinf=0)
    return np.where(np.isfinite(amount.astype(float)), np.minimum(np.log2(1 + known), STEPS - 2), STEPS - 1).astype(int)


def share_step(share: np.ndarray) -> np.ndarray:
    return np.minimum(np.sqrt(share) * STEPS, STEPS - 1).astype(int)


def features(data: np.ndarray, offsets: np.ndarray, metadata: list[np.ndarray]) -> Rows:
    """Sparse rows of a run of texts; words have length 1 together, each statistic 0.3."""
    n, size = len(offsets) - 1, np.diff(offsets)
    starts, stops, firsts = find_words(data, offsets)
    words = np.diff(firsts)
    bucket = (hash_spans(data, starts, stops) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    key, count = np.unique((np.repeat(np.arange(n), words) << WORD_BITS) | bucket, return_counts=True)
    row, value = key >> WORD_BITS, np.sqrt(count)
    distinct = np.bincount(row, minlength=n)
    value /= np.sqrt(np.maximum(words, 1))[row]

    kinds = np.array([np.bincount(KINDS[data[a:b]], minlength=8) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
    steps = [share_step(kinds[:, k] / np.maximum(size, 1)) for k in range(8)]
    steps += [size_step(size), size_step(words), np.minimum(2 * size / np.maximum(words, 1), STEPS - 1).astype(int)]
    steps += [share_step(distinct / np.maximum(words, 1))] + [size_step(m) for m in metadata]
    dense = np.stack(steps, 1) + STEPS * np.arange(len(steps)) + (1 << WORD_BITS)

    row = np.concatenate([row, np.repeat(np.arange(n), dense.shape[1])])
    order = np.argsort(row, kind="stable")
    column = np.concatenate([key & ((1 << WORD_BITS) - 1), dense.ravel()])[order]
    value = np.concatenate([value, np.full(dense.size, 0.3)])[order].astype(np.float32)
    return Rows(column, value, np.concatenate([[0], np.cumsum(distinct + dense.shape[1])]))


@dataclass
class FactorisationMachine:
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def score(self, rows: Rows) -> np.ndarray:
        """Log-odds of the label 1, in time linear in the entries."""
        x, v, first = rows.value, self.factor[rows.column], rows.first[:-1]
        mixed = np.add.reduceat(v * x[:, None], first)
        own = np.add.reduceat((v * v).sum(1) * x * x, first)
        return self.bias + np.add.reduceat(self.weight[rows.column] * x, first) + 0.5 * ((mixed**2).sum(1) - own)


def fit(rows: Rows, target: np.ndarray, columns: int, factors: int = 8, epochs: int = 8, rate: float = 0.1) -> FactorisationMachine:
    """Fit by logistic loss with adaptive step sizes; the same rows always give the same model."""
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(columns, np.float32), random.normal(0, 0.05, (columns, factors)).astype(np.float32))
    seen_w, seen_v = np.full(columns, 1e-2, np.float32), np.full((columns, factors), 1e-2, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(target))
        for at in range(0, len(order), 32):
            batch = rows.take(order[at : at + 32])
            error = 1 / (1 + np.exp(-model.score(batch))) - target[order[at : at + 32]]
            each = np.repeat(error, np.diff(batch.first)).astype(np.float32) * batch.value
            v = model.factor[batch.column]
            mixed = np.add.reduceat(v * batch.value[:, None], batch.first[:-1])
            pull = each[:, None] * (np.repeat(mixed, np.diff(batch.first), 0) - v * batch.value[:, None])
            used, where = np.unique(batch.column, return_inverse=True)
            step_w = np.bincount(where, each) / len(error) + 1e-5 * model.weight[used]
            step_v = np.stack([np.bincount(where, pull[:, f]) for f in range(factors)], 1) / len(error) + 1e-5 * model.factor[used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            model.weight[used] -= rate * step_w / np.sqrt(seen_w[used])
            model.factor[used] -= rate * step_v / np.sqrt(seen_v[used])
            model.bias -= rate * error.mean()
    return model


def numbers(columns: tuple[pa.Array, ...]) -> list[np.ndarray]:
    return [c.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False) for c in columns]


def all_features(text: pa.Array, metadata: tuple[pa.Array, ...]) -> list[Rows]:
    known, out, at = numbers(metadata), [], 0
    for data, offsets in text_runs(text):
        out.append(features(data, offsets, [m[at : at + len(offsets) - 1] for m in known]))
        at += len(offsets) - 1
    return out


def fit_quality(sample: DataFrame, text: str = "text", metadata: tuple[str, ...] = (), odds: float = 1.0) -> FactorisationMachine | None:
    """Fit to documents with a 0/1 column ``target``; None if there are none.

    ``odds`` is how many times likelier the label 1 is in the documents to be scored than in the sample.

    Executors turn texts into sparse rows and only these reach the driver, so the sample has to be bounded.
    """

    def sparse(batches):
        for batch in batches:
            at = 0
            for part in all_features(batch["_text"], tuple(batch.columns[2:])):
                first = part.first.astype(np.int32)
                column = pa.ListArray.from_arrays(first, pa.array(part.column, pa.int32()))
                value = pa.ListArray.from_arrays(first, pa.array(part.value, pa.float32()))
                target = batch["target"].slice(at, len(column))
                yield pa.RecordBatch.from_arrays([column, value, target], ["column", "value", "target"])
                at += len(column)

    chosen = sample.select(F.col("target").cast("int").alias("target"), F.col(text).alias("_text"), *[F.col(m).cast("double").alias(f"_{i}") for i, m in enumerate(metadata)])
    got = chosen.mapInArrow(sparse, "column array<int>, value array<float>, target int").toArrow().combine_chunks()
    if not got.num_rows:
        return None
    column, value = (got[c].chunk(0) for c in ("column", "value"))
    first = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
    model = fit(Rows(column.flatten().to_numpy(), value.flatten().to_numpy(), first), got["target"].to_numpy(), width(len(metadata)))
    model.bias += float(np.log(odds))
    return model


def quality_score(model: FactorisationMachine | None, text: Column, *metadata: Column) -> Column:
    """Probability of the label 1 for each text; 0.5 for all if there was nothing to learn from."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(text: pa.Array, *metadata: pa.Array) -> pa.Array:
        parts = [1 / (1 + np.exp(-model.score(rows).astype(float))) for rows in all_features(text, metadata)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text, *[m.cast("double") for m in metadata])
