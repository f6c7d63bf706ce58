"""Severity of toxic language by cumulative-link ordinal regression.

A document has one sparse set of text features: its hashed words and their first 4, 5 and 6 bytes, which stand for a stem
whatever its ending.  One weight vector w is shared by all grades; thresholds t1 < t2 < ... cut its score into grades:
P(grade >= j) = 1 / (1 + exp(t_j - w.x)).  The expected severity is the sum of these probabilities, from 0 to the highest grade.

Each feature counts once a document, however often it occurs, so a long clean text stays clean.  Null and empty texts have
no features and get the severity of an empty text, near 0.  Equal texts get equal severities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.llm.text_arrays import find_words, hash_spans, text_runs

BITS = 20
STEMS = (4, 5, 6)


@dataclass
class OrdinalModel:
    weight: np.ndarray
    threshold: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on, or a higher one, for each score."""
        return 1 / (1 + np.exp(np.clip(self.threshold[None, :] - score[:, None], -60, 60)))


def occurrences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of each word and stem; repeats are still there."""
    starts, stops, firsts = find_words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    spans = [hash_spans(data, starts, stops)]
    for size in STEMS:
        spans.append(hash_spans(data, starts, np.minimum(stops, starts + size)) + np.uint64(size << 40))
    return np.tile(text, len(spans)), (np.concatenate(spans) >> np.uint64(64 - BITS)).astype(np.int64)


def scores(model: OrdinalModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """w.x of each text.  Most weights are exactly zero, so only telling features are made distinct."""
    text, feature = occurrences(data, offsets)
    telling = model.weight[feature] != 0
    key = np.unique((text[telling] << BITS) | feature[telling])
    return np.bincount(key >> BITS, model.weight[key & ((1 << BITS) - 1)], len(offsets) - 1)


def severity_grades(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 where documents are only marked toxic or not.

    Telltale features are those in at least 5 toxic documents and over 20 times as common there as in others.  A toxic
    document has grade 1 with up to 8 of them (a word or two with their stems), 2 with up to 24 and 3 with more.
    """
    toxic = toxic.astype(bool)
    count = [np.bincount(np.concatenate([np.zeros(0, int), *[t for t, x in zip(texts, toxic, strict=True) if x == kind]]), minlength=1 << BITS) for kind in (True, False)]
    telltale = (count[0] >= 5) & (count[0] * max(1, (~toxic).sum()) > 20 * count[1] * max(1, toxic.sum()))
    found = np.array([telltale[t].sum() for t in texts])
    return np.where(toxic, 1 + (found > 8) + (found > 24), 0)


def related(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features in at least 5 documents whose share of toxic ones is over 3 standard errors from the overall share."""
    count = np.bincount(np.concatenate(texts), minlength=1 << BITS)
    hits = np.bincount(np.concatenate(texts), np.repeat(toxic, [len(t) for t in texts]), minlength=1 << BITS)
    share = toxic.mean()
    return (count >= 5) & (np.abs(hits - share * count) > 3 * np.sqrt(share * (1 - share) * count))


def fit(texts: list[np.ndarray], grade: np.ndarray, epochs: int = 12, rate: float = 0.2, sparsity: float = 2e-4) -> OrdinalModel:
    """Fit weights and thresholds by maximum likelihood; features unrelated to toxicity, or of no help, have weight zero."""
    kept = related(texts, grade > 0)
    texts = [t[kept[t]] for t in texts]
    grades = max(1, int(grade.max(initial=0)))
    above = (grade[:, None] > np.arange(grades)[None, :]).astype(float)
    weight, seen = np.zeros(1 << BITS), np.full(1 << BITS, 1e-3)
    threshold, seen_t = 2.0 + np.arange(grades), np.full(grades, 1e-3)
    random = np.random.default_rng(11)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            feature, sizes = np.concatenate([texts[i] for i in rows]), [len(texts[i]) for i in rows]
            row = np.repeat(np.arange(len(rows)), sizes)
            score = np.bincount(row, weight[feature], len(rows))
            # The likelihood of grade g is p_g - p_(g+1), with p_0 = 1 and p_(grades+1) = 0.
            p = OrdinalModel(weight, threshold).at_least(score)
            edge = np.concatenate([np.ones((len(rows), 1)), p, np.zeros((len(rows), 1))], 1)
            slope = np.concatenate([np.zeros((len(rows), 1)), p * (1 - p), np.zeros((len(rows), 1))], 1)
            each, g = np.arange(len(rows)), above[rows].sum(1).astype(int)
            chance = np.maximum(edge[each, g] - edge[each, g + 1], 1e-9)
            push = (slope[each, g] - slope[each, g + 1]) / chance
            used, where = np.unique(feature, return_inverse=True)
            step = -np.bincount(where, push[row], len(used)) / len(rows)
            seen[used] += step**2
            size = rate / np.sqrt(seen[used])
            moved = weight[used] - size * step
            weight[used] = np.sign(moved) * np.maximum(np.abs(moved) - size * sparsity, 0)
            step_t = np.zeros(grades + 2)
            np.add.at(step_t, g, slope[each, g] / chance)
            np.add.at(step_t, g + 1, -slope[each, g + 1] / chance)
            step_t = step_t[1:-1] / len(rows)
            seen_t += step_t**2
            threshold = np.maximum.accumulate(threshold - rate * step_t / np.sqrt(seen_t) + 1e-3 * np.arange(grades))
    return OrdinalModel(weight, threshold)


def fit_toxicity(sample: DataFrame, text: str = "text") -> OrdinalModel | None:
    """Fit to documents with a column ``target``: 0/1, or severity grades from 0; None if there are none.

    Only hashed features reach the driver, so the sample has to be bounded.
    """

    def sparse(batches):
        for batch in batches:
            at = 0
            for data, offsets in text_runs(batch["_text"]):
                where, feature = occurrences(data, offsets)
                key = np.unique((where << BITS) | feature)
                first = np.searchsorted(key >> BITS, np.arange(len(offsets))).astype(np.int32)
                column = pa.ListArray.from_arrays(first, pa.array(key & ((1 << BITS) - 1), pa.int32()))
                yield pa.RecordBatch.from_arrays([column, batch["target"].slice(at, len(column))], ["feature", "target"])
                at += len(column)

    chosen = sample.select(F.col("target").cast("int").alias("target"), F.col(text).alias("_text"))
    got = chosen.mapInArrow(sparse, "feature array<int>, target int").toArrow()
    texts, grade = [np.asarray(f.values, np.int64) for f in got["feature"]], got["target"].to_numpy()
    if not len(grade):
        return None
    return fit(texts, severity_grades(texts, grade) if grade.max() <= 1 else grade)


def toxicity(model: OrdinalModel | None, text: Column) -> Column:
    """Struct of ``severity`` (expected grade), ``toxic`` (probability of grade 1 or more) and ``grade`` (the likeliest).

    Without a model, because there was nothing to learn from, every text is taken as clean.
    """
    if model is None:
        return F.struct(F.lit(0.0).alias("severity"), F.lit(0.0).alias("toxic"), F.lit(0).alias("grade"))
    kept = np.flatnonzero(model.weight)
    weights, threshold = model.weight[kept], model.threshold

    @F.arrow_udf("severity double, toxic double, grade int")
    def grades(text: pa.Array) -> pa.Array:
        full = np.zeros(1 << BITS)
        full[kept] = weights
        own = OrdinalModel(full, threshold)
        parts = [own.at_least(scores(own, data, offsets)) for data, offsets in text_runs(text)]
        p = np.concatenate([np.zeros((0, len(threshold))), *parts])
        edge = np.concatenate([np.ones((len(p), 1)), p, np.zeros((len(p), 1))], 1)
        grade = pa.array((edge[:, :-1] - edge[:, 1:]).argmax(1), pa.int32())
        return pa.StructArray.from_arrays([pa.array(p.sum(1)), pa.array(p[:, 0]), grade], ["severity", "toxic", "grade"])

    return grades(text)
