"""Filter URLs by rules for hosts and paths, and by how their characters read.

A rule allows or blocks a host with all its subdomains, from a path on.  Where no rule fits, two character models decide: one of accepted URLs,
one of rejected ones.  Each predicts a character from as many of the characters before it as the model has seen, up to five: counts of
longer contexts are mixed with those of shorter ones, with the more weight the less varied their followers are (Witten-Bell smoothing).
The difference of both log-likelihoods, divided by the URL's length, is calibrated on URLs that neither model learnt from, which gives
the probability that a URL is to be rejected.

The models read host and path.  A null URL, or one without ``://``, has neither; it reads as an empty text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.llm.text_arrays import text_runs

ORDER = 5
# Every CALIBRATING-th URL is kept for the calibration.
CALIBRATING = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host in small letters; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.com/en/``, that covers a host and path; null without one.

    ``rules`` maps each rule to its verdict.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        of_host, of_path = rule.split("/", 1)
        covers = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(f"/{of_path}")
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each character, and each text's end, is predicted from, and the text that it belongs to.

    Row k of the first array has each place's k characters before it (0 before a text's start), row k of the second these with the
    character itself.  Both are exact: bytes of one number, with k in the highest byte.
    """
    size = np.diff(offsets) + 1
    first = np.concatenate([[0], np.cumsum(size)])
    # Bytes count from 2, so that 0 is before the start and 1 is the end.
    letters = np.insert(data.astype(np.uint64) + np.uint64(2), offsets[1:], np.uint64(1))
    letters = np.where(letters > 255, np.uint64(255), letters)
    text = np.repeat(np.arange(len(size)), size)
    since = np.arange(len(letters)) - first[text]
    context, each, found = np.zeros(len(letters), np.uint64), [], []
    for k in range(ORDER + 1):
        if k:
            before = np.concatenate([np.zeros(k, np.uint64), letters])[: len(letters)]
            context = context | (np.where(since >= k, before, np.uint64(0)) << np.uint64(8 * k))
        mark = np.uint64(k << 56)
        each.append(context | mark)
        found.append(context | letters | mark)
    return np.array(each), np.array(found), text


@dataclass
class CharacterModel:
    """Counts of characters in context, and of contexts, each by rising key; a last key that no text has closes both tables."""

    gram: np.ndarray
    times: np.ndarray
    context: np.ndarray
    total: np.ndarray
    followers: np.ndarray

    def log_likelihood(self, context: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """Natural log-probability of each place's character."""
        chance = np.full(context.shape[1], 1 / 256)
        for k in range(ORDER + 1):
            at, own = np.searchsorted(self.context, context[k]), np.searchsorted(self.gram, gram[k])
            known = self.context[at] == context[k]
            times = np.where(self.gram[own] == gram[k], self.times[own], 0)
            spread = np.where(known, self.followers[at], 1)
            chance = (times + spread * chance) / (np.where(known, self.total[at], 0) + spread)
        return np.log(chance)


def learn(context: np.ndarray, gram: np.ndarray) -> CharacterModel:
    last = np.uint64((1 << 64) - 1)
    gram, times = np.unique(gram, return_counts=True)
    context, total = np.unique(context, return_counts=True)
    # A gram without its character is its context.
    followers = np.bincount(np.searchsorted(context, gram & ~np.uint64(255)), minlength=len(context))
    return CharacterModel(np.append(gram, last), np.append(times, 0), np.append(context, last), np.append(total, 0), np.append(followers, 0))


@dataclass
class UrlFilter:
    """Both character models, and the line that turns their difference into log-odds of rejection."""

    accepted: CharacterModel
    rejected: CharacterModel
    slope: float = 0.0
    offset: float = 0.0

    def difference(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How much better the model of rejected URLs predicts each text, for each of its characters."""
        context, gram, text = grams(data, offsets)
        each = self.rejected.log_likelihood(context, gram) - self.accepted.log_likelihood(context, gram)
        return np.bincount(text, each, len(offsets) - 1) / (np.diff(offsets) + 1)


def calibrate(difference: np.ndarray, rejected: np.ndarray, odds: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the URLs kept for it; ``odds`` is how much likelier rejection is outside the sample."""
    x, scale = difference, max(float(np.abs(difference).mean()), 1e-6)
    # One made-up URL of each kind at either end keeps the curve finite where both kinds are apart.
    x = np.concatenate([x / scale, [1, 1, -1, -1]])
    y = np.concatenate([rejected.astype(float), [1, 0, 1, 0]])
    design, line = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, design.T @ (y - p) - 1e-3 * line)
        line += np.clip(step, -5, 5)
    return float(line[0] / scale), float(line[1] + np.log(odds))


def fit_url_filter(sample: DataFrame, odds: float = 1.0) -> UrlFilter | None:
    """Fit to a bounded sample with columns ``text`` (host and path) and ``target`` (1: rejected); None unless it has both kinds."""
    got = sample.select("text", F.col("target").cast("int").alias("target")).toArrow()
    text, target = got["text"].combine_chunks(), got["target"].to_numpy()
    # The same sample in another order gives the same filter.
    order = np.lexsort((np.asarray(text.to_pylist(), object).astype(str), target))
    text, target = text.take(pa.array(order)), target[order]
    kept = np.arange(len(target)) % CALIBRATING == CALIBRATING - 1
    if min(np.bincount(target[~kept], minlength=2)) == 0:
        return None

    def of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [grams(*run)[:2] for run in text_runs(text.take(pa.array(np.flatnonzero(rows))))]
        return np.concatenate([p[0].ravel() for p in parts]), np.concatenate([p[1].ravel() for p in parts])

    found = UrlFilter(learn(*of(~kept & (target == 0))), learn(*of(~kept & (target == 1))))
    apart = [found.difference(*run) for run in text_runs(text.take(pa.array(np.flatnonzero(kept))))]
    found.slope, found.offset = calibrate(np.concatenate([np.zeros(0), *apart]), target[kept], odds)
    return found


def rejection(model: UrlFilter | None, text: Column) -> Column:
    """Probability that a URL with this host and path is to be rejected; 0 without a model."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def probability(text: pa.Array) -> pa.Array:
        parts = [model.slope * model.difference(*run) + model.offset for run in text_runs(text)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]), -30, 30))))

    return probability(text)
