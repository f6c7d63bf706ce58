"""Log-probabilities of texts under a log-bilinear neural model.

The model predicts a word from the two before it: each of the two has a context vector, by its position, and their sum meets the output vectors.
Words have entries in these tables.  The most frequent ones have an entry each; all others share theirs with a few more words, by hash.  So the
tables have one size whatever the corpus holds, and yet no word stands for all rare ones.  Within an entry counts decide, and those are
counts of all words of the corpus: the frequent ones go to every task, those of the rest are joined.

Training is noise-contrastive: the model learns to tell the words that follow from noise words, drawn by their frequency and shared by a batch of
tokens, so that a step is a few matrix products.  Probabilities are normalised: entries form groups, and the model gives the probability of
the group among all groups and of the entry within its group, again as matrix products.  They start from the counts, so an untrained model is that of
the counts.  Each task trains a copy in numpy on its part of the texts, and the copies are averaged.

A null or empty text is one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.llm.text_arrays import find_words, hash_spans, text_runs

END_WORD = np.uint64(0x454E44)
# Entries lie in GROUPS groups: entry e in group e % GROUPS, so that frequent words are spread over all of them.
ENTRIES, GROUPS = 1 << 15, 128
SIZE, BATCH, NOISE = 16, 2048, 64
WARM_UP = 2000
# Tokens scored at once, so that each group has many.
SCORED = 1 << 16
# Keeps the first steps of a vector small.
DAMPING = 0.1


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of a run of texts, each text closed by an end, and where each text begins."""
    starts, stops, first = find_words(data, offsets)
    return np.insert(hash_spans(data, starts, stops), first[1:], END_WORD), first + np.arange(len(first))


def count_words(texts: DataFrame, text: str) -> DataFrame:
    """How often each word (by its hash) occurs in all texts; the end of a text is a word too."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in text_runs(batch["text"]):
                word, count = np.unique(text_words(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count)], ["word", "n"])

    pieces = texts.select(F.col(text).alias("text")).mapInArrow(counted, "word long, n long")
    return pieces.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Corpus:
    """The most frequent words with their counts, by rising hash, and what all words add up to."""

    word: np.ndarray
    count: np.ndarray
    entry: np.ndarray
    tokens: int
    distinct: int
    # For each entry the counts of its words, each with one more, and one for words that no text has.
    mass: np.ndarray

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """Place of each word among the frequent ones, or -1."""
        if not len(self.word):
            return np.full(len(words), -1)
        place = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        return np.where(self.word[place] == words, place, -1)

    def entries(self, words: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Entries of words that were looked up."""
        own = self.entry[place] if len(self.entry) else 0
        return np.where(place >= 0, own, (words % np.uint64(len(self.mass))).astype(np.int64))

    def end(self) -> int:
        """Entry of the end of a text."""
        word = np.array([END_WORD])
        return int(self.entries(word, self.look_up(word))[0])


def frequent_words(counts: DataFrame, entries: int = ENTRIES) -> Corpus:
    """Collect the ``entries`` (a power of two) most frequent words, each with an entry of its own, and the sums of all entries."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).collect()[0]
    got = counts.orderBy(F.col("n").desc(), "word").limit(entries).toArrow()
    word, count = got["word"].to_numpy().view(np.uint64), got["n"].to_numpy()
    rank = np.arange(len(word))
    # A signed and an unsigned number have the same last bits.
    hashed = counts.groupBy(F.col("word").bitwiseAND(F.lit(entries - 1)).alias("entry")).agg(F.sum(F.col("n") + 1).alias("n")).toArrow()
    mass = np.ones(entries)
    mass[hashed["entry"].to_numpy()] += hashed["n"].to_numpy()
    np.subtract.at(mass, (word % np.uint64(entries)).astype(np.int64), count + 1.0)
    mass[rank] += count + 1.0
    order = np.argsort(word)
    return Corpus(word[order], count[order], rank[order], total["n"], total["words"], mass)


@dataclass
class Bilinear:
    """Context vectors for one and two words back, output vectors of entries and of groups, and log-shares of entries by the counts."""

    near: np.ndarray
    far: np.ndarray
    out: np.ndarray
    group: np.ndarray
    share: np.ndarray

    def tables(self) -> tuple[np.ndarray, ...]:
        return self.near, self.far, self.out, self.group

    def log_probability(self, near: np.ndarray, far: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Natural log-probability of each entry after the two before it."""
        result = np.zeros(len(entry))
        by_group = self.share.reshape(-1, GROUPS).T
        groups = np.log(np.exp(by_group).sum(1))
        vectors = np.ascontiguousarray(self.out.reshape(-1, GROUPS, SIZE).transpose(1, 2, 0))
        for at in range(0, len(entry), SCORED):
            own = entry[at : at + SCORED]
            order = np.argsort((own % GROUPS).astype(np.uint16), kind="stable")
            own, context = own[order], (self.near[near[at : at + SCORED]] + self.far[far[at : at + SCORED]])[order]
            parts = range(0, len(own), BATCH)
            found = np.concatenate([log_share(context[i : i + BATCH] @ self.group.T + groups, own[i : i + BATCH] % GROUPS) for i in parts])
            borders = np.searchsorted(own % GROUPS, np.arange(GROUPS + 1))
            for g in range(GROUPS):
                a, b = borders[g], borders[g + 1]
                if a < b:
                    found[a:b] += log_share(context[a:b] @ vectors[g] + by_group[g], own[a:b] // GROUPS)
            result[at + order] = found
        return result


def log_share(odds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of the chosen column of each row under a softmax."""
    own = odds[np.arange(len(odds)), chosen]
    total = np.exp(odds).sum(1)
    if not (total.min() > 0 and total.max() < np.inf):
        top = odds.max(1)
        return own - top - np.log(np.exp(odds - top[:, None]).sum(1))
    return own - np.log(total)


def new_model(corpus: Corpus) -> Bilinear:
    """A model that follows the counts alone, until it is trained."""
    random, entries = np.random.default_rng(5), len(corpus.mass)
    near, far = (random.standard_normal((entries, SIZE), np.float32) * np.float32(0.1) for _ in range(2))
    share = np.log(corpus.mass / corpus.mass.sum()).astype(np.float32)
    return Bilinear(near, far, np.zeros((entries, SIZE), np.float32), np.zeros((GROUPS, SIZE), np.float32), share)


def contexts(entry: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries one and two tokens back; before a text's first token lie ends."""
    near, far = np.concatenate([[end], entry[:-1]]), np.concatenate([[end, end], entry[:-2]])[: len(entry)]
    begins = first[:-1]
    far[begins] = end
    # A text's second token, if it has one.
    second = begins[np.diff(first) > 1] + 1
    far[second] = end
    return near, far


class Trainer:
    """Noise-contrastive estimation by gradient descent, with step sizes that adapt to each vector."""

    def __init__(self, start: Bilinear, rate: float = 0.15):
        self.model, self.rate = Bilinear(*[t.copy() for t in start.tables()], start.share), rate
        self.seen = [np.full(len(t), DAMPING, np.float32) for t in start.tables()]
        self.used = [np.zeros(len(t), np.float32) for t in start.tables()]
        self.shares, self.random = np.cumsum(np.exp(start.share.astype(float))), np.random.default_rng(7)

    def move(self, table: int, entry: np.ndarray, slope: np.ndarray) -> None:
        # Numbers of 16 bits are sorted in linear time.
        order = np.argsort(entry.astype(np.uint16), kind="stable")
        entry = entry[order]
        at = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
        row = entry[at]
        slope = np.add.reduceat(slope[order], at)
        self.seen[table][row] += np.einsum("ij,ij->i", slope, slope) / SIZE
        self.used[table][row] += np.diff(np.append(at, len(entry)))
        self.model.tables()[table][row] -= np.float32(self.rate) * slope / np.sqrt(self.seen[table][row])[:, None]

    def contrast(self, table: int, context: np.ndarray, entry: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Learn to tell each entry from the noise, and return the slope of the context vectors.

        Noise is drawn by the shares from which the model starts, so these cancel out of the odds that a word is no noise.
        """
        out, weight = self.model.tables()[table], np.float32(np.log(len(noise)))
        own, others = out[entry], out[noise]
        miss = (1 / (1 + np.exp(np.einsum("ij,ij->i", context, own) - weight)))[:, None]
        fooled = context @ -others.T
        fooled += weight
        np.exp(fooled, out=fooled)
        fooled += 1
        np.reciprocal(fooled, out=fooled)
        pull = fooled @ others - miss * own
        self.move(table, np.concatenate([entry, noise]), np.concatenate([-miss * context, fooled.T @ context]))
        return pull

    def learn(self, near: np.ndarray, far: np.ndarray, entry: np.ndarray) -> None:
        for at in range(0, len(entry), BATCH):
            n, f, own = near[at : at + BATCH], far[at : at + BATCH], entry[at : at + BATCH]
            context = self.model.near[n] + self.model.far[f]
            noise = np.minimum(np.searchsorted(self.shares, self.random.random(NOISE) * self.shares[-1]), len(self.shares) - 1)
            pull = self.contrast(2, context, own, noise) + self.contrast(3, context, own % GROUPS, noise[::4] % GROUPS)
            self.move(0, n, pull)
            self.move(1, f, pull)


def train(texts: DataFrame, text: str, corpus: Corpus) -> Bilinear:
    """Train on every text.

    Copies that start apart would learn the same in different directions, so a first copy learns from WARM_UP texts, those with the smallest hashes, and
    all copies start from it.
    """
    own = texts.select(F.col(text).alias("text"))
    start = train_copies(own.orderBy(F.xxhash64("text")).limit(WARM_UP), corpus, new_model(corpus))
    return train_copies(own, corpus, start)


def train_copies(texts: DataFrame, corpus: Corpus, start: Bilinear) -> Bilinear:
    """Train one copy of ``start`` in each task, and average them by how often each copy used a vector."""
    entries = len(start.share)

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, end = Trainer(start), corpus.end()
        for batch in batches:
            for data, offsets in text_runs(batch["text"]):
                word, first = text_words(data, offsets)
                entry = corpus.entries(word, corpus.look_up(word))
                trainer.learn(*contexts(entry, first, end), entry)
        for table, vectors in enumerate(trainer.model.tables()):
            chosen = np.flatnonzero(trainer.used[table])
            for at in range(0, len(chosen), 1 << 14):
                row = chosen[at : at + (1 << 14)]
                lists = pa.FixedSizeListArray.from_arrays(pa.array(vectors[row].ravel()), SIZE).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([pa.array(row + table * entries), pa.array(trainer.used[table][row]), lists], ["row", "used", "vector"])

    trained = texts.mapInArrow(copies, "row long, used float, vector array<float>")
    mean = [(F.sum(F.col("vector")[i] * F.col("used")) / F.sum("used")).cast("float").alias(f"v{i}") for i in range(SIZE)]
    got = trained.groupBy("row").agg(*mean).toArrow()
    row = got["row"].to_numpy()
    tables = [vectors.copy() for vectors in start.tables()]
    for table, vectors in enumerate(tables):
        ours = row // entries == table
        for i in range(SIZE):
            vectors[row[ours] % entries, i] = got[f"v{i}"].to_numpy()[ours]
    return Bilinear(*tables, start.share)


def score_texts(texts: DataFrame, key: str, text: str, counts: DataFrame, corpus: Corpus, model: Bilinear) -> DataFrame:
    """One row for each text: its key, n_tokens, n_known, base_score and score.

    ``n_known`` counts tokens that occur in the corpus.  ``base_score`` is the log10 probability by smoothed counts alone, ``score`` that by
    the model.  Rows with equal keys stay apart.
    """
    end, mass = corpus.end(), np.log10(corpus.mass)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        weight = np.log10(corpus.count + 1.0)
        for batch in batches:
            at = 0
            for data, offsets in text_runs(batch["text"]):
                word, first = text_words(data, offsets)
                place = corpus.look_up(word)
                entry = corpus.entries(word, place)
                # Within its entry a word has the share of its count, which both scores take from the same sums.
                each = model.log_probability(*contexts(entry, first, end), entry) / np.log(10) - mass[entry]
                count = np.where(place >= 0, weight[place], 0.0) if len(weight) else np.zeros(len(place))
                each += count
                rows = len(first) - 1
                n, begins = np.diff(first), first[:-1]
                base = np.add.reduceat(count, begins) - n * np.log10(corpus.tokens + corpus.distinct + 1)
                known, score = np.add.reduceat((place >= 0).astype(np.int64), begins), np.add.reduceat(each, begins)
                row = number + np.arange(rows)
                # A text's own row has a word that no table holds; then one row for each rare word of each text.
                rare = place < 0
                if rare.any():
                    pair, times = np.unique(np.stack([np.repeat(np.arange(rows), n)[rare].astype(np.uint64), word[rare]], 1).view("u8,u8").ravel(), return_counts=True)
                    text_of, rare_word = pair["f0"].astype(np.int64), pair["f1"].view(np.int64)
                else:
                    text_of = rare_word = times = np.zeros(0, np.int64)
                pad = len(text_of)
                columns = {
                    "row": np.concatenate([row, row[text_of]]), "word": np.concatenate([row, rare_word]), "times": np.concatenate([np.zeros(rows, np.int64), times]),
                }
                own = {"n_tokens": pa.array(n), "n_known": pa.array(known), "base_score": pa.array(base), "score": pa.array(score), "key": batch["key"].slice(at, rows)}
                arrays = [pa.array(c) for c in columns.values()] + [pa.concat_arrays([c, pa.nulls(pad, c.type)]) for c in own.values()]
                yield pa.RecordBatch.from_arrays(arrays, [*columns, *own])
                number += rows
                at += rows

    kind = texts.schema[key].dataType.simpleString()
    parts = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        scored, f"row long, word long, times long, n_tokens long, n_known long, base_score double, score double, key {kind}"
    )
    found = parts.join(counts.select("word", "n"), "word", "left")
    seen = F.when(F.col("times") > 0, F.col("n"))
    rare = F.coalesce(F.sum(F.col("times") * F.log10(seen + 1)), F.lit(0.0))
    whole = found.groupBy("row").agg(
        F.max("key").alias(key), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.coalesce(F.sum(F.when(seen.isNotNull(), F.col("times"))), F.lit(0))).alias("n_known"),
        (F.max("base_score") + rare).alias("base_score"), (F.max("score") + rare).alias("score"),
    )
    return whole.drop("row")
