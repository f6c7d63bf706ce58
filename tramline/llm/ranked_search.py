"""Rank all documents for each of a set of query items by weighted term counts, scoring equal bags of words once.

Only the words of the items matter for a score, so a document is reduced to its bag: which of these words it has, and how often.  Its length
enters as one small number, m.  Documents with equal bags and equal m have equal scores for every item and form a class.  Bags are dealt out
by hash and then compared whole, so each class is scored once, however many copies and near copies it has.  An item's best documents
lie in its best classes, by score and then by smallest id; their members are listed by rising id at the end.

Terms are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.  A term's weight is floor(1000 * ln((2N + 2) / (2 df + 1))),
all else whole numbers, so results do not depend on how the work is divided.  Items are taken in blocks of bounded size, against all documents.

Documents without terms are not counted in N.  Documents without id are counted, but not listed.  Rows that repeat are listed as often as they occur.
Items without terms have no results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tramline.llm.text_arrays import find_words, hash_spans, text_runs
from tramline.session import checkpoint_root

_byte = np.arange(256)
GAPS = (_byte < 0x30) | ((_byte > 0x39) & (_byte < 0x41)) | ((_byte > 0x5A) & (_byte < 0x61)) | ((_byte > 0x7A) & (_byte < 0x80))
# Bytes of item texts in a block, of which every task gets a copy.
BLOCK_BYTES = 16 << 20
# Bytes of the table of term scores that a task makes at once.
TABLE_BYTES = 32 << 20
PAIR = np.dtype([("term", "<i4"), ("times", "<i4")])


@dataclass
class Items:
    """Terms of a block of items, as places in their sorted vocabulary, repeats included."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]

    def look_up(self, word: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary, or -1."""
        if not len(self.vocabulary):
            return np.full(len(word), -1)
        place = np.minimum(np.searchsorted(self.vocabulary, word), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == word, place, -1)


def hashed_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of a run of texts, and where each text begins."""
    starts, stops, first = find_words(data, offsets, GAPS)
    return hash_spans(data, starts, stops), first


def read_items(texts: pa.Array) -> Items:
    terms = []
    for run in text_runs(texts):
        word, first = hashed_terms(*run)
        terms += np.split(word, first[1:-1])
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    return Items(vocabulary, [np.searchsorted(vocabulary, t) for t in terms])


def document_bags(docs: DataFrame, key: str, text: str, items: Items) -> DataFrame:
    """``id``, ``n`` (all terms with repeats) and ``bag`` of each document that has a term.

    A bag is pairs of 32-bit numbers, by rising term: the term's place in the vocabulary, and how often it occurs.
    """

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in text_runs(batch["text"]):
                word, first = hashed_terms(data, offsets)
                place, rows, size = items.look_up(word), len(first) - 1, np.diff(first)
                found = place >= 0
                own = (np.repeat(np.arange(rows), size)[found] << 32) | place[found]
                own, times = np.unique(own, return_counts=True)
                pairs = np.empty(len(own), PAIR)
                pairs["term"], pairs["times"] = own & 0xFFFFFFFF, times
                ends = np.searchsorted(own >> 32, np.arange(rows + 1))
                bag = pa.Array.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(ends * PAIR.itemsize), pa.py_buffer(pairs.tobytes())])
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, rows), pa.array(size), bag.cast(pa.binary())], ["id", "n", "bag"])
                at += rows

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(reduced, "id long, n long, bag binary").where("n > 0")


def corpus_counts(bags: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents, their terms with repeats, and for each word of the vocabulary the documents that hold it."""
    size = len(items.vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            total[:2] += len(batch), sum(batch["n"].to_pylist())
            held = np.frombuffer(b"".join(batch["bag"].to_pylist()), PAIR)["term"]
            total[2:] += np.bincount(held, minlength=size)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "n"])

    found = bags.select("n", "bag").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size + 2, np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    return int(total[0]), int(total[1]), total[2:]


def length_factor(n: Column, documents: int, terms: int) -> Column:
    """m of a document with n terms: 25 plus 75 times its length in average lengths, rounded down."""
    # Decimals, since the product outgrows 64 bits in a large corpus with long texts.
    product = F.lit(75 * documents).cast("decimal(20,0)") * n.cast("decimal(18,0)")
    return (F.call_function("div", product, F.lit(terms).cast("decimal(18,0)")) + 25).cast("long")


class Best:
    """The best classes of each item so far, out of classes that come by rising id."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.score, self.row = np.zeros((items, top), np.int64), np.full((items, top), -1)

    def add(self, item: int, scores: np.ndarray, first_row: int) -> None:
        better = np.flatnonzero(scores > self.score[item, -1])
        if len(better):
            score = np.concatenate([self.score[item], scores[better]])
            # Equal scores stay in order, so the smaller id comes first.
            order = np.argsort(-score, kind="stable")[: self.top]
            self.score[item] = score[order]
            self.row[item] = np.concatenate([self.row[item], better + first_row])[order]


def best_classes(classes: DataFrame, items: Items, weight: np.ndarray, top: int) -> DataFrame:
    """``item``, ``score`` and the class (``first``, ``hash``, ``m``) of each task's best classes for each item."""
    size = len(items.vocabulary)
    width = max(16, TABLE_BYTES // (8 * max(1, size)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, rows, seen = Best(len(items.terms), top), {}, 0
        for whole in batches:
            for at in range(0, len(whole), width):
                batch = whole.slice(at, width)
                bags = batch["bag"].to_pylist()
                pairs = np.frombuffer(b"".join(bags), PAIR)
                column = np.repeat(np.arange(len(bags)), [len(b) // PAIR.itemsize for b in bags])
                times, m = pairs["times"].astype(np.int64), batch["m"].to_numpy()[column]
                table = np.zeros((size, len(bags)), np.int64)
                table[pairs["term"], column] = weight[pairs["term"]] * ((1_000_000_000 * times) // (1000 * times + 8 * m))
                for item, terms in enumerate(items.terms):
                    if len(terms):
                        best.add(item, table[terms].sum(0), seen)
                new = np.unique(best.row[best.row >= seen])
                own = batch.select(["first", "hash", "m"]).take(pa.array(new - seen)).to_pylist()
                rows.update(zip(new.tolist(), own, strict=True))
                seen += len(bags)
            rows = {row: rows[row] for row in np.unique(best.row[best.row >= 0]).tolist()}
        item, place = np.nonzero(best.row >= 0)
        own = [rows[r] for r in best.row[item, place].tolist()]
        names = ["first", "hash", "m"]
        columns = [pa.array(item), pa.array(best.score[item, place]), *[pa.array([o[c] for o in own], pa.int64()) for c in names]]
        yield pa.RecordBatch.from_arrays(columns, ["item", "score", *names])

    return classes.select("first", "hash", "m", "bag").sortWithinPartitions("first").mapInArrow(scored, "item long, score long, first long, hash long, m long")


def leading(rows: DataFrame, by: str, order: list[Column], top: int, name: str) -> DataFrame:
    """The first ``top`` rows of each value of ``by``, numbered from 1."""
    return rows.withColumn(name, F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col(name) <= top)


def search_block(docs: DataFrame, key: str, text: str, items: Items, top: int) -> DataFrame:
    """``item`` (its place in the block), ``rank``, ``id`` and ``score`` of the best documents for a block of items."""
    bags = document_bags(docs, key, text, items).checkpoint()
    documents, terms, held = corpus_counts(bags, items)
    weight = np.floor(1000 * np.log((2.0 * documents + 2) / (2.0 * held + 1))).astype(np.int64)
    hashed = bags.where("length(bag) > 0 and id is not null").select("id", F.xxhash64("bag").alias("hash"), length_factor(F.col("n"), documents, max(1, terms)).alias("m"), "bag")
    # No more members of a class than that can be among an item's best, so each task sends on no more.
    same = Window.partitionBy("hash", "m", "bag").orderBy("id")
    members = hashed.select("*", F.row_number().over(same).alias("nth")).where(F.col("nth") <= top)
    members = members.select("id", "hash", "m", "nth", F.first("id").over(same).alias("first"), F.when(F.col("nth") == 1, F.col("bag")).alias("bag")).checkpoint()
    best = best_classes(members.where("nth = 1"), items, weight, top)
    best = leading(best, "item", [F.col("score").desc(), F.col("first")], top, "place").drop("place")
    # At most ``top`` classes for each item of a bounded block.
    found = members.select("id", "first", "hash", "m").join(F.broadcast(best), ["first", "hash", "m"])
    return leading(found.select("item", "id", "score"), "item", [F.col("score").desc(), F.col("id")], top, "rank")


def ranked_search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", top: int = 10) -> DataFrame:
    """The ``top`` best documents of each item with a score above 0: the item's id, ``rank``, the document's id (whole numbers) and ``score``.

    Equal scores are ranked by rising document id.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    asked = items.select(F.col(item).alias("_item"), F.col(item_text).alias("_text"))
    size = asked.agg(F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()[0]
    blocks, parts = 1 + size // BLOCK_BYTES, []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("_item", "_text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        named = spark.createDataFrame(pa.table({"item": pa.array(range(len(own)), pa.int64()), "_item": own["_item"]}))
        found = search_block(docs, key, text, read_items(own["_text"].combine_chunks()), top)
        parts.append(found.join(F.broadcast(named), "item").select(F.col("_item").alias(item), "rank", F.col("id").alias(key), "score"))
    return reduce(DataFrame.unionByName, parts)
