"""Near-duplicate documents by MinHash with odd sketches, confirmed on whole sets.

A document is the set of its distinct word shingles.  Three steps find all links between documents whose sets have at least the
wanted Jaccard similarity, and their connected components:

1. Candidates.  Each set has a MinHash signature.  Documents that agree in a whole band of it share a bucket.  The samples are also
   folded into an odd sketch, a bitmap in which each sample flips one bit.  Bits in which two sketches differ tell
   how many samples differ, most precisely at high similarity.  Inside a bucket, documents whose sketches allow the wanted
   similarity, with a wide margin, form a family.
2. Confirmation.  The whole sets of a family come together and are compared exactly.  A document joined to a group is no longer
   compared with the rest of it, so copies of one text do not lead to all their pairs.
3. Components of the confirmed links.

Documents with equal sets are one node from the start.  Buckets and families beyond a bounded size are cut into blocks, and every pair
of blocks is compared, so no task holds a whole group and no candidate is left out.  With 20 bands of 4 samples, a pair at a similarity of
0.8 is missed with a probability of 3 in 100,000, at 0.85 of 4 in 10 million.

Null texts, and texts without words, have an empty set and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.llm.text_arrays import find_words, hash_spans, mix, text_runs
from tramline.operators.graph import stars
from tramline.session import checkpoint_root

BANDS, DEEP = 20, 4
SAMPLES = BANDS * DEEP
SKETCH_WORDS = 8
BLOCK_MEMBERS = 2048
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(17)
FLIP, FACTOR = (_random.integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32) for _ in range(2))
FACTOR |= np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin.  A text with fewer words is one shingle."""
    starts, stops, first = find_words(data, offsets)
    word, words = hash_spans(data, starts, stops), np.diff(first)
    text = np.repeat(np.arange(len(words)), words)
    place = np.arange(len(word)) - first[text]
    shingle = np.zeros(len(word), np.uint64)
    for i in range(size):
        # Words beyond the text's end count as nothing, which only short texts have in a kept shingle.
        at = np.minimum(np.arange(len(word)) + i, max(0, len(word) - 1))
        inside = place + i < words[text]
        shingle = mix(shingle + np.uint64(i + 1)) + np.where(inside, word[at], np.uint64(0))
    kept = place < np.maximum(words - size + 1, 1)[text]
    shingle, text = mix(shingle[kept]), text[kept]
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(offsets)))


def signatures(shingle: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of non-empty sets."""
    low = (shingle >> np.uint64(32)).astype(np.uint32)
    sample = np.stack([np.minimum.reduceat((low ^ flip) * factor, first) for flip, factor in zip(FLIP, FACTOR, strict=True)], 1).astype(np.uint64)
    band = np.zeros((len(first), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(DEEP):
        band = mix(band + (sample[:, i::DEEP] << np.uint64(8)))
    bit = mix(sample + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(64 * SKETCH_WORDS)
    sketch = np.zeros((len(first), SKETCH_WORDS), np.uint64)
    rows = np.arange(len(first))
    for i in range(SAMPLES):
        sketch[rows, (bit[:, i] >> np.uint64(6)).astype(int)] ^= np.uint64(1) << (bit[:, i] & np.uint64(63))
    return band, sketch


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity differ, plus 4.5 standard deviations."""
    differ = SAMPLES * (1 - similarity) + 4.5 * np.sqrt(SAMPLES * similarity * (1 - similarity))
    bits = 64 * SKETCH_WORDS
    return int(np.ceil(bits * (1 - (1 - 2 / bits) ** (2 * differ)) / 2)) + 2


def groups(members: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Connected components of members by a test of one against many; each has the number of its first member.

    A member is only tested against those without a group yet.
    """
    group, left = np.arange(members), np.arange(members)
    while len(left) > 1:
        root, todo, left = left[0], [left[0]], left[1:]
        while todo and len(left):
            hit = linked(todo.pop(), left)
            group[left[hit]] = root
            todo += left[hit].tolist()
            left = left[~hit]
    return group


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from sorted batches: rows of equal key never fall into two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        if held and held[-1][key][-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if held or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(members: DataFrame, group: str, node: str, load: Column, most: int) -> DataFrame:
    """Add ``tile``: members of a group that fit together have one tile, others one for each pair of blocks; lone members go."""
    sizes = members.groupBy(group).agg(F.count("*").alias("_members"), F.ceil(F.sum(load) / most).cast("int").alias("_blocks"))
    sizes = sizes.where("_members > 1").withColumnRenamed(group, "_group")
    own = F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    tiled = members.join(sizes, F.col(group) == F.col("_group")).withColumn("_own", own).select("*", every)
    return tiled.withColumn("tile", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_group", "_members", "_blocks", "_own", "_other")


def describe(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """For each row: key, text_hash, n_shingles, and for non-empty sets node (a hash of the set), bands and sketch."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in text_runs(batch["text"]):
                shingle, first = shingle_sets(data, offsets, size)
                count = np.diff(first)
                full, rows = count > 0, len(count)
                node, bands, sketch = np.zeros(rows, np.uint64), np.zeros((rows, BANDS), np.uint64), np.zeros((rows, SKETCH_WORDS), np.uint64)
                if full.any():
                    begins = first[:-1][full]
                    node[full] = mix(np.add.reduceat(mix(shingle), begins) + count[full].astype(np.uint64))
                    bands[full], sketch[full] = signatures(shingle, begins)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.view(np.int64).ravel()), a.shape[1]).cast(pa.list_(pa.int64())) for a in (bands, sketch)]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(at, rows), batch["text_hash"].slice(at, rows), pa.array(count), pa.array(node.view(np.int64), mask=~full), *lists],
                    ["key", "text_hash", "n_shingles", "node", "bands", "sketch"],
                )
                at += rows

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return rows.mapInArrow(described, f"key {kind}, text_hash long, n_shingles long, node long, bands array<long>, sketch array<long>")


def sketch_links(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Link members of a bucket whose sketches differ in few bits, through as few links as possible."""
    for table in runs(batches, "tile"):
        tile, node = table["tile"].to_numpy(), table["node"].to_numpy()
        sketch = np.stack([table[f"s{i}"].to_numpy() for i in range(SKETCH_WORDS)], 1).view(np.uint64)
        border = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]]))
        size = np.diff(border)
        pairs = border[:-1][size == 2]
        close = np.bitwise_count(sketch[pairs] ^ sketch[pairs + 1]).sum(1) <= most
        src, dst = [node[pairs[close]]], [node[pairs[close] + 1]]
        for a, n in zip(border[:-1][size > 2].tolist(), size[size > 2].tolist(), strict=True):
            own = sketch[a : a + n]
            group = groups(n, lambda i, others, own=own: np.bitwise_count(own[others] ^ own[i]).sum(1) <= most)
            src.append(node[a : a + n])
            dst.append(node[a + group])
        src, dst = np.concatenate(src), np.concatenate(dst)
        yield pa.RecordBatch.from_arrays([pa.array(src[src != dst]), pa.array(dst[src != dst])], ["src", "dst"])


def set_links(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Link members of a family whose whole sets are similar enough, through as few links as possible."""
    for table in runs(batches, "tile"):
        tile = table["tile"].to_numpy()
        border = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]]))
        for a, b in zip(border[:-1].tolist(), border[1:].tolist(), strict=True):
            part = table.slice(a, b - a)
            node, once = np.unique(part["node"].to_numpy(), return_index=True)
            sets = []
            for data, offsets in text_runs(part["text"].take(pa.array(once)).combine_chunks() if len(once) else pa.array([], pa.string())):
                shingle, first = shingle_sets(data, offsets, size)
                sets += np.split(shingle, first[1:-1])
            count = np.array([len(s) for s in sets])
            first = np.concatenate([[0], np.cumsum(count)])
            values, number = np.unique(np.concatenate(sets), return_inverse=True)
            number, marked = number.astype(np.int32), np.zeros(len(values), np.int32)

            def linked(i: int, others: np.ndarray, count=count, first=first, number=number, marked=marked) -> np.ndarray:
                # Sets whose sizes differ too much cannot be similar enough.
                near = np.flatnonzero((100 * count[others] >= percent * count[i]) & (100 * count[i] >= percent * count[others]))
                hit = np.zeros(len(others), bool)
                if len(near):
                    own = number[first[i] : first[i + 1]]
                    marked[own] = 1
                    sizes = count[others[near]]
                    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                    at = np.repeat(first[others[near]] - begins, sizes) + np.arange(sizes.sum())
                    common = np.add.reduceat(marked[number[at]], begins)
                    marked[own] = 0
                    hit[near] = 100 * common >= percent * (count[i] + sizes - common)
                return hit

            group = groups(len(node), linked)
            joined = group != np.arange(len(node))
            yield pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[group[joined]])], ["src", "dst"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: key, text_hash, n_shingles, node (null without words) and component.

    Documents are linked if their sets of ``size``-word shingles have 100 * common >= percent * all.  ``component`` is a number that
    linked documents share, directly or through others; documents without words have none.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    found = describe(docs, key, text, size).checkpoint()
    full = found.where(F.col("node").isNotNull())
    once = full.dropDuplicates(["node"])

    sketch = [F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)]
    members = once.select("node", F.explode("bands").alias("bucket"), *sketch)
    tiles = in_blocks(members, "bucket", "node", F.lit(1), BLOCK_MEMBERS).select("tile", "node", *[f"s{i}" for i in range(SKETCH_WORDS)])
    most = most_differing_bits(percent / 100)
    families = stars(tiles.repartition("tile").sortWithinPartitions("tile", "node").mapInArrow(lambda b: sketch_links(b, most), "src long, dst long"))
    families = families.checkpoint()
    families = families.unionByName(families.select(F.col("component").alias("id"), "component").distinct())

    sample = once.select("node", "n_shingles", F.col("key").alias("_key"), F.col("text_hash").alias("_hash"))
    sample = sample.join(families, F.col("node") == F.col("id")).select("node", "component", "n_shingles", "_key", "_hash")
    tiles = in_blocks(sample, "component", "node", F.col("n_shingles"), BLOCK_SHINGLES)
    texts = docs.select(F.col(key).alias("_own"), F.col(text).alias("text"), F.xxhash64(text).alias("_own_hash"))
    tiles = texts.join(tiles, (F.col("_own_hash") == F.col("_hash")) & F.col("_own").eqNullSafe(F.col("_key"))).select("tile", "node", "text")
    links = stars(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(lambda b: set_links(b, size, percent), "src long, dst long"))
    links = links.withColumnRenamed("component", "_component")
    labelled = found.drop("bands", "sketch").join(links, F.col("node") == F.col("id"), "left")
    return labelled.select(F.col("key").alias(key), "text_hash", "n_shingles", "node", F.coalesce("_component", "node").alias("component"))
