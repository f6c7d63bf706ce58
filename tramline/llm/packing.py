"""Packing by power-of-two decomposition: training sequences of equal length without text from two documents.

A document's tokens are cut into pieces of the longest length as often as possible, and the rest into the powers of two
that add up to it, longest first.  Every piece is a sequence of its own, so nothing is padded and nothing attends to
another document.  Sequences of one length belong to one bucket; a loader takes each batch from one bucket.

Tokens of a blank-separated word do not depend on its surroundings, and most words occur again and again, so each task
encodes a word once and keeps its tokens in a table of bounded size.
A null or empty text has only the closing token.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tramline.llm.text_arrays import text_runs


WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Texts with one of these go through the tokenizer as a whole: marks of special tokens, the byte that ends a word
# below, control characters that only Python takes for blanks, and scripts in which Unicode's versions differ.
UNUSUAL = re.compile("[\x00\x1c-\x1f\u0530-\u1fff\u2070-\U0010ffff]|<\\|")


class Numbers(dict):
    """Numbers words in the order of their first use, and keeps the new ones in a list."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Token ids of texts by a tokenizer file whose words are lower-cased and end in a mark.

    New words are encoded together by tiktoken, with a zero byte for the end mark; that gives the tokenizer's own ids.
    """

    KEPT_TOKENS = 3_000_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Vocabulary files write a byte as a printable character: itself, or the next one from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if not token.startswith("<|"):
                ranks[bytes(byte[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>")] = rank
        self.words = tiktoken.Encoding("words", pat_str=r"\n|[^\n\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.line = ranks[b"\n"]
        self.forget()

    def forget(self) -> None:
        self.number = Numbers()
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def learn(self) -> None:
        """Encode new words, one a line."""
        lines = WORD_PARTS.sub("\\g<0>\0", "\n".join(self.number.new)) + "\n"
        ids = self.words.encode_to_numpy(lines, disallowed_special=())
        ends = np.flatnonzero(ids == self.line)
        self.number.new = []
        self.first = np.concatenate([self.first, self.first[-1] + ends - np.arange(len(ends))])
        self.ids = np.concatenate([self.ids, np.delete(ids, ends)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts, and where each text's ids begin."""
        if len(self.ids) > self.KEPT_TOKENS:
            self.forget()
        whole = {}
        for i, text in enumerate(texts):
            if UNUSUAL.search(text):
                whole[i] = self.tokenizer.encode(text, add_special_tokens=False).ids
        # The tokenizer lower-cases each character by itself; Python would end a word in another sigma.
        parts = [[] if i in whole else unicodedata.normalize("NFC", t).replace("\u03a3", "\u03c3").lower().split() for i, t in enumerate(texts)]
        which = np.array(list(map(self.number.__getitem__, chain.from_iterable(parts))), np.int64)
        if self.number.new:
            self.learn()
        sizes = self.first[which + 1] - self.first[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.first[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        first = ends[np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int64)]
        for i, own in whole.items():
            ids = np.insert(ids, first[i], own)
            first[i + 1 :] += len(own)
        return ids, first


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths, longest first, of the pieces of a document; ``longest`` is a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, key: str, text: str, tokenizer: str | None = None, longest: int = 4096, end: int = 2) -> DataFrame:
    """One row for each sequence of all documents.

    Columns: the document's key, ``start`` (its tokens before the piece), ``length`` (the bucket), ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens`` (with the closing token ``end``), ``sequence_id`` and ``offset`` (always 0).
    ``tokenizer`` is a file on every executor; by default it lies in the folder that TOKENIZER_DIR names there.
    """

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in batches:
            at = 0
            for data, offsets in text_runs(batch["text"]):
                raw = data.tobytes()
                ids, first = encoder.encode([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                count = len(first) - 1
                ids, first = np.insert(ids, first[1:], end), first + np.arange(count + 1)
                sizes = np.diff(first)
                lengths = [piece_lengths(n, longest) for n in sizes.tolist()]
                row = np.repeat(np.arange(count), [len(p) for p in lengths])
                length = np.array([n for p in lengths for n in p], np.int64)
                border = np.concatenate([[0], np.cumsum(length)])
                # The pieces of all documents follow each other in ``ids`` without gaps.
                packed = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer((border * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                columns = [batch["key"].take(pa.array(row + at)), pa.array(border[:-1] - first[row]), pa.array(length), packed, pa.array(sizes[row])]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "length", "ids", "doc_tokens"])
                at += count

    kind = docs.schema[key].dataType.simpleString()
    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(sequences, f"key {kind}, start long, length long, ids binary, doc_tokens long")
    return packed.withColumnRenamed("key", key).withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write one folder for each length, so that a loader can fill every batch from one bucket."""
    sequences.write.partitionBy("length").parquet(path)
