"""Byte-pair encoding and decoding of whole texts with a given byte-level vocabulary.

Long text is encoded by tree concatenation: it is halved until the leaves are short, the leaves are encoded in parallel
threads, and neighbours are joined pairwise.  A leaf's tokens may be wrong only near its ends, so around each join a window
of a few tokens is encoded again, and grows until its first token is one of the left side and its last is one of the
right side at the same place.  The result is exactly the encoding of the unsplit text:

* An encoding is right if every two neighbouring tokens are the encoding of their joined bytes.  Where the window's outer
  tokens agree with both sides, all neighbours satisfy this.
* The vocabulary's split pattern looks back at nothing.  A scan that starts inside a run of letters, digits, marks or blanks ends it at
  the same place, except at an apostrophe, which may open a contraction; no cut or window border lies near one.

This also keeps the time for a long stretch that the pattern does not split in proportion to its length.
A null or empty text has no tokens, and decodes to an empty text.
"""

from __future__ import annotations

import base64
import os
import re
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LEAF = 4096
# The pattern cannot take in very long runs of white space, and need not: all of a run but its last character is one piece.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % (1 << 16))


class TreeEncoder:
    """Encodes and decodes with a rank file; the end-of-text mark in a text is one token, the one after all ranks."""

    def __init__(self, ranks: str, threads: int = 2):
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end = len(table)
        self.threads = threads
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: self.end})
        # For a text that is one piece.
        self.piece = tiktoken.Encoding("piece", pat_str="(?s:.+)", mergeable_ranks=table, special_tokens={})
        self.size = np.zeros(len(table) + 1, np.int64)
        for token, rank in table.items():
            self.size[rank] = len(token)

    def plain(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        parts = [self.between_blanks(part) if len(part) > 2 * LEAF else self.plain(part) for part in text.split(END_OF_TEXT)]
        for i in range(len(parts) - 1, 0, -1):
            parts.insert(i, np.array([self.end], np.uint32))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    def between_blanks(self, text: str) -> np.ndarray:
        found, start = [], 0
        for run in BLANKS.finditer(text):
            stop = run.end() - (run.end() < len(text))
            found += [self.tree(text[start : run.start()]), self.piece.encode_to_numpy(text[run.start() : stop])]
            start = stop
        return np.concatenate([*found, self.tree(text[start:])]) if found else self.tree(text)

    def decode(self, ids: np.ndarray) -> str:
        return self.bpe.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def tree(self, text: str) -> np.ndarray:
        cuts = [0]
        while len(text) - cuts[-1] > 2 * LEAF:
            cut = next((c for c in range(cuts[-1] + LEAF, len(text) - LEAF) if "'" not in text[c - 4 : c + 4]), None)
            if cut is None:
                break
            cuts.append(cut)
        leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], None], strict=True)]
        with ThreadPoolExecutor(self.threads) as pool:
            level = list(zip(leaves, pool.map(self.plain, leaves), strict=True))
            while len(level) > 1:
                pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
                level = list(pool.map(lambda pair: self.join(*pair) if len(pair) == 2 else pair[0], pairs))
        return level[0][1]

    def join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
        (a, a_ids), (b, b_ids) = left, right
        reach = 4
        while True:
            i, j = max(0, len(a_ids) - reach), min(len(b_ids), reach)
            before, after = self.text_of(a, a_ids[i:], True), self.text_of(b, b_ids[:j], False)
            reach += 1 + reach // 2
            open_left, open_right = i > 0, j < len(b_ids)
            if open_left and (before is None or "'" in a[-len(before) - 4 :][:8]):
                continue
            if open_right and (after is None or "'" in b[max(0, len(after) - 4) : len(after) + 4] or after[-1].isspace()):
                continue
            window = self.plain((before if open_left else a) + (after if open_right else b))
            if (not open_left or window[0] == a_ids[i]) and (not open_right or window[-1] == b_ids[j - 1]):
                return a + b, np.concatenate([a_ids[:i], window, b_ids[j:]])

    def text_of(self, text: str, ids: np.ndarray, at_end: bool) -> str | None:
        """The end or start of a text that these tokens stand for; None if they cut a character."""
        size = int(self.size[ids].sum())
        near = (text[-size:] if at_end else text[:size]).encode()
        try:
            return (near[-size:] if at_end else near[:size]).decode()
        except UnicodeDecodeError:
            return None


@lru_cache(maxsize=2)
def encoder(ranks: str) -> TreeEncoder:
    return TreeEncoder(ranks)


def rank_file(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(text: Column, folder: str | None = None) -> Column:
    """Token ids of each text, as little-endian unsigned 32-bit integers in a binary column.

    ``folder`` holds the vocabulary on every executor; by default TOKENIZER_DIR names it there.
    """

    @F.arrow_udf("binary")
    def ids(text: pa.Array) -> pa.Array:
        bpe = encoder(rank_file(folder))
        return pa.array((bpe.encode(t.as_py() or "").astype("<u4").tobytes() for t in text), pa.binary())

    return ids(text)


def decode(ids: Column, folder: str | None = None) -> Column:
    """Text of token ids from ``encode``; bytes that are no UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        bpe = encoder(rank_file(folder))
        return pa.array((bpe.decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in ids), pa.string())

    return text(ids)
