"""Fill-in-the-middle training texts: a text is cut in three at random, and its middle is moved to the end.

The cuts are numbers of code points, but texts are bytes, so cutting needs to know where code points begin.  Texts are divided
into chunks where a rolling hash of the last 32 bytes says so.  The same passage thus gives the same chunks wherever it stands, and
what was learnt of a chunk is kept: a summary with the number of code points that begin in it.  A chunk is looked up by its whole
content, so equal hashes of different chunks do no harm.  The sum of its chunks' summaries is a text's length, and their running
sum tells which chunk holds a cut; only that chunk is searched.

A character that a chunk border divides counts where it begins.  A null text is an empty text.  Empty texts, and texts that hold a
mark themselves, stay plain.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tramline.llm.text_arrays import text_runs

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# A chunk ends where this many high bits of the hash, on which all 32 bytes bear, are zero: every 2048 bytes on average, and never
# before LEAST bytes.
BORDER_BITS, LEAST = 11, 256
# Summaries are forgotten beyond so many bytes of chunks in a task.
CACHE_BYTES = 32 << 20
# Of 100 texts so many are transformed, and of 100 of these so many begin with the suffix.
TRANSFORMED, SUFFIX_FIRST = 90, 20

# A random number for each byte.
GEAR = np.random.default_rng(13).integers(0, 1 << 32, 256, np.uint32)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """For each byte a hash of the 32 bytes up to it: the sum of GEAR[byte] << age."""
    found = GEAR[data]
    for age in (1, 2, 4, 8, 16):
        older = found[:-age] << np.uint32(age)
        found[age:] += older
    return found


def border_candidates(data: np.ndarray) -> list[int]:
    """Where a chunk may end."""
    return (np.flatnonzero(rolling_hash(data) < np.uint32(1 << (32 - BORDER_BITS))) + 1).tolist()


def chunk_borders(candidates: list[int], start: int, stop: int) -> list[int]:
    """Where the chunks of data[start:stop] begin and end; borders depend on nothing but the text."""
    borders = [start]
    # The hash of the first bytes still covers the text before.
    at = bisect_left(candidates, start + max(LEAST, 32))
    while at < len(candidates) and candidates[at] < stop:
        borders.append(candidates[at])
        at = bisect_left(candidates, candidates[at] + LEAST, at)
    if stop > start:
        borders.append(stop)
    return borders


def begins(chunk: bytes) -> np.ndarray:
    """Whether a code point begins at each byte."""
    return np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80


class Summaries:
    """Number of code points that begin in a chunk, remembered by the chunk's content."""

    def __init__(self, limit: int = CACHE_BYTES):
        self.limit, self.size, self.known = limit, 0, {}

    def count(self, chunk: bytes) -> int:
        found = self.known.get(chunk)
        if found is None:
            found = int(np.count_nonzero(begins(chunk)))
            if self.size + len(chunk) > self.limit:
                self.known, self.size = {}, 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found


class CutText:
    """A text in chunks, with the number of code points before each chunk."""

    def __init__(self, data: bytes, borders: list[int], summaries: Summaries):
        self.data, self.borders = data, borders
        self.before = [0, *accumulate(summaries.count(data[a:b]) for a, b in zip(borders, borders[1:], strict=False))]

    def __len__(self) -> int:
        return self.before[-1]

    def place(self, units: int) -> int:
        """The byte behind so many code points."""
        if units >= len(self):
            return self.borders[-1]
        chunk = bisect_right(self.before, units) - 1
        first, last = self.borders[chunk], self.borders[chunk + 1]
        return first + int(np.flatnonzero(begins(self.data[first:last]))[units - self.before[chunk]])


def draws(key: Column, seed: int = 1) -> Column:
    """Four numbers from 0 to 2**32 - 1, the same in every run for a seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(text: Column, drawn: Column) -> Column:
    """Struct of ``output``, ``form``, ``n`` (code points of the text), ``prefix_chars`` and ``middle_chars``.

    Of the four numbers in ``drawn`` two choose the cuts and two the form.  Form psm is prefix, suffix, middle; spm is suffix, prefix, middle;
    each part follows its mark.  For form plain the output is the text, and the last two members are null.  A null ``drawn`` gives form plain.
    """

    @F.arrow_udf("output string, form string, n long, prefix_chars long, middle_chars long")
    def transformed(text: pa.Array, drawn: pa.Array) -> pa.Array:
        summaries, rows = Summaries(), []
        numbers = iter(drawn)
        for data, offsets in text_runs(text):
            candidates = border_candidates(data)
            whole, offsets = data.tobytes(), offsets.tolist()
            for start, stop in zip(offsets, offsets[1:], strict=False):
                cut = CutText(whole, chunk_borders(candidates, start, stop), summaries)
                rows.append(_transform(whole[start:stop], start, cut, next(numbers).as_py()))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        names = ["output", "form", "n", "prefix_chars", "middle_chars"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return transformed(text, drawn)


def _transform(own: bytes, start: int, cut: CutText, drawn: list[int] | None) -> tuple:
    n = len(cut)
    if not own or drawn is None or drawn[2] % 100 >= TRANSFORMED or any(mark in own for mark in (PREFIX, SUFFIX, MIDDLE)):
        return own, "plain", n, None, None
    first, second = sorted(number % (n + 1) for number in drawn[:2])
    a, b = cut.place(first) - start, cut.place(second) - start
    prefix, middle, suffix = own[:a], own[a:b], own[b:]
    if drawn[3] % 100 < SUFFIX_FIRST:
        return b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)), "spm", n, first, second - first
    return b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)), "psm", n, first, second - first


def restore(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made an output of that form."""
    parts = F.split(output, "<[PSM]>")
    first, second, third = (F.get(parts, i) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, third, second)).when(form == "spm", F.concat(second, third, first)).otherwise(output)
