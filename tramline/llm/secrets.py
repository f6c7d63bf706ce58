"""Secrets in texts, found by one deterministic automaton for all rules.

The rules' patterns are compiled together: parsed, reversed, turned into one automaton by subset construction, minimised
and stored as a transition array.  One pass over the bytes, from the end of a text to its start, tells where a match of
each rule can begin.  From the leftmost such place a small forward automaton of that rule finds the longest match; the
search goes on behind it, so matches of one rule do not overlap.  Matches shorter than the rule's least length are dropped.

Texts are scanned side by side: they are cut at bytes after which the automaton's state does not depend on what came
before, and numpy moves all pieces one byte at a time.  Null and empty texts hold no secrets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tramline.llm.text_arrays import text_runs


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``least`` counts the bytes of a match after its longest ``head``, a pattern too.

    What matches ``tail`` right behind the pattern belongs to the secret; it may be missing.
    """

    kind: str
    pattern: str
    least: int = 0
    head: str = ""
    any_case: bool = False
    tail: str = ""


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# A private key goes on to its END line, whatever lies between but for five hyphens.  If that line is missing, it goes on to the last of its
# base64 lines, which may be short; header lines may precede them.  Lines may be indented, quoted, or parted by a written-out "\n".
KEY_GAP = r"""([\x20\x09\x0D\x0A>"'+,]|\\[nrt])"""
KEY_TO_END = r"(-{0,4}[\x00-\x2C\x2E-\xFF])*-----END [A-Z ]*PRIVATE KEY( BLOCK)?-----"
KEY_LINES = f"({KEY_GAP}+(Proc-Type|DEK-Info|Version|Comment):[A-Za-z0-9\\x20,.()/:-]*)*({KEY_GAP}*[A-Za-z0-9+/=]{{16,}})+({KEY_GAP}+[A-Za-z0-9+/=]+)?"
RULES = (
    Rule("assign", ASSIGNED + "[A-Za-z0-9+/_.=-]+", 12, ASSIGNED, any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("forge", "gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?-----", tail=f"{KEY_TO_END}|{KEY_LINES}"),
)

# A pattern is nested tuples: ("bytes", set), ("all", parts), ("any", parts) or ("times", part, least, most).


class Parser:
    """Patterns of literals, classes, groups, alternatives and the repeats ? * + {m} {m,} {m,n}, over bytes."""

    def __init__(self, pattern: str, any_case: bool):
        self.text, self.at, self.any_case = pattern, 0, any_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def any(self) -> tuple:
        parts = [self.all()]
        while self.peek() == "|":
            self.take()
            parts.append(self.all())
        return ("any", parts)

    def all(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.one()))
        return ("all", parts)

    def one(self) -> tuple:
        if self.peek() == "(":
            self.take()
            inner = self.any()
            self.take()
            return inner
        if self.peek() != "[":
            return self.bytes({self.byte()})
        self.take()
        found = set()
        while self.peek() != "]":
            low = high = self.byte()
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.byte()
            found |= set(range(low, high + 1))
        self.take()
        return self.bytes(found)

    def byte(self) -> int:
        if (c := self.take()) != "\\":
            return ord(c)
        if self.peek() != "x":
            return ord(self.take())
        self.at += 3
        return int(self.text[self.at - 2 : self.at], 16)

    def bytes(self, found: set[int]) -> tuple:
        if self.any_case:
            found = {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
        return ("bytes", frozenset(found))

    def repeated(self, part: tuple) -> tuple:
        if self.peek() in ("?", "*", "+"):
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[self.take()]
            return ("times", part, least, most)
        if self.peek() != "{":
            return part
        least, comma, most = self.text[self.at + 1 : (end := self.text.index("}", self.at))].partition(",")
        self.at = end + 1
        return ("times", part, int(least), (int(most) if most else None) if comma else int(least))


def reverse(node: tuple) -> tuple:
    kind, part, *rest = node
    if kind == "bytes":
        return node
    if kind == "times":
        return (kind, reverse(part), *rest)
    return (kind, [reverse(p) for p in (reversed(part) if kind == "all" else part)])


@dataclass
class Choices:
    """Nondeterministic automaton: free steps, and steps on a set of bytes."""

    free: list[list[int]] = field(default_factory=list)
    read: list[list[tuple[frozenset, int]]] = field(default_factory=list)

    def state(self) -> int:
        self.free.append([])
        self.read.append([])
        return len(self.free) - 1

    def add(self, node: tuple, start: int) -> int:
        """Add a pattern that begins in a state; returns the state in which it ends."""
        kind, part, *rest = node
        if kind == "bytes":
            end = self.state()
            self.read[start].append((part, end))
            return end
        if kind == "all":
            for p in part:
                start = self.add(p, start)
            return start
        if kind == "any":
            end = self.state()
            for p in part:
                self.free[start].append(first := self.state())
                self.free[self.add(p, first)].append(end)
            return end
        least, most = rest
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            self.free[start].append(loop := self.state())
            self.free[self.add(part, loop)].append(loop)
            return loop
        end = self.state()
        for _ in range(most - least):
            self.free[start].append(end)
            start = self.add(part, start)
        self.free[start].append(end)
        return end

    def closed(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


@dataclass
class Automaton:
    """Deterministic automaton.  A state is the place of its row in ``step``.

    States from ``accepting`` on end a match; no match follows after ``dead``.
    """

    kind_of_byte: np.ndarray
    width: int
    step: np.ndarray
    start: int
    accepting: int
    dead: int
    rules: list[tuple[int, ...]]


def compile_patterns(patterns: list[tuple], anywhere: bool) -> Automaton:
    """Subset construction over classes of bytes that all patterns treat alike, then minimisation.

    With ``anywhere`` a match may begin at any byte; otherwise only at the first.
    """
    nfa = Choices()
    root = nfa.state()
    ends = {}
    for rule, pattern in enumerate(patterns):
        nfa.free[root].append(first := nfa.state())
        ends[nfa.add(pattern, first)] = rule
    sets = list({found for steps in nfa.read for found, _ in steps})
    alike = {}
    kind_of_byte = np.array([alike.setdefault(tuple(b in s for s in sets), len(alike)) for b in range(256)], np.uint8)
    sample = [int(np.flatnonzero(kind_of_byte == k)[0]) for k in range(len(alike))]

    first = nfa.closed({root})
    number, table, todo = {first: 0}, [], [first]
    for states in todo:
        row = []
        for b in sample:
            after = nfa.closed({end for s in states for found, end in nfa.read[s] if b in found} | ({root} if anywhere else set()))
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        table.append(row)
    table = np.array(table)
    labels = [tuple(sorted({ends[s] for s in states if s in ends})) for states in todo]

    # States are equal if they end the same rules and lead to equal states; classes are refined until that holds.
    names = sorted(set(labels), key=lambda x: (bool(x), x))
    group = np.array([names.index(x) for x in labels])
    while True:
        _, first_of, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    # Rows are sorted by their old group first, so accepting states stay last.
    rules = [labels[s] for s in first_of]
    width = len(sample)
    accepting = next((i for i, r in enumerate(rules) if r), len(rules))
    step = finer[table[first_of]] * width
    dead = np.flatnonzero((step == np.arange(len(step))[:, None] * width).all(1)[:accepting])
    return Automaton(kind_of_byte, width, step.ravel().astype(np.int32), int(finer[0]) * width, accepting * width, int(dead[0]) * width if len(dead) else -1, rules)


class Scanner:
    SEGMENT = 512
    FEW = 24

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        parsed = [Parser(r.pattern, r.any_case).any() for r in rules]
        self.back = compile_patterns([reverse(p) for p in parsed], True)
        # A tail may be missing, so it does not change where matches begin.
        tails = [Parser(r.tail, r.any_case).any() for r in rules]
        self.whole = [compile_patterns([("all", [p, ("times", t, 0, 1)])], False) for p, t in zip(parsed, tails, strict=True)]
        self.head = [compile_patterns([Parser(r.head, r.any_case).any()], False) if r.head else None for r in rules]
        step = self.back.step.reshape(-1, self.back.width)
        self.resets = (step == step[0]).all(0)[self.back.kind_of_byte]
        self.steps = self.back.step.tolist()

    def begins(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where matches begin, rising, and the automaton's state there."""
        kinds = self.back.kind_of_byte[data]
        free = np.flatnonzero(self.resets[data])
        marks = np.searchsorted(free, np.arange(0, len(data), self.SEGMENT))
        border = np.unique(np.concatenate([offsets, free[marks[marks < len(free)]]]))
        first, last = border[:-1], border[1:]
        # A piece that ends at a text's end begins anew; one that ends at a resetting byte begins as after that byte.
        inner = ~np.isin(last, offsets)
        state = np.full(len(last), self.back.start, np.int32)
        state[inner] = self.back.step[self.back.start + kinds[last[inner]]]
        order = np.argsort(first - last, kind="stable")
        first, at, state = first[order], last[order].copy(), state[order]
        sizes = -(at - first)
        places, states = [], []
        for n in range(1, int(-sizes.min(initial=0)) + 1):
            active = int(np.searchsorted(sizes, -n, "right"))
            if active < self.FEW:
                for i in range(active):
                    self.alone(kinds, int(first[i]), int(at[i]), int(state[i]), places, states)
                break
            at[:active] -= 1
            state[:active] = now = self.back.step[state[:active] + kinds[at[:active]]]
            if now.max() >= self.back.accepting:
                hit = np.flatnonzero(now >= self.back.accepting)
                places.append(at[hit])
                states.append(now[hit])
        if not places:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        place, state = np.concatenate(places), np.concatenate(states)
        order = np.argsort(place)
        return place[order], state[order]

    def alone(self, kinds: np.ndarray, first: int, at: int, state: int, places: list, states: list) -> None:
        """Go on with one piece, byte by byte."""
        steps, accepting, found = self.steps, self.back.accepting, []
        for k in kinds[first:at][::-1].tobytes():
            at -= 1
            state = steps[state + k]
            if state >= accepting:
                found.append((at, state))
        if found:
            places.append(np.array([f[0] for f in found]))
            states.append(np.array([f[1] for f in found], np.int32))

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text number, rule number, start and stop (in bytes of the run) of each match, by rule, then start."""
        place, state = self.begins(data, offsets)
        for rule in range(len(self.rules)):
            ours = np.array([rule in r for r in self.back.rules])
            starts = place[ours[state // self.back.width]]
            texts = np.searchsorted(offsets, starts, "right") - 1
            at = 0
            while at < len(starts):
                start, text = int(starts[at]), int(texts[at])
                stop = longest(self.whole[rule], data, start, int(offsets[text + 1]))
                head = longest(self.head[rule], data, start, stop) if self.head[rule] else start
                if stop - head >= self.rules[rule].least:
                    yield text, rule, start, stop
                at = int(np.searchsorted(starts, stop))


def longest(automaton: Automaton, data: np.ndarray, start: int, stop: int) -> int:
    """End of the longest match that begins at ``start``."""
    state, end, at, size = automaton.start, start, start, 64
    while at < stop:
        for kind in automaton.kind_of_byte[data[at : min(stop, at + size)]].tolist():
            at += 1
            state = int(automaton.step[state + kind])
            if state >= automaton.accepting:
                end = at
            elif state == automaton.dead:
                return end
        size *= 4
    return end


@lru_cache(maxsize=2)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def spans(text: pa.Array, rules: tuple[Rule, ...]) -> Iterator[list[tuple[int, int, int]]]:
    """For each text, its matches by start, then rule: start and stop in code points, and rule number."""
    scan = scanner(rules)
    for data, offsets in text_runs(text):
        found: dict[int, list] = {}
        for row, rule, start, stop in scan.matches(data, offsets):
            found.setdefault(row, []).append((start, stop, rule))
        for row in range(len(offsets) - 1):
            if row not in found:
                yield []
                continue
            first = offsets[row]
            points = np.concatenate([[0], np.cumsum((data[first : offsets[row + 1]] & 0xC0) != 0x80)])
            yield sorted((int(points[a - first]), int(points[b - first]), rule) for a, b, rule in found[row])


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of each text's secrets: kind, start and stop (exclusive) in code points; by start, then order of the rules."""

    @F.arrow_udf("array<struct<kind: string, start: long, stop: long>>")
    def found(text: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
        rows = ([{"kind": rules[r].kind, "start": a, "stop": b} for a, b, r in sorted(row, key=lambda s: (s[0], s[2]))] for row in spans(text, rules))
        return pa.array(rows, kind)

    return found(text)


def replaced(text: str | None, found: list[tuple[int, int, int]], mark: str) -> str | None:
    kept, end = [], 0
    for start, stop, _ in found:
        if start >= end:
            kept += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*kept, text[end:]]) if found else text


def redact_secrets(text: Column, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> Column:
    """The text with a mark in place of each secret, or of secrets that overlap; other texts, null too, stay as they are."""

    @F.arrow_udf("string")
    def redacted(text: pa.Array) -> pa.Array:
        return pa.array((replaced(value.as_py(), row, mark) for value, row in zip(text, spans(text, rules), strict=True)), pa.string())

    return redacted(text)
