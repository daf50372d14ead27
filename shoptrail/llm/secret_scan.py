"""Secret scanning with one automaton for all rules.

The rules' regular expressions are parsed with Python's own parser, joined into
one nondeterministic automaton, made deterministic by subset construction and
minimised. Its transitions are an array of states by byte class. One pass over
the bytes of a text tells, line by line, which rules can match in it; many
lines advance together. The exact spans are then read off with the same
transitions, anchored at the start of a match, on those lines alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
from pyspark.sql import DataFrame

from shoptrail.llm.texts import from_texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the patterns of its lead and of its value, and the value's least length.

    Patterns match within a line, in ASCII, as long as possible from the
    leftmost start; finds with a shorter value are dropped but still use up
    their text.
    """

    kind: str
    value: str
    least: int = 0
    lead: str = ""


_KEYWORDS = "(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"

#: In the order in which spans with equal starts are listed.
RULES = (
    Rule("assign", r"[A-Za-z0-9+/_.=-]+", 8, lead=_KEYWORDS + r"""["']?\x20*[:=]\x20*["']?"""),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
)


class _Graph:
    """A nondeterministic automaton: moves on sets of bytes, and free moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def build(self, node, at: int) -> int:
        """Append what a parsed pattern matches after state ``at``; returns its last state."""
        for op, value in node:
            if op is sre.LITERAL or op is sre.IN:
                new = self.state()
                self.moves[at].append((_bytes_of(op, value), new))
            elif op is sre.SUBPATTERN:
                new = self.build(value[3], at)
            elif op is sre.BRANCH:
                new = self.state()
                for branch in value[1]:
                    self.free[self.build(branch, at)].append(new)
            elif op is sre.MAX_REPEAT:
                low, high, part = value
                for _ in range(low):
                    at = self.build(part, at)
                new = self.state()
                self.free[at].append(new)
                if high is sre.MAXREPEAT:
                    self.free[self.build(part, new)].append(new)
                else:
                    for _ in range(high - low):
                        at = self.build(part, at)
                        self.free[at].append(new)
            else:
                raise ValueError(f"patterns may not use {op}")
            at = new
        return at

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(found)


def _bytes_of(op, value) -> frozenset[int]:
    if op is sre.LITERAL:
        return frozenset([value])
    found = set()
    for kind, x in value:
        found |= {x} if kind is sre.LITERAL else set(range(x[0], x[1] + 1))
    return frozenset(found)


@dataclass(eq=False)
class Automaton:
    """Byte classes, transitions [state, class], and a bit per rule that ends in a state. State 0 is dead."""

    classes: np.ndarray
    moves: np.ndarray
    ends: np.ndarray
    start: int


def _determinise(patterns: list[str], search: bool) -> Automaton:
    """Subset construction and minimisation for all patterns; ``search`` lets matches start at any byte."""
    graph = _Graph()
    first = graph.state()
    ends = {}
    for bit, pattern in enumerate(patterns):
        start = graph.state()
        graph.free[first].append(start)
        ends[graph.build(sre_parser.parse(pattern), start)] = 1 << bit
    sets = sorted({s for moves in graph.moves for s, _ in moves}, key=sorted)
    member = {}
    classes = np.array([member.setdefault(tuple(b in s for s in sets), len(member)) for b in range(256)], np.uint8)
    example = [int(np.flatnonzero(classes == c)[0]) for c in range(len(member))]

    begin = graph.closure([first])
    dead = frozenset() if not search else begin
    ids, todo, table = {dead: 0}, [dead], []
    if begin not in ids:
        ids[begin] = 1
        todo.append(begin)
    for states in todo:
        row = []
        for byte in example:
            to = {y for x in states for s, y in graph.moves[x] if byte in s}
            to = graph.closure(to | ({first} if search else set()))
            if to not in ids:
                ids[to] = len(ids)
                todo.append(to)
            row.append(ids[to])
        table.append(row)
    moves = np.array(table)
    final = np.array([sum(bit for x, bit in ends.items() if x in states) for states in todo])

    # states that no suffix tells apart become one: split groups until none changes
    group = np.unique(final, return_inverse=True)[1]
    while True:
        split = np.unique(np.c_[group, group[moves]], axis=0, return_inverse=True)[1].ravel()
        if split.max() == group.max():
            break
        group = split
    order = np.unique(group, return_index=True)[1]
    order = order[np.argsort(order)]
    rename = np.empty(len(order), int)
    rename[group[order]] = np.arange(len(order))
    return Automaton(classes, rename[group[moves[order]]], final[order], int(rename[group[ids[begin]]]))


#: Rules that are one run of characters are searched for from this length of the run on; shorter runs are in most words.
_LONG = 8


@lru_cache(maxsize=4)
def compile_rules(rules: tuple[Rule, ...]) -> tuple[Automaton, Automaton]:
    """The automaton that searches lines for all rules, and the one that measures matches."""
    whole = [r.lead + r.value for r in rules]
    runs = [re.sub(r"\+$", "{%d,}" % _LONG, x) if re.fullmatch(r"\[[^]]*\]\+", x) and r.least >= _LONG else x for x, r in zip(whole, rules)]
    return _determinise(runs, search=True), _determinise(whole, search=False)


@lru_cache(maxsize=8)
def _flat(automaton: Automaton) -> tuple[np.ndarray, np.ndarray, list[int], list[int]]:
    """Transitions and ends in one dimension, by state times the number of classes; as arrays and as lists."""
    width = automaton.moves.shape[1]
    moves, ends = (automaton.moves * width).astype(np.int32).ravel(), np.repeat(automaton.ends, width)
    return moves, ends, moves.tolist(), ends.tolist()


def _lines_with_rules(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, automaton: Automaton) -> np.ndarray:
    """For each line, the bits of the rules that end somewhere in it. All lines advance one byte a step."""
    found = np.zeros(len(starts), np.int64)
    order = np.argsort(-lengths, kind="stable")
    width = automaton.moves.shape[1]
    moves, ends, steps, accept = _flat(automaton)
    coded = automaton.classes[data]
    at = starts[order]
    alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    states = np.full(len(starts), automaton.start * width, np.int32)
    hits = np.zeros(len(starts), np.int64)
    for step, n in enumerate(alive):
        if n < 12:  # few long lines are left: byte by byte is faster
            for lane in range(n):
                state, bits = int(states[lane]), 0
                for c in coded[at[lane] + step : starts[order[lane]] + lengths[order[lane]]].tolist():
                    state = steps[state + c]
                    bits |= accept[state]
                hits[lane] |= bits
            break
        states = moves[states[:n] + coded[at[:n] + step]]
        hits[:n] |= ends[states]
    found[order] = hits
    return found


def _matches(line: bytes, bit: int, automaton: Automaton) -> Iterator[tuple[int, int]]:
    """Leftmost longest matches of one rule that do not overlap, as byte offsets."""
    _, _, moves, ends = _flat(automaton)
    width = automaton.moves.shape[1]
    coded = automaton.classes[np.frombuffer(line, np.uint8)].tolist()
    at = 0
    while at < len(line):
        state, end = automaton.start * width, -1
        for i in range(at, len(line)):
            state = moves[state + coded[i]]
            if not state:
                break
            if ends[state] & bit:
                end = i + 1
        if end > 0:
            yield at, end
            at = end
        else:
            at += 1


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) of a text in code points, by start, then in the order of the rules."""
    return next(_scan([text], rules))


def _scan(texts, rules: tuple[Rule, ...]) -> Iterator[list[tuple[int, int, str]]]:
    """The spans of each text; texts are searched together in portions of about a megabyte."""
    search, measure = compile_rules(rules)
    portion: list[bytes] = []
    size = 0

    def flush() -> Iterator[list[tuple[int, int, str]]]:
        data = np.frombuffer(b"\n".join(portion) + b"\n", np.uint8)
        stops = np.flatnonzero(data == 10)
        starts = np.r_[0, stops[:-1] + 1]
        hits = _lines_with_rules(data, starts, stops - starts, search)
        begins = np.cumsum([0] + [len(x) + 1 for x in portion])
        owners = np.searchsorted(begins, starts, side="right") - 1
        spans: list[list[tuple[int, int, int]]] = [[] for _ in portion]
        for k in np.flatnonzero(hits):
            line, own = data[starts[k] : stops[k]].tobytes(), owners[k]
            for r, rule in enumerate(rules):
                if hits[k] >> r & 1:
                    for a, b in _matches(line, 1 << r, measure):
                        lead = re.match(rule.lead.encode(), line[a:b])[0]
                        if b - a - len(lead) >= rule.least:
                            offset = int(starts[k] - begins[own])
                            spans[own].append((offset + a, offset + b, r))
        for text, found in zip(portion, spans):
            found.sort(key=lambda x: (x[0], x[2]))
            shift, at, chars = {}, 0, 0
            for x in sorted({x for s in found for x in s[:2]}):
                chars += len(text[at:x].decode("utf-8", "ignore"))
                shift[x], at = chars, x
            yield [(shift[a], shift[b], rules[r].kind) for a, b, r in found]

    for text in texts:
        portion.append((text or "").encode("utf-8", "replace"))
        size += len(portion[-1])
        if size > 1_000_000:
            yield from flush()
            portion, size = [], 0
    if portion:
        yield from flush()


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans (start, end, kind) of the secrets in each whole text.

    One row per row of ``docs``; null and empty texts have no spans. Offsets
    count code points and the end is exclusive.
    """

    def find(texts: list[str | None]) -> list[tuple]:
        return [([{"start": a, "end": b, "kind": k} for a, b, k in found],) for found in _scan(texts, rules)]

    return from_texts(docs, find, "spans array<struct<start:long,end:long,kind:string>>")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind, as in ``[hex]``; other columns stay.

    Spans that overlap become one, named for the first. Null texts stay null.
    """

    def clean(texts: list[str | None]) -> Iterator[tuple[str | None]]:
        for text, found in zip(texts, _scan(texts, rules)):
            parts, at = [], 0
            for start, end, kind in found:
                if start >= at:
                    parts += [text[at:start], f"[{kind}]"]
                at = max(at, end)
            yield ("".join(parts) + text[at:] if found else text,)

    others = tuple(c for c in docs.columns if c != "text")
    return from_texts(docs, clean, "text string", others).select(docs.columns)
