"""One deterministic automaton for many search rules.

Each rule is a regular expression over bytes, in a subset of Python's syntax:
literals, escapes, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``,
``{n,}``, ``{n,m}``. The expressions become one nondeterministic automaton; subset
construction makes it deterministic and partition refinement makes it minimal. It
reports where a rule's shortest match ends; the rule's own expression then gives the
match's bounds, so a rule need not be followed beyond that byte. The
result is a flat transition array over classes of bytes that behave alike, so a
text is searched for all rules in one pass over its bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import length_hint

import numpy as np

ALL_BYTES = (1 << 256) - 1
#: Counted repeats multiply states; more than this many is taken for a mistake in the rules.
MAX_STATES = 50_000


@dataclass(frozen=True)
class Rule:
    """What to search for. A match counts if ``group`` has at least ``min_length`` bytes;
    a match that does not count still uses up its text, as in ``re.finditer``."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern.encode("ascii"), re.IGNORECASE if self.ignore_case else 0)


class _Fragments:
    """Parses expressions into states with empty moves (``empty``) and one byte move each (``moves``)."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[tuple[int, int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append(None)
        return len(self.moves) - 1

    def add(self, rule: Rule) -> tuple[int, int]:
        self.text, self.at, self.fold = rule.pattern, 0, rule.ignore_case
        start, end = self._either()
        if self.at != len(self.text):
            raise ValueError(f"unexpected {self.text[self.at]!r} in {rule.pattern!r}")
        return start, end

    def _peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def _either(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            first, last = self._row()
            self.empty[start].append(first)
            self.empty[last].append(end)
            if self._peek() != "|":
                return start, end
            self.at += 1

    def _row(self) -> tuple[int, int]:
        start = end = self.state()
        while self._peek() not in ("", "|", ")"):
            begin = self.at
            first, last = self._atom()
            after = self.at
            least, most = self._count()
            resume = self.at
            copies = [(first, last)]
            for _ in range(max(least, most or 1, 1) - 1):
                self.at = begin
                copies.append(self._atom())
            self.at = resume if resume > after else after
            out = self.state()
            for i, (first, last) in enumerate(copies):
                if i >= least:
                    self.empty[end].append(out)
                self.empty[end].append(first)
                end = last
            if most is None:
                self.empty[end].append(copies[-1][0])
            self.empty[end].append(out)
            end = out
        return start, end

    def _count(self) -> tuple[int, int | None]:
        sign = self._peek()
        if sign and sign in "?*+":
            self.at += 1
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        if found := re.compile(r"\{(\d+)(,?)(\d*)\}").match(self.text, self.at):
            self.at = found.end()
            least = int(found[1])
            return least, (int(found[3]) if found[3] else None) if found[2] else least
        return 1, 1

    def _atom(self) -> tuple[int, int]:
        sign = self._peek()
        if sign == "(":
            self.at += 3 if self.text.startswith("(?:", self.at) else 1
            inside = self._either()
            if self._peek() != ")":
                raise ValueError(f"missing ) in {self.text!r}")
            self.at += 1
            return inside
        start, end = self.state(), self.state()
        self.moves[start] = (self._set() if sign == "[" else self._one(), end)
        return start, end

    def _byte_set(self, low: int, high: int) -> int:
        found = 0
        for code in range(low, high + 1):
            found |= 1 << code
            if self.fold and chr(code).isascii() and chr(code).isalpha():
                found |= 1 << ord(chr(code).swapcase())
        return found

    def _code(self) -> int:
        sign = self.text[self.at]
        self.at += 1
        if sign != "\\":
            return ord(sign)
        sign = self.text[self.at]
        self.at += 1
        if sign == "x":
            self.at += 2
            return int(self.text[self.at - 2:self.at], 16)
        if sign.isalnum():
            if sign not in "nrt":
                raise ValueError(f"\\{sign} is not supported in {self.text!r}")
            return ord({"n": "\n", "r": "\r", "t": "\t"}[sign])
        return ord(sign)

    def _one(self) -> int:
        if self._peek() == ".":
            self.at += 1
            return ALL_BYTES & ~(1 << 10)
        if self._peek() in "^$?*+{":
            raise ValueError(f"{self._peek()} is not supported here in {self.text!r}")
        code = self._code()
        return self._byte_set(code, code)

    def _set(self) -> int:
        self.at += 1
        inverse = self._peek() == "^"
        self.at += inverse
        found, first = 0, True
        while first or self._peek() != "]":
            low = high = self._code()
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self._code()
            found |= self._byte_set(low, high)
            first = False
        self.at += 1
        return ALL_BYTES & ~found if inverse else found


@dataclass
class Automaton:
    """``byte_class`` maps each byte to its class; ``table[state + class]`` is the next
    state, both counted in steps of the number of classes. States from ``first_hit`` on end a match of the rules in ``hits``."""

    rules: tuple[Rule, ...]
    byte_class: bytes
    table: list[int]
    first_hit: int
    hits: dict[int, tuple[int, ...]]

    def __post_init__(self) -> None:
        one_object: dict[int, int] = {}  # per state, which keeps the scanned table in the processor's cache
        self.table = [one_object.setdefault(state, state) for state in self.table]
        self.patterns = [rule.compiled() for rule in self.rules]

    def __getstate__(self) -> dict:
        return {**self.__dict__, "table": np.asarray(self.table, dtype=np.int32), "patterns": None}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, table=state["table"].tolist())
        self.__post_init__()

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule number) of every counted match: for each rule the leftmost
        matches that don't overlap, in order of start, then of the rules."""
        table, first_hit, hits, state = self.table, self.first_hit, self.hits, 0
        done = [0] * len(self.rules)
        found = []
        rest = iter(data.translate(self.byte_class))
        for kind in rest:
            state = table[state + kind]
            if state >= first_hit:
                at = len(data) - length_hint(rest) - 1
                for number in hits[state]:
                    if at >= done[number]:
                        rule = self.rules[number]
                        match = self.patterns[number].search(data, done[number])
                        done[number] = match.end() if match else len(data)
                        if match and match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                            found.append((match.start(), match.end(), number))
        return sorted(found, key=lambda hit: (hit[0], hit[2]))


def _subsets(rules: tuple[Rule, ...]) -> tuple[bytes, np.ndarray, list[tuple[int, ...]]]:
    parts = _Fragments()
    begin, ends, owner = parts.state(), {}, [-1]
    for number, rule in enumerate(rules):
        first, last = parts.add(rule)
        parts.empty[begin].append(first)
        ends[last] = number
        owner += [number] * (len(parts.moves) - len(owner))
    sets = sorted({move[0] for move in parts.moves if move})
    alike: dict[tuple[bool, ...], int] = {}
    byte_class = bytes(alike.setdefault(tuple(bool(s >> code & 1) for s in sets), len(alike)) for code in range(256))
    sample = [byte_class.index(k) for k in range(len(alike))]

    def spread(states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for other in parts.empty[todo.pop()]:
                if other not in states:
                    states.add(other)
                    todo.append(other)
        return frozenset(s for s in states if parts.moves[s] or s in ends)

    start = spread({begin})
    if start & ends.keys():
        raise ValueError("a rule matches the empty text")
    known, rows, todo = {start: 0}, [], [start]
    for states in todo:
        row, over = [], {ends[s] for s in states if s in ends}
        moves = [parts.moves[s] for s in states if parts.moves[s] and (owner[s] not in over or s in start)]
        for code in sample:
            after = spread({begin} | {to for codes, to in moves if codes >> code & 1})
            if after not in known:
                known[after] = len(known)
                todo.append(after)
                if len(known) > MAX_STATES:
                    raise ValueError(f"the rules need more than {MAX_STATES} states")
            row.append(known[after])
        rows.append(row)
    return byte_class, np.asarray(rows), [tuple(sorted(ends[s] for s in states if s in ends)) for states in todo]


def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """Build the minimal automaton of all rules."""
    byte_class, moves, hits = _subsets(rules)
    kinds = {hit: k for k, hit in enumerate(sorted(set(hits)))}
    group = np.asarray([kinds[hit] for hit in hits])
    while True:
        _, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    members = np.unique(finer, return_index=True)[1]
    order = sorted(range(len(members)), key=lambda g: (g != finer[0], bool(hits[members[g]]), g))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    width = moves.shape[1]
    table = place[finer[moves[members[order]]]] * width
    ending = {place[g] * width: hits[members[g]] for g in order if hits[members[g]]}
    return Automaton(tuple(rules), byte_class, table.ravel().tolist(), int(min(ending)), {int(k): v for k, v in ending.items()})
