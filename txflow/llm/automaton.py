"""Many regexes as one deterministic automaton over bytes, run over whole buffers with numpy.

``compile_rules`` parses regexes, joins them to one nondeterministic automaton, makes it deterministic by subset
construction and minimises it. The result is an array of transitions; each state also says which regexes
have a match that ends there. ``run`` passes over the bytes of many texts once, whatever the number of regexes.

Regexes are made of ASCII characters, ``\\x20``, other escaped characters, classes such as ``[^A-Z_-]``, groups, ``|``
and the repeats ``?``, ``*``, ``+``, ``{n}``, ``{n,}`` and ``{n,m}``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

LANE = 256  # Bytes that one lane of a run covers.

# A parsed regex is ("set", bytes), ("cat", parts), ("alt", parts) or ("rep", part, least, most or None).
Node = tuple


class _Parser:
    def __init__(self, pattern: str, any_case: bool):
        self.rest, self.any_case = re.findall(r"\\x[0-9a-fA-F]{2}|\\.|\{\d+(?:,\d*)?\}|.", pattern, re.S), any_case

    def peek(self) -> str:
        return self.rest[0] if self.rest else ""

    def take(self) -> str:
        return self.rest.pop(0)

    def choice(self) -> Node:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return ("alt", parts)

    def sequence(self) -> Node:
        parts: list[Node] = []
        while self.peek() not in ("", "|", ")"):
            token = self.take()
            if token in ("?", "*", "+") or token[0] == "{" and len(token) > 1:
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(token) or self.bounds(token)
                parts[-1] = ("rep", parts[-1], least, most)
            elif token == "(":
                parts.append(self.choice())
                self.take()
            elif token == "[":
                parts.append(("set", self.members()))
            else:
                parts.append(("set", self.cased({self.byte(token)})))
        return ("cat", parts)

    @staticmethod
    def bounds(token: str) -> tuple[int, int | None]:
        least, comma, most = token[1:-1].partition(",")
        return int(least), int(most) if most else None if comma else int(least)

    @staticmethod
    def byte(token: str) -> int:
        return int(token[2:], 16) if len(token) == 4 else ord(token[-1])

    def cased(self, members: set[int]) -> frozenset[int]:
        if self.any_case:
            members |= {b ^ 32 for b in members if chr(b).isalpha()}
        return frozenset(members)

    def members(self) -> frozenset[int]:
        negated = self.peek() == "^" and bool(self.take())
        found: set[int] = set()
        while self.peek() != "]":
            low = high = self.byte(self.take())
            if self.peek() == "-" and self.rest[1] != "]":
                self.take()
                high = self.byte(self.take())
            found |= set(range(low, high + 1))
        self.take()
        return frozenset(range(256)) - self.cased(found) if negated else self.cased(found)


def parse(pattern: str, any_case: bool = False) -> Node:
    parser = _Parser(pattern, any_case)
    node = parser.choice()
    if parser.rest:
        raise ValueError(f"unbalanced ) in {pattern!r}")
    return node


def mirrored(node: Node) -> Node:
    """The regex of the same texts written backwards."""
    kind, *rest = node
    if kind == "set":
        return node
    if kind == "rep":
        return ("rep", mirrored(rest[0]), *rest[1:])
    parts = [mirrored(p) for p in rest[0]]
    return (kind, parts[::-1] if kind == "cat" else parts)


class _Nfa:
    """States joined by free moves and by moves on a set of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.free) - 1

    def add(self, node: Node, start: int) -> int:
        """Append a regex after ``start`` and return the state where it has been read."""
        kind, *rest = node
        if kind == "cat":
            for part in rest[0]:
                start = self.add(part, start)
            return start
        end = self.state()
        if kind == "set":
            before = self.state()
            self.free[start].append(before)
            self.on[before] = (rest[0], end)
        elif kind == "alt":
            for part in rest[0]:
                self.free[self.add(part, start)].append(end)
        else:
            part, least, most = rest
            for _ in range(least):
                start = self.add(part, start)
            self.free[start].append(end)
            if most is None:
                again = self.state()
                self.free[start].append(again)
                last = self.add(part, again)
                self.free[last] += [again, end]
            for _ in range((most or least) - least):
                start = self.add(part, start)
                self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if self.on[s] is not None or not self.free[s])


@dataclass
class Automaton:
    """``moves[state, byte_class[byte]]`` is the next state; bit ``i`` of ``found[state]`` is set where regex ``i``
    has a match that ends. State 0 is the start; ``dead`` is the state without a way out, or -1."""

    byte_class: np.ndarray
    moves: np.ndarray
    found: np.ndarray
    dead: int


def compile_rules(patterns: list[Node], anywhere: bool = True) -> Automaton:
    """One minimal automaton for all patterns. With ``anywhere`` a match may start at any byte, otherwise at the first only."""
    nfa = _Nfa()
    start = nfa.state()
    ends = {nfa.add(p, start): i for i, p in enumerate(patterns)}
    sets = sorted({frozenset(on[0]) for on in nfa.on if on}, key=sorted)
    # Bytes that every set treats alike share a class.
    membership = np.array([[b in s for s in sets] for b in range(256)])
    _, example, byte_class = np.unique(membership, axis=0, return_index=True, return_inverse=True)
    byte_class = byte_class.reshape(-1)
    first = nfa.closure({start})
    number, order, moves = {first: 0}, [first], []
    for states in order:  # Grows while it is read.
        row = []
        for byte in example.tolist():
            to = {nfa.on[s][1] for s in states if nfa.on[s] and byte in nfa.on[s][0]}
            key = nfa.closure(to | {start} if anywhere else to)
            if key not in number:
                number[key] = len(order)
                order.append(key)
            row.append(number[key])
        moves.append(row)
    found = np.array([sum(1 << i for end, i in ends.items() if end in states) for states in order], dtype=np.int64)
    return _minimal(byte_class, np.array(moves), found)


def _minimal(byte_class: np.ndarray, moves: np.ndarray, found: np.ndarray) -> Automaton:
    """Merge states that no text tells apart: split groups by where their moves lead until nothing changes."""
    group, n = np.unique(found, return_inverse=True)[1], 0
    while group.max() + 1 > n:
        n = group.max() + 1
        group = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].reshape(-1)
    _, example = np.unique(group, return_index=True)
    order = np.argsort(example)  # The start stays state 0.
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    example = example[order]
    small, found = rank[group[moves[example]]], found[example]
    dead = np.flatnonzero((small == np.arange(len(small))[:, None]).all(axis=1) & (found == 0))
    return Automaton(byte_class, small, found, int(dead[0]) if len(dead) else -1)


def run(automaton: Automaton, data: np.ndarray) -> np.ndarray:
    """For every byte, which regexes have a match that ends with it (bits as in ``found``).

    The buffer is cut into lanes that all advance together, one byte a step, each from the start state. Where the lane
    before ended in another state, the bytes are read again from there until both readings agree, which takes a few bytes.
    """
    n, width = len(data), automaton.moves.shape[1]
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    lanes = -(-n // LANE)
    classes = np.zeros(lanes * LANE, dtype=np.uint8)
    classes[:n] = automaton.byte_class.astype(np.uint8)[data]
    columns = np.ascontiguousarray(classes.reshape(lanes, LANE).T)
    steps = (automaton.moves * width).ravel()  # States are kept as the start of their row.
    states = np.empty((LANE, lanes), dtype=np.int32)
    state = np.zeros(lanes, dtype=np.int64)
    for i in range(LANE):
        state = steps[state + columns[i]]
        states[i] = state
    read = np.ascontiguousarray(states.T).ravel()
    seen, bytes_, following = memoryview(read), memoryview(classes), steps.tolist()
    for at in (np.flatnonzero(read[LANE - 1 : -1 : LANE]) * LANE + LANE).tolist():
        now = seen[at - 1]
        while at < n:
            now = following[now + bytes_[at]]
            if now == seen[at]:
                break
            seen[at] = now
            at += 1
    return automaton.found[read[:n] // width]
