"""Deterministic automata over bytes, compiled from rule patterns.

A pattern is a small regular expression: characters, classes, groups, ``|``, ``?``, ``*``,
``+``, ``{m}`` and ``{m,}``. All rules are joined into one non-deterministic automaton, made
deterministic by subset construction and minimised by splitting states until those left
together can't be told apart. The result is one flat transition array.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

END = "\0end"


@dataclass
class _Nfa:
    """Thompson fragments over shared state numbers."""

    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def build(self, node, start: int) -> int:
        """Add ``node`` after ``start``; the state where it ends."""
        kind = node[0]
        if kind == "bytes":
            end = self.state()
            self.moves[start].append((node[1], end))
            return end
        if kind == "seq":
            for x in node[1]:
                start = self.build(x, start)
            return start
        if kind == "any":
            end = self.state()
            for x in node[1]:
                into = self.state()
                self.free[start].append(into)
                self.free[self.build(x, into)].append(end)
            return end
        _, item, least, most = node
        for _ in range(least):
            start = self.build(item, start)
        if most == 1 and least == 0:
            end = self.state()
            self.free[start] += [end, inner := self.state()]
            self.free[self.build(item, inner)].append(end)
            return end
        if most is None:
            loop, end = self.state(), self.state()
            self.free[start].append(loop)
            self.free[loop] += [end, inner := self.state()]
            self.free[self.build(item, inner)].append(loop)
            return end
        return start

    def closure(self, states) -> frozenset[int]:
        found, stack = set(states), list(states)
        while stack:
            for s in self.free[stack.pop()]:
                if s not in found:
                    found.add(s)
                    stack.append(s)
        return frozenset(found)


def parse(pattern: str, fold: bool = False):
    """The pattern's tree; ``fold`` lets letters stand for either case."""
    at = 0

    def one(chars) -> frozenset[int]:
        both = {f(c) for c in chars for f in (str.lower, str.upper)} if fold else chars
        return frozenset(map(ord, both))

    def char() -> str:
        nonlocal at
        if pattern[at] == "\\":
            if pattern[at + 1] == "x":
                at += 4
                return chr(int(pattern[at - 2 : at], 16))
            at += 1
        at += 1
        return pattern[at - 1]

    def choice():
        nonlocal at
        found = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            found.append(sequence())
        return found[0] if len(found) == 1 else ("any", found)

    def sequence():
        nonlocal at
        found = []
        while at < len(pattern) and pattern[at] not in "|)":
            if pattern[at] == "(":
                at += 1
                item = choice()
                at += 1
            elif pattern[at] == "[":
                at += 1
                chars = set()
                while pattern[at] != "]":
                    low = high = char()
                    if pattern[at] == "-" and pattern[at + 1] != "]":
                        at += 1
                        high = char()
                    chars |= {chr(c) for c in range(ord(low), ord(high) + 1)}
                at += 1
                item = ("bytes", one(chars))
            else:
                item = ("bytes", one({char()}))
            if at < len(pattern) and pattern[at] in "?*+{":
                sign = pattern[at]
                at += 1
                if sign == "{":
                    end = pattern.index("}", at)
                    low, comma, _ = pattern[at:end].partition(",")
                    at = end + 1
                    item = ("repeat", item, int(low), None if comma else int(low))
                else:
                    item = ("repeat", item, int(sign == "+"), 1 if sign == "?" else None)
            found.append(item)
        return ("seq", found)

    return choice()


def reverse(node):
    """The tree of the reversed strings."""
    if node[0] == "bytes":
        return node
    if node[0] == "repeat":
        return ("repeat", reverse(node[1]), *node[2:])
    return (node[0], [reverse(x) for x in (reversed(node[1]) if node[0] == "seq" else node[1])])


def shortest(node):
    """The tree whose matches end where those of ``node`` are first complete: a repetition at
    the end is as short as it may be."""
    if node[0] == "seq" and node[1]:
        *head, last = node[1]
        return ("seq", [*head, shortest(last)])
    if node[0] == "repeat" and node[3] is None and node[2] > 0:
        return ("repeat", node[1], node[2], node[2])
    return node


@dataclass(frozen=True)
class Automaton:
    """``moves[state + byte_class]`` is the next state, both counted in steps of ``width``;
    states from ``accepting`` on end a match of the rules in ``rules[state]``. ``dead`` is the
    state without a way to a match, if there is one."""

    classes: bytes
    width: int
    moves: tuple[int, ...]
    start: int
    accepting: int
    rules: dict[int, tuple[int, ...]]
    dead: int


def compile_rules(trees: list, anywhere: bool) -> Automaton:
    """One minimal automaton for all ``trees``; ``anywhere``: matches may start at any byte."""
    nfa = _Nfa()
    root, ends = nfa.state(), {}
    for k, tree in enumerate(trees):
        into = nfa.state()
        nfa.free[root].append(into)
        ends[nfa.build(tree, into)] = k
    signatures = defaultdict(list)
    used = sorted({s for m in nfa.moves for s, _ in m}, key=sorted)
    for byte in range(256):
        signatures[tuple(byte in s for s in used)].append(byte)
    groups = list(signatures.values())
    classes = bytearray(256)
    for c, members in enumerate(groups):
        for b in members:
            classes[b] = c

    # Subset construction.
    first = nfa.closure([root])
    number, table, queue = {first: 0}, [], [first]
    for subset in queue:
        row = []
        for members in groups:
            after = {t for s in subset for chars, t in nfa.moves[s] if members[0] in chars}
            after = nfa.closure(after | ({root} if anywhere else set()))
            if after not in number:
                number[after] = len(number)
                queue.append(after)
            row.append(number[after])
        table.append(row)
    found = [tuple(sorted({ends[s] for s in subset if s in ends})) for subset in queue]

    # Minimisation: split by what follows until nothing splits.
    names = {x: i for i, x in enumerate(sorted(set(found)))}
    block = [names[x] for x in found]
    while True:
        keys = [(block[s], *(block[t] for t in table[s])) for s in range(len(table))]
        fresh = {k: i for i, k in enumerate(dict.fromkeys(keys))}
        again = [fresh[k] for k in keys]
        if len(fresh) == len(set(block)):
            break
        block = again
    member = {b: s for s, b in reversed(list(enumerate(block)))}
    order = sorted(member, key=lambda b: (bool(found[member[b]]), b))
    place, width = {b: i * len(groups) for i, b in enumerate(order)}, len(groups)
    moves = tuple(place[block[t]] for b in order for t in table[member[b]])
    dead = [i for i in range(0, len(moves), width) if set(moves[i : i + width]) == {i} and not found[member[order[i // width]]]]
    quiet = sum(not found[member[b]] for b in order)
    return Automaton(
        bytes(classes), width, moves, place[block[0]], quiet * width,
        {place[b]: found[member[b]] for b in order if found[member[b]]}, dead[0] if dead else -1,
    )
