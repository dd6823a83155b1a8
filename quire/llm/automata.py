"""Regular expressions as one deterministic automaton in a flat array.

Patterns hold characters, ``\\xHH`` and other escapes, sets like ``[a-z_]``,
groups, ``|`` and the repeats ``?``, ``*``, ``+``, ``{n}`` and ``{n,}``, all of
ASCII. An automaton reads bytes, so it takes UTF-8 as it is.
"""

from __future__ import annotations

import re
from collections import defaultdict

_TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\{\d+,?\}|.", re.S)


class _Steps:
    """A pattern's states with their steps, as it is read from left to right,
    or from right to left if ``backwards``."""

    def __init__(self, backwards: bool = False) -> None:
        self.backwards = backwards
        self.free: dict[int, list[int]] = defaultdict(list)
        self.reads: dict[int, tuple[frozenset[int], int]] = {}
        self.count = 0

    def state(self) -> int:
        self.count += 1
        return self.count - 1

    def add(self, pattern: str) -> tuple[int, int]:
        """The first and the last state of ``pattern``."""
        tokens = _TOKEN.findall(pattern)[::-1]
        tree = self._either(tokens)
        if tokens:
            raise ValueError(f"unexpected {tokens[-1]!r} in {pattern!r}")
        return self._build(tree)

    def _either(self, tokens: list[str]) -> tuple:
        options = [self._sequence(tokens)]
        while tokens and tokens[-1] == "|":
            tokens.pop()
            options.append(self._sequence(tokens))
        return "either", options

    def _sequence(self, tokens: list[str]) -> tuple:
        items = []
        while tokens and tokens[-1] not in "|)":
            token = tokens.pop()
            if token == "(":
                items.append(self._either(tokens))
                tokens.pop()
            elif token == "[":
                items.append(("read", self._set(tokens)))
            elif token in "?*+" or re.fullmatch(r"\{\d+,?\}", token):
                least = {"?": 0, "*": 0, "+": 1}.get(token) if len(token) == 1 else int(token.strip("{,}"))
                optional = ("either", [("sequence", []), items[-1]])
                more = [optional] if token == "?" else [("repeat", items[-1])] if token in "*+" or "," in token else []
                items[-1:] = [("sequence", [items[-1]] * least + more)]
            else:
                items.append(("read", frozenset([self._byte(token)])))
        return "sequence", items

    def _set(self, tokens: list[str]) -> frozenset[int]:
        found: set[int] = set()
        while (token := tokens.pop()) != "]":
            first = last = self._byte(token)
            if tokens[-1] == "-" and tokens[-2] != "]":
                tokens.pop()
                last = self._byte(tokens.pop())
            found.update(range(first, last + 1))
        return frozenset(found)

    @staticmethod
    def _byte(token: str) -> int:
        return int(token[2:], 16) if len(token) == 4 else ord(token[-1])

    def _build(self, tree: tuple) -> tuple[int, int]:
        kind, inner = tree
        first, last = self.state(), self.state()
        if kind == "read":
            self.reads[first] = inner, last
        elif kind == "either":
            for option in inner:
                a, b = self._build(option)
                self.free[first].append(a)
                self.free[b].append(last)
        elif kind == "repeat":
            a, b = self._build(inner)
            self.free[first] += [a, last]
            self.free[b] += [a, last]
        else:
            at = first
            for item in inner[::-1] if self.backwards else inner:
                a, b = self._build(item)
                self.free[at].append(a)
                at = b
            self.free[at].append(last)
        return first, last

    def closed(self, states: set[int]) -> frozenset[int]:
        """``states`` and all that are reached from them without reading."""
        found, todo = set(states), list(states)
        while todo:
            new = [s for s in self.free[todo.pop()] if s not in found]
            found.update(new)
            todo += new
        return frozenset(found)


def compile_rules(patterns: list[str], backwards: bool = False, anywhere: bool = False) -> tuple[list[int], int, dict[int, list[int]]]:
    """One automaton for all ``patterns``: steps, first matching state, matches.

    ``steps[state + byte]`` is the next state; reading begins in state 0. States
    from the first matching one on end a match of the patterns that ``matches``
    lists for them. With ``anywhere``, a match may begin at every byte, else at
    the first one only. State -1 leads nowhere.

    Sets of pattern states become states of the automaton, and those that no
    further text tells apart are then merged.
    """
    rules = _Steps(backwards)
    ends = {}
    firsts = set()
    for i, pattern in enumerate(patterns):
        first, last = rules.add(pattern)
        firsts.add(first)
        ends[last] = i
    start = rules.closed(firsts)
    numbers, rows, found = {start: 0}, [], [start]
    for states in found:
        # Bytes that the same pattern states read lead to the same next state.
        readers = defaultdict(list)
        for s in sorted(states & rules.reads.keys()):
            for byte in rules.reads[s][0]:
                readers[byte].append(rules.reads[s][1])
        nexts, row = {}, []
        for byte in range(256):
            to = tuple(readers.get(byte, ()))
            if to not in nexts:
                after = rules.closed(set(to)) | (start if anywhere else frozenset())
                if after and after not in numbers:
                    numbers[after] = len(found)
                    found.append(after)
                nexts[to] = numbers[after] if after else -1
            row.append(nexts[to])
        rows.append(row)

    matched = [tuple(sorted(ends[s] for s in states & ends.keys())) for states in found]
    group, count = matched, len(set(matched))
    while True:
        keys = [(group[i], tuple(group[n] if n >= 0 else None for n in row)) for i, row in enumerate(rows)]
        names = {key: n for n, key in enumerate(dict.fromkeys(keys))}
        group = [names[key] for key in keys]
        if len(names) == count:
            break
        count = len(names)
    one = {g: i for i, g in reversed(list(enumerate(group)))}
    # Matching states get the highest numbers, so one comparison finds them.
    order = sorted(one, key=lambda g: (one[g] != 0, bool(matched[one[g]])))
    if matched[0]:
        raise ValueError("a pattern matches the empty text")
    place = {g: n * 256 for n, g in enumerate(order)}
    steps = [place[group[n]] if n >= 0 else -1 for g in order for n in rows[one[g]]]
    matches = {place[g]: list(matched[one[g]]) for g in order if matched[one[g]]}
    return steps, min(matches, default=len(steps)), matches
