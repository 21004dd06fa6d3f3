"""Runs of repeating words: a phrase said over and over, found in time near linear in the text.

A run is a stretch of words with a smallest period q (words q apart are the same) that
cannot grow at either end. The suffix automaton of the words has a state for every
set of places where some phrases end, and its links form a tree in which the phrases
that end at a word lie on the path from that word's state to the root. Words are
taken in order. Each colours its path with its own number, so a stretch of the path
in one colour holds the phrases that last ended there. If the longest of them has L
words and ended p words ago, with p at most L, the last L + p words repeat with period
p, and reach as far back as they can. As long as the next word reports the same start and
period, the run goes on.

Like the accesses of a link-cut tree, a path changes colour in few stretches on average.
The tree is complete before the first access here, so fixed heavy paths with a stack of
coloured stretches each take the place of splay trees.

Most text is passed over first: in a run of ``TIMES`` periods and ``SHORTEST`` words,
any five words recur within a quarter of the text. Stretches without such a recurrence
hold no run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has at least this many periods and this many words.
TIMES, SHORTEST = 4, 6
_GRAM = 5  # words: the most that recur throughout the shortest runs of every period

Run = tuple[int, int, int]  # start, length, period


class _Automaton:
    """Suffix automaton of a sequence: length and link of every state, and the state of every prefix."""

    def __init__(self, words: list[int]):
        self.length, self.link, self.prefix = [0], [-1], []
        length, link, steps, last = self.length, self.link, [{}], 0
        for n, word in enumerate(words, 1):
            new = len(length)
            length.append(n)
            link.append(0)
            steps.append({})
            p = last
            while p >= 0 and word not in steps[p]:
                steps[p][word] = new
                p = link[p]
            if p >= 0:
                q = steps[p][word]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    copy = len(length)
                    length.append(length[p] + 1)
                    link.append(link[q])
                    steps.append(steps[q].copy())
                    link[new] = link[q] = copy
                    while p >= 0 and steps[p].get(word) == q:
                        steps[p][word] = copy
                        p = link[p]
            last = new
            self.prefix.append(new)

    def heavy_paths(self) -> list[int]:
        """For every state, the uppermost state of its heavy path."""
        length, link = self.length, self.link
        order = np.argsort(length, kind="stable").tolist()
        size, heavy = [1] * len(length), [0] * len(length)
        for v in reversed(order[1:]):
            up = link[v]
            size[up] += size[v]
            if not heavy[up] or size[v] > size[heavy[up]]:
                heavy[up] = v
        top = list(range(len(length)))
        for v in order[1:]:
            if heavy[link[v]] == v:
                top[v] = top[link[v]]
        return top


def runs_of(words: list[int], times: int = TIMES, shortest: int = SHORTEST) -> list[Run]:
    """All runs of a sequence with ``times`` (2 or more) periods and ``shortest`` elements or more."""
    automaton = _Automaton(words)
    length, link, top = automaton.length, automaton.link, automaton.heavy_paths()
    # Of every heavy path the coloured stretches, lowest first: length of the longest phrase, and where it last ended.
    stretches: list[list[tuple[int, int]]] = [[] for _ in length]
    ends: dict[tuple[int, int], int] = {}
    for now, state in enumerate(automaton.prefix):
        below = -1  # where the phrases just below this path last ended
        while state > 0:
            path, deepest = stretches[top[state]], length[state]
            above = path[-1][1] if path else -1
            while path:
                longest, then = path[-1]
                # Of phrases that last ended at one place only the longest counts; it may lie on the path below.
                if then != below:
                    period, size = now - then, min(longest, deepest)
                    if period <= size:
                        ends[now - size - period + 1, period] = now
                if longest <= deepest:
                    path.pop()
                if longest >= deepest:
                    break
            path.append((deepest, now))
            below, state = above, link[top[state]]
    return sorted(
        (start, end - start + 1, period) for (start, period), end in ends.items()
        if end - start + 1 >= max(shortest, times * period)
    )


def _recurring(words: np.ndarray) -> np.ndarray:
    """True for words that may be part of a run, as the five words from there on recur nearby."""
    n = len(words) - _GRAM + 1
    inside = np.zeros(max(len(words), 0), bool)
    if len(words) < SHORTEST:
        return inside
    grams = words[:n].copy()
    for i in range(1, _GRAM):
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams ^= words[i : n + i]
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    same &= np.diff(order) <= len(words) // TIMES
    found = np.zeros(n, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    steps = np.zeros(len(words) + 1, np.int32)
    np.add.at(steps, np.flatnonzero(found), 1)
    np.add.at(steps, np.flatnonzero(found) + _GRAM, -1)
    return np.cumsum(steps[:-1]) > 0


def find_runs(words: list[bytes]) -> list[Run]:
    """Runs of a text's words, by start and then period."""
    if len(words) < SHORTEST:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    edges = np.flatnonzero(np.diff(_recurring(hashes), prepend=False, append=False))
    found = []
    for start, end in edges.reshape(-1, 2).tolist():
        number: dict[bytes, int] = {}
        part = [number.setdefault(w, len(number)) for w in words[start:end]]
        found += [(start + s, length, period) for s, length, period in runs_of(part)]
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without repeats: each run keeps its first period, unless another run drops that too."""
    dropped = np.zeros(len(words) + 1, np.int32)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, d in zip(words, np.cumsum(dropped).tolist(), strict=False) if d == 0] if runs else words


def _runs_and_rest(texts: pa.Array) -> pa.Array:
    found, rest = [], []
    for text in texts:
        words = (text.as_py() or b"").split()  # bytes split at ASCII white space only
        runs = find_runs(words)
        found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
        rest.append(b" ".join(collapse(words, runs)))
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return pa.StructArray.from_arrays([pa.array(found, pa.list_(kind)), pa.array(rest, pa.binary())], ["runs", "collapsed"])


def periodic_runs(text: Column | str) -> Column:
    """Struct of a text's runs (start, length and period in words, by start and period) and ``collapsed``,
    the UTF-8 text without the repeats, words joined by single spaces.

    Words are separated by ASCII white space. A null or empty text has no runs and an
    empty ``collapsed``. Whole texts are searched, however long; a repeating stretch
    takes about a kilobyte of memory a word while it is searched.
    """
    find = F.arrow_udf(_runs_and_rest, "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:binary>")
    return find((F.col(text) if isinstance(text, str) else text).cast("binary"))


def longest_run(runs: Column) -> Column:
    """The run of greatest length (then smallest start, then smallest period), or null."""
    ranked = F.transform(runs, lambda r: F.struct(-r["length"], r["start"], r["period"], r.alias("run")))
    return F.array_min(ranked)["run"]
