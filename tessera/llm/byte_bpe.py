"""Byte-level BPE encoding and decoding by merge replay.

The distinct pieces of many texts are encoded together. An inverted index holds,
for each merge, the places where its token pair stands in those pieces. Merges are
taken by rank, each at all its places at once; only the pairs next to a merged
one change, and they enter the index under their own merge. Documents are then
put together from their pieces' ids.

Ids travel as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tessera.llm.packed import Strings, in_slices, ship

#: Pieces of a text that are encoded apart.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a Python worker remembers.
REMEMBERED = 500_000

_SPLIT = regex.compile(PATTERN)
#: White space in front of a space: the pieces there depend on more than one unit.
_WIDE_SPACE = re.compile(r"\s ")
_NONE = np.int32(2**31 - 1)


class Vocabulary:
    """Tokens by rank, and for each pair of tokens the one that they merge to."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.rows = Strings.of([token for token, _ in sorted(ranks.items(), key=lambda item: item[1])])
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        keys = np.array(list(pairs), np.int64)
        order = np.argsort(keys)
        self.pairs, self.merged = keys[order], np.array(list(pairs.values()), np.int32)[order]
        #: Ids of the words met so far, each with a space in front.
        self.words: dict[str, bytes] = {}

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge; the largest integer where there is none."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and where each piece begins (with the end at last)."""
        ends = np.cumsum([len(p) for p in pieces])
        token = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[ends - 1] = n  # n: nothing follows
        before[np.concatenate(([0], ends[:-1]))] = -1
        merge = np.full(n + 1, _NONE)
        linked = np.flatnonzero(after < n)
        merge[linked] = self.merge_of(token[linked], token[linked + 1])

        index: dict[int, list[np.ndarray]] = {}

        def add(places: np.ndarray) -> None:
            found = merge[places]
            places, found = places[found != _NONE], found[found != _NONE]
            order = np.argsort(found, kind="stable")
            places, found = places[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for rank, a, b in zip(found[np.concatenate(([0], cuts))].tolist() if len(found) else (), [0, *cuts.tolist()], [*cuts.tolist(), len(found)], strict=False):
                if rank in index:
                    index[rank].append(places[a:b])
                else:
                    index[rank] = [places[a:b]]
                    heappush(waiting, rank)

        waiting: list[int] = []
        add(linked)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            places = index.pop(rank)
            at = places[0] if len(places) == 1 else np.unique(np.concatenate(places))
            at = at[merge[at] == rank]
            if not len(at):
                continue
            right = after[at]
            if (merge[right] == rank).any():  # overlapping pairs, as in "aaa": the left one goes first
                taken, used = [], -1
                for place, follower in zip(at.tolist(), right.tolist(), strict=True):
                    if place != used:
                        taken.append(place)
                        used = follower
                at = np.array(taken)
                right = after[at]
            token[at], token[right], merge[right] = rank, -1, _NONE
            beyond = after[right]
            after[at] = beyond
            inner = beyond < n
            before[beyond[inner]] = at[inner]
            merge[at] = _NONE
            changed = at[inner]
            merge[changed] = self.merge_of(token[changed], token[beyond[inner]])
            left = before[at]
            left = left[left >= 0]
            merge[left] = self.merge_of(token[left], token[after[left]])
            add(np.concatenate((changed, left)))
        kept = np.concatenate(([0], np.cumsum(token >= 0)))
        return token[token >= 0].astype("<u4"), kept[np.concatenate(([0], ends))]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each distinct word with a space in front."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = [w for w in words if w not in self.words]
        split = [[" " + w] if w.isalpha() else _SPLIT.findall(" " + w) for w in new]
        self.words.update(zip(new, self.encode_rows(split), strict=True))
        return list(map(self.words.__getitem__, words))

    def encode_rows(self, rows: list[list[str]]) -> list[bytes]:
        """Ids of each row of pieces; equal pieces are encoded once."""
        pieces = list(set().union(*rows))
        if not pieces:
            return [b""] * len(rows)
        ids, starts = self.encode_pieces([p.encode() for p in pieces])
        packed, edges = ids.tobytes(), (starts * 4).tolist()
        known = dict(zip(pieces, (packed[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)), strict=True))
        return [known[row[0]] if len(row) == 1 else b"".join([known[p] for p in row]) for row in rows]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text.

        A text is cut at its spaces; each word is split and encoded once, with the
        space before it. Where white space stands before a space the words' pieces
        would differ from the text's, so such a text is split whole.
        """
        plain = texts.to_pylist()
        wide = [_WIDE_SPACE.search(text) is not None for text in plain]
        # A text's first word has no space before it, so it is a unit of its own.
        heads = [_SPLIT.findall(text if w else text.partition(" ")[0]) for text, w in zip(plain, wide, strict=True)]
        words = pc.split_pattern(pc.if_else(pa.array(wide), "", texts), " ")
        units = words.flatten().dictionary_encode()
        unit, firsts = units.indices.to_numpy().astype(np.int64), words.offsets.to_numpy()
        unit[firsts[:-1]] = len(units.dictionary) + np.arange(len(plain))
        table = Strings.of(self.encode_words(units.dictionary.to_pylist()) + self.encode_rows(heads), 4)
        return table.join(unit, firsts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each row of ids stands for."""
        offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
        data = np.frombuffer(ids.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        return self.rows.join(data.view("<u4").astype(np.int64), (offsets - offsets[0]) // 4)


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


def encoder(spark: SparkSession, ranks_path: str):
    """A column function: text to its ids. A null text counts as empty and has none."""
    name = ship(spark, ranks_path)

    def encode(texts: pa.Array) -> pa.Array:
        return in_slices(texts, _vocabulary(name).encode)

    return F.arrow_udf(encode, "binary")


def decoder(spark: SparkSession, ranks_path: str):
    """A column function: ids to the bytes of the text they stand for."""
    name = ship(spark, ranks_path)

    def decode(ids: pa.Array) -> pa.Array:
        return in_slices(ids, _vocabulary(name).decode)

    return F.arrow_udf(decode, "binary")
