"""Secrets in text: known key formats, and literals that code or settings give to sensitive names.

Patterns find values right after words like "password" or "token", access keys and
long hexadecimal strings. Lexing adds what they miss. Lines that assign something are
read as source or configuration text (Python, Java, JavaScript, shell, JSON, YAML,
INI, XML elements) into pairs of name and literal. Adjoining and added literals count
as one, and a name that stands for a literal passes it on, also from further down. So
``part = "x7Qp"`` and ``DB_PWD = part + "99zt"`` give two spans. A pair is reported if
the name's sensitivity times the literal's likeness to a secret is high enough;
placeholders, references to the environment and plain words of settings are not.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Least score of an added literal.
SURE = 0.6

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# How surely a part of a name marks a secret. A key is one only beside one of the words after it.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "bearer": 0.9, "pass": 0.8, "auth": 0.7,
}
_KEY_OF = {"api", "access", "private", "secret", "signing", "encryption", "master", "client", "account", "auth"}
# Parts of names that hold something about a secret, not the secret.
_ABOUT = {"length", "min", "max", "policy", "hint", "field", "label", "name", "type", "url", "uri", "path", "file", "expiry", "expires", "count", "id"}
# Texts that stand where a secret will be filled in, and settings' own words.
_PLACEHOLDER = re.compile(
    r"(?i)change.?me|example|placeholder|dummy|your[-_ ]|redacted|x{4,}|\*{3,}|^<|^\$|^%|\{|^(?:none|null|true|false|string|required|optional|undefined|password|secret|token)$|^[a-z]+://|^[./~]"
)
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_TOKEN = re.compile(
    r"""(?P<text>"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|`[^`]*`)|(?P<inner>\\"[^"\\]*\\"|\\'[^'\\]*\\')|(?P<other>[=!<>]=|\+=|\\.)"""
    r"""|(?P<gives>:=|=>|=|:)|(?P<word>[^\s"'`\\=:+,;(){}\[\]<>!]+)|(?P<plus>\+)|(?P<opens>\()|(?P<ends>[,;){}<>!])"""
)
_ELEMENT = re.compile(r"<([A-Za-z_][A-Za-z0-9_.-]*)>([^<>\s]{6,})</")

Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    """Spans of the three patterns, by start and kind, without overlap within a kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def sensitivity(name: str) -> float:
    """How surely a variable or setting of this name holds a secret, from 0 to 1."""
    parts = [p.lower() for p in _PART.findall(name)]
    if not parts or parts[-1] in _ABOUT:
        return 0.0
    of_key = 0.9 if "key" in parts and _KEY_OF.intersection(parts) else 0.0
    return max(of_key, *(_SENSITIVE.get(p, 0.0) for p in parts))


def strength(literal: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1. Text without quotes needs digits, as prose has none."""
    if len(literal) < 6 or any(c.isspace() for c in literal) or _PLACEHOLDER.search(literal):
        return 0.0
    if not quoted and not (any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)):
        return 0.0
    shares = [n / len(literal) for n in Counter(literal).values()]
    return min(1.0, -sum(p * math.log2(p) for p in shares) / 2.5)


class _Part(NamedTuple):
    """A literal or a name, and where it stands."""

    text: str
    start: int
    end: int
    quoted: bool


@dataclass
class Assignment:
    """Names and what they are given: as written, and after looking up names that stand for literals."""

    names: list[str]
    parts: list[_Part] = field(default_factory=list)
    literals: dict[_Part, None] = field(default_factory=dict)


def _lines(text: str) -> Iterator[tuple[int, int]]:
    """Bounds of the lines that may assign something."""
    start = 0
    while start < len(text):
        end = text.find("\n", start)
        end = len(text) if end < 0 else end
        if text.find("=", start, end) >= 0 or text.find(":", start, end) >= 0:
            yield start, end
        start = end + 1


def assignments(text: str) -> list[Assignment]:
    """Everything that the text assigns, in order."""
    found: list[Assignment] = []
    for bounds in _lines(text):
        name, value, joined = "", None, False
        for token in _TOKEN.finditer(text, *bounds):
            kind = token.lastgroup
            if kind == "gives":
                earlier = value.names if value and value.parts else []  # a = b = "x", or a name with its type
                value = Assignment([*earlier, name]) if name else None
                if value:
                    found.append(value)
                name, joined = "", True
            elif kind in ("text", "inner", "word"):
                edge = ("word", "text", "inner").index(kind)
                start, end = token.start() + edge, token.end() - edge
                name = text[start:end]
                if value and (joined or edge):
                    value.parts.append(_Part(name, start, end, edge > 0))
                else:
                    value = None  # a second word: prose, or the next name
                joined = False
            elif kind == "plus":
                joined = True
            else:
                if kind == "opens" and value:
                    value.parts.clear()  # what a function returns is unknown
                value, name = None, ""
    known: dict[str, Assignment] = {}
    for _ in range(2):  # names may be used above the line that defines them
        for value in found:
            literals: dict[_Part, None] = {}
            for part in value.parts:
                meant = None if part.quoted else known.get(part.text)
                literals.update(meant.literals if meant and meant is not value else {part: None})
            value.literals = literals
            if literals:
                known.update(dict.fromkeys(value.names, value))
    return found


def assigned_spans(text: str) -> list[Span]:
    """Literals that sensitive names are given, directly or through other names."""
    found = set()
    for value in assignments(text):
        sensitive = max(map(sensitivity, value.names))
        if sensitive >= SURE and value.literals:
            whole, quoted = "".join(x.text for x in value.literals), any(x.quoted for x in value.literals)
            if sensitive * strength(whole, quoted) >= SURE:
                found.update((x.start, 0, x.end) for x in value.literals if x.text)
    if "</" in text:
        for m in _ELEMENT.finditer(text):
            if sensitivity(m[1]) * strength(m[2], True) >= SURE:
                found.add((m.start(2), 0, m.end(2)))
    return sorted(found)


def _apart(spans: list[Span], base: list[Span]) -> list[Span]:
    """The spans that overlap none of ``base``, which is in order."""
    starts, reach = [s[0] for s in base], list(accumulate((s[2] for s in base), max))
    return [s for s in spans if not (i := bisect_left(starts, s[2])) or reach[i - 1] <= s[0]]


def _find(texts: pa.Array) -> pa.Array:
    out = []
    for value in texts:
        text = value.as_py() or ""
        base = pattern_spans(text)
        spans = sorted([(*s, False) for s in base] + [(*s, True) for s in _apart(assigned_spans(text), base)])
        out.append([{"start": a, "kind": KINDS[k], "end": b, "added": new} for a, k, b, new in spans])
    kinds = {"start": pa.int32(), "kind": pa.string(), "end": pa.int32(), "added": pa.bool_()}
    return pa.array(out, pa.list_(pa.struct(list(kinds.items()))))


def secrets(text: Column | str) -> Column:
    """Spans (start, kind, end, added) of a text's secrets, by start and kind.

    Offsets count code points and ends are exclusive. ``added`` marks literals that only
    the assignments show; these do not overlap the others. A null or empty text has none.
    """
    return F.arrow_udf(_find, "array<struct<start:int,kind:string,end:int,added:boolean>>")(text)
