"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, payment cards and phone numbers. The field
then labels every mention: an address, or a number, also one written in groups. Its
potentials link a mention to the next one and, however far apart, to the last that
names the same digits or mailbox; loopy message passing over these links makes the
labels of a document agree. So a number that is written in full once is also found
where it lacks its prefix or is grouped in another way. Mentions that the field is sure
of and no pattern matched are added as spans.

The field learns its weights by pseudo-likelihood from a bounded sample of mentions.
What the patterns find are its labels. As they say nothing of forms that they miss,
each training document also gets second mentions in such forms, labelled like the first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import hashed_sample

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field learns from, rounds of message passing, least probability of an added span.
SAMPLE, ROUNDS, SURE = 3000, 8, 0.95
#: Mentions a document, drawn from its whole text, that the field learns from at most; scoring has no such bound.
SAMPLE_MENTIONS = 100

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_NUMBER = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_MENTION = re.compile(r"[^\s@]*@\S*|(?<![\w+])\+?\(?[0-9](?:[ ().\-/]{0,2}[0-9])*+(?!\w)")
_GROUP = re.compile(r"\S+")
_EDGES = "\"'()[]{}<>,;:.!?|*&%$#="

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, leftmost first and without overlap within a kind."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:  # an address is found from its at sign, so long words cost no more than their length
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    if not _NUMBER.search(text):
        return found
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            parts = list(_NUMBER.finditer(text, run.start(), run.end()))
            for i in range(0, len(parts) - 3, 4):
                values = [p[0].lstrip("0") for p in parts[i : i + 4]]
                if all(len(v) <= 3 and int(v or 0) <= 255 for v in values):
                    found.append((parts[i].start(), 1, parts[i + 3].end()))
    for run in _CARD.finditer(text):
        if run.end() - run.start() >= 12:
            digits = _NOT_DIGIT.sub("", run[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((run.start(), 2, run.end()))
    for run in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", run[0])) <= 15:
            found.append((run.start(), 3, run.end()))
    return sorted(found)


def _features(word: str) -> list[float]:
    digits = sum(c in "0123456789" for c in word)
    dots, letters = word.count("."), any(c.isalpha() for c in word)
    return [
        1.0, "@" in word, "@" in word and dots > 0, word.startswith("+"), letters, dots == 3 and not letters, dots > 0,
        "-" in word, digits == 0, 1 <= digits <= 2, digits == 3, 4 <= digits <= 6, 7 <= digits <= 8, 9 <= digits <= 11, 12 <= digits <= 19,
        digits > 19, digits == len(word), "=" in word,
    ]


def _mentions(text: str) -> Iterator[tuple[int, str]]:
    """Addresses and numbers of a text with their starts. Short groups of digits in a row are one number."""
    for match in _MENTION.finditer(text):
        bounds: list[list[int]] = []
        after_long = True
        for group in _GROUP.finditer(text, *match.span()):
            long = "@" in match[0] or len(_NOT_DIGIT.sub("", group[0])) >= 8
            if long or after_long:
                bounds.append([*group.span()])
            bounds[-1][1], after_long = group.end(), long
        for start, end in bounds:
            raw = text[start:end]
            if word := raw.strip(_EDGES):
                yield start + len(raw) - len(raw.lstrip(_EDGES)), word


def _named(word: str) -> str:
    """What a mention names, however it is written: the mailbox, the four parts of an IP address, or a number's last digits."""
    if "@" in word:
        return word.split("@")[0].lower() + "@"
    parts = _NUMBER.findall(word)
    digits = "".join(parts)
    return ".".join(parts) if len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts) else digits[-7:] if len(digits) >= 7 else word


def _restated(word: str, kind: int) -> str:
    """A second mention of the same thing in a form that the patterns miss; which one, its digits say."""
    digits = _NOT_DIGIT.sub("", word)
    way = int(digits[-5:] or 0)
    if KINDS[kind] == "email":
        return word.split(".", word.count(".", 0, word.index("@")) + 1)[0] if "." in word[word.index("@") :] else ""
    if KINDS[kind] == "ip":
        return "-".join(_NUMBER.findall(word))
    if KINDS[kind] == "card":
        return "./"[way % 2].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    dialled = (digits, "00" + digits, "0" + digits[2:], "0" + digits)[way % 4]  # abroad, at home, and as often mistaken
    return ("", " ", "-", ".", "")[way % 5].join(dialled[i : i + 3] for i in range(0, len(dialled), 3))


class _Graph:
    """Mentions of many documents, and the links between them.

    Documents without a span are left out unless ``every``, as nothing in them can be named again.
    """

    def __init__(self, texts: list[str], spans: list[list[Span]], every: bool = False):
        self.row, self.start, self.end, self.label = [], [], [], []
        features, chain, skip = [], [], []
        for row, (text, base) in enumerate(zip(texts, spans, strict=True)):
            if not base and not every:
                continue
            last_end, last, seen, at = -2, -1, {}, 0
            base = sorted(base, key=lambda s: s[2])
            for start, word in _mentions(text):
                end, here = start + len(word), len(self.row)
                while at < len(base) and base[at][2] <= start:
                    at += 1
                self.label.append(next((kind + 1 for a, kind, b in base[at : at + 4] if a < end and b > start), 0))
                self.row.append(row)
                self.start.append(start)
                self.end.append(end)
                features.append(_features(word))
                if start <= last_end + 1:
                    chain.append((last, here))
                if (key := _named(word)) in seen:
                    skip.append((seen[key], here))
                seen[key] = here
                last_end, last = end, here
        self.features = np.array(features, float).reshape(-1, len(_features("0")))
        self.chain, self.skip = (np.array(x, int).reshape(-1, 2) for x in (chain, skip))

    def around(self) -> np.ndarray:
        """How many linked mentions of each mention have each label, for both kinds of links."""
        truth, found = np.eye(len(KINDS) + 1)[np.array(self.label, int)], []
        for links in (self.chain, self.skip):
            seen = np.zeros_like(truth)
            np.add.at(seen, links[:, 0], truth[links[:, 1]])
            np.add.at(seen, links[:, 1], truth[links[:, 0]])
            found.append(seen)
        return np.concatenate(found, 1)


@dataclass(frozen=True)
class SkipChainField:
    """Weights of the mentions' features, of neighbours' labels and of distant like mentions' labels."""

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, graph: _Graph) -> np.ndarray:
        """Probability of each label of each mention after message passing; base labels are given."""
        own = graph.features @ self.features
        label = np.array(graph.label, int)
        given = label > 0
        own[given] = -30.0
        own[given, label[given]] = 0.0
        links = np.concatenate((graph.chain, graph.skip))
        weight = np.concatenate((np.repeat(self.chain[None], len(graph.chain), 0), np.repeat(self.skip[None], len(graph.skip), 0)))
        source, target = np.concatenate((links, links[:, ::-1])).T
        weight = np.concatenate((weight, weight.transpose(0, 2, 1)))
        back = np.roll(np.arange(len(source)), len(links))
        message = np.zeros((len(source), own.shape[1]))
        belief = own
        for _ in range(ROUNDS if len(links) else 0):
            sent = (belief[source] - message[back])[:, :, None] + weight
            top = sent.max(1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
            message = 0.5 * message + 0.5 * (new - new.max(1, keepdims=True))  # damped, as links form loops
            belief = own.copy()
            np.add.at(belief, target, message)
        p = np.exp(belief - belief.max(1, keepdims=True)) if len(belief) else belief
        return p / p.sum(1, keepdims=True)

    def finder(self):
        """A column function: text to its spans (start, kind, end, added), in order of start and kind.

        Offsets count code points and ends are exclusive. A null text has none.
        """

        def find(texts: pa.Array) -> pa.Array:
            out = []
            for at in range(0, len(texts), 1000):
                rows = [x or "" for x in texts.slice(at, 1000).to_pylist()]
                base = [pattern_spans(text) for text in rows]
                for found, more in zip(base, self.added(rows, base), strict=True):
                    spans = sorted([(*s, False) for s in found] + [(*s, True) for s in more])
                    out.append([{"start": a, "kind": KINDS[k], "end": b, "added": new} for a, k, b, new in spans])
            return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("added", pa.bool_())])))

        return F.arrow_udf(find, "array<struct<start:int,kind:string,end:int,added:boolean>>")

    def added(self, texts: list[str], base: list[list[Span]]) -> list[list[Span]]:
        """Mentions that the field is sure of and no pattern matched; neighbours of one kind make one span."""
        graph, out = _Graph(texts, base), [[] for _ in texts]
        if not graph.row:
            return out
        p = self.probabilities(graph)
        best = p[:, 1:].argmax(1) + 1
        sure = (np.array(graph.label) == 0) & (p[np.arange(len(p)), best] >= SURE)
        joined = {b for a, b in graph.chain.tolist() if sure[a] and sure[b] and best[a] == best[b]}
        for i in np.flatnonzero(sure).tolist():
            spans = out[graph.row[i]]
            start = spans.pop()[0] if i in joined else graph.start[i]
            spans.append((start, int(best[i]) - 1, graph.end[i]))
        return out


def _examples(texts: pa.Array) -> pa.Array:
    """Training rows of each text, restated mentions included: label, features and labels around, in one list."""
    out = []
    for value in texts:
        text = value.as_py() or ""
        base = pattern_spans(text)
        extended, labelled = text, list(base)
        for start, kind, end in base:
            again = _restated(text[start:end], kind)
            if again and not pattern_spans(again):
                labelled.append((len(extended) + 2, kind, len(extended) + 2 + len(again)))
                extended += "\n\n" + again
        graph = _Graph([extended], [labelled], every=True)
        rows = np.column_stack((graph.label, graph.features, graph.around())) if graph.row else np.zeros((0, 1))
        if len(rows) > SAMPLE_MENTIONS:
            rows = rows[np.random.default_rng(len(text)).choice(len(rows), SAMPLE_MENTIONS, replace=False)]
        out.append(rows.astype(np.float32).tolist())
    return pa.array(out, pa.list_(pa.list_(pa.float32())))


def train_field(docs: DataFrame, text: str = "text", steps: int = 5000, rate: float = 0.3) -> SkipChainField:
    """Fit the field on mentions of up to ``SAMPLE`` documents in which a pattern may match.

    Each mention's label is predicted from its features and from the labels of the
    mentions it is linked to, which is the pseudo-likelihood of the field.
    """
    likely = docs.where(F.col(text).rlike(r"@|[0-9]{3}")).select("doc_id", F.col(text).alias("text"))
    examples = F.arrow_udf(_examples, "array<array<float>>")
    rows = hashed_sample(likely, "doc_id", SAMPLE).select(F.explode(examples("text")).alias("row")).groupBy("row").count().toPandas()
    labels, n = len(KINDS) + 1, len(_features("0"))
    values = np.array(rows["row"].tolist(), float).reshape(len(rows), 1 + n + 2 * labels)  # mentions differ in few ways
    share = rows["count"].to_numpy()[:, None] / max(1, rows["count"].sum())
    x, truth = values[:, 1:], np.eye(labels)[values[:, 0].astype(int)]
    weight = np.zeros((x.shape[1], labels))
    pace = np.zeros_like(weight)
    for _ in range(steps if len(x) else 0):
        p = np.exp((z := x @ weight) - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        pace = 0.95 * pace + x.T @ (share * (truth - p)) - 1e-5 * weight  # momentum, as some kinds are rare
        weight += rate * pace
    chain, skip = weight[n : n + labels], weight[n + labels :]
    return SkipChainField(weight[:n], (chain + chain.T) / 2, (skip + skip.T) / 2)


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
