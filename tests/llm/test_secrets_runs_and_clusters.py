"""Secrets, repeating phrases and k-means, against plain computations on rows made up for the tests."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import centroids, periodic_runs, queries
from tessera.llm.secrets import KINDS, assigned_spans, pattern_spans, secrets, sensitivity

# Names and values invented for these tests; none is a real credential.
ASSIGNED = {
    'part = "x7Qp"\nDB_PWD = part + "99zt"': ["x7Qp", "99zt"],
    'privateKey = key0\nkey0 = "Zx81kkPq0"': ["Zx81kkPq0"],
    'const clientKey: string = "9fK2lmQ7zz";': ["9fK2lmQ7zz"],
    "DB_PASS=hunter22x\n": ["hunter22x"],
    "<pwd>9fK2lmQ7zz</pwd>": ["9fK2lmQ7zz"],
    '{"credentials": "u8Yh2mmQ1", "user": "b0bb0bb0b"}': ["u8Yh2mmQ1"],
    r'"{\"credentials\": \"u8Yh2mmQ1\"}"': [],
    r'x = {\"credentials\": \"u8Yh2mmQ1\"}': ["u8Yh2mmQ1"],
    'cfg["db_pwd"] = "8sjdYYw2k"': ["8sjdYYw2k"],
    'pass = getenv("DB_PASSWORD1")': [],
    'pwd = "changeme123"': [],
    'auth_token_length = "1234abcd5"': [],
    'if pwd == "abcdef12":': [],
    "a pass: we crossed it on foot, with credentials: none": [],
    'pwd = pwd\npwd = "a" + pwd': [],
}


@pytest.mark.parametrize("text", ASSIGNED)
def test_literals_of_sensitive_names(text):
    assert [text[a:b] for a, _, b in assigned_spans(text)] == ASSIGNED[text]


def plain_spans(text):
    """The three patterns as they are defined, without any shortcut."""
    name = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_patterns_equal_their_definition():
    r = random.Random(3)
    pieces = ["token", "PassWord", "api_key", "apiKEY", "secret", "toKen", "paſswd", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f", "x", "é", "\n", "abc.def", "漢"]
    for _ in range(20_000):
        text = "".join(r.choices(pieces, k=r.randrange(14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_secrets_of_rows(spark):
    text = 'é db_pwd = "8sjdYYw2k" then token: abcdef1 and AKIA' + "Z" * 16
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, '\\"' * 50_000 + "=" + "a" * 300_000), (4, text)], "doc_id long, text string")
    got = rows.select("doc_id", secrets("text").alias("s")).collect()
    found = [(x["kind"], text[x["start"] : x["end"]], x["added"]) for x in got[0]["s"]]
    assert found == [("assign", "8sjdYYw2k", True), ("assign", "token: abcdef1", False), ("access", "AKIA" + "Z" * 16, False)]
    assert [len(r["s"]) for r in got] == [3, 0, 0, 1, 3]  # the long row of letters is one hexadecimal string
    assert rows.limit(0).select(secrets("text")).count() == 0 and KINDS[0] == "assign"
    assert sensitivity("APIKey") == 0.9 and sensitivity("monkey") == 0


def plain_runs(words, times=4, shortest=6):
    found = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(shortest, times * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    r = random.Random(1)
    for _ in range(4000):
        n, letters, period = r.randrange(70), r.randrange(1, 5), r.randrange(1, 9)
        words = [b"%d" % r.randrange(letters) for _ in range(n)]
        if n and r.random() < 0.5:
            start = r.randrange(n)
            words = words[:start] + [words[start + i % min(period, n - start)] for i in range(n - start)]
        runs = plain_runs(words)
        assert periodic_runs.find_runs(words) == runs
        assert periodic_runs.runs_of([int(w) for w in words], 2, 2) == plain_runs(words, 2, 2)
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        assert periodic_runs.collapse(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_repeated_phrases_of_rows(spark):
    chorus = " ".join(f"w{i % 7}" for i in range(40))
    texts = ["intro " + chorus + " end", None, "", "a a\ta\na a a", "a a a a a", " ".join(f"v{i}" for i in range(100_000)), "x y " * 30_000]
    rows = queries.repeated_phrases(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (1, 1, 39, 7, 5571), (0, *[None] * 4), (0, *[None] * 4), (1, 0, 6, 1, 6000), (0, *[None] * 4), (0, *[None] * 4), (1, 0, 60_000, 2, 30_000_000),
    ]
    rest = ["intro w0 w1 w2 w3 w4 w5 w6 w4 end", "", "", "a", "a a a a a", texts[5], "x y"]
    assert [r.collapsed_sha256 for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in rest]
    assert rows[0].runs_sha256 == hashlib.sha256(b"1,39,7\n").hexdigest()


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int):
    points = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centres = [points[i] for i in first]
    for last in [False] * rounds + [True]:
        found = {i: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), j) for j, c in enumerate(centres)) for i, p in points.items()}
        if last:
            return {i: (j, d) for i, (d, j) in found.items()}, centres
        for j in range(len(centres)):
            mine = [points[i] for i in points if found[i][1] == j]
            centres[j] = [sum(c) // len(mine) for c in zip(*mine, strict=True)] if mine else centres[j]


@pytest.mark.parametrize("k, spread", [(20, 0.05), (20, 0.004), (3, 0.2), (700, 0.2)])
def test_clusters_equal_brute_force(spark, k, spread):
    rng = np.random.default_rng(k)
    vectors = {i: v.tolist() for i, v in enumerate(np.repeat(rng.normal(size=(30, 5)), 20, 0) * 0.3 + spread * rng.normal(size=(600, 5)))}
    vectors |= {600 + i: [0.25] * 5 for i in range(30)}  # copies, and ties between centroids that start as copies
    odd = [(900, None), (901, [1.0] * 4), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("cluster", F.lit("own")).repartition(3)
    found, centres = centroids.cluster_vectors(rows, k=k, dims=5, rounds=4)
    expected, plain = plain_clusters(vectors, k, 4)
    got = {r.id: r for r in found.collect()}
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == expected and centres.tolist() == plain
    inertia = sum(d for _, d in expected.values())
    assert all(r.inertia == inertia and r.cluster_inertia == sum(d for j, d in expected.values() if j == r.cluster) for r in got.values())


def test_clusters_of_nothing(spark):
    found, centres = centroids.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert found.collect() == [] and len(centres) == 0


def test_bounds_spare_distances():
    rng = np.random.default_rng(1)
    points = np.floor(np.repeat(rng.normal(size=(64, 8)) * 2000, 50, 0) + 20 * rng.normal(size=(3200, 8)))
    history, known, measured = [points[::50].copy()], centroids._Bounds.unknown(len(points), 8), []
    for _ in range(5):
        measured.append(centroids._History(history).nearest(points, known))
        sums = np.array([points[known.cluster == j].mean(0) for j in range(64)])
        history.append(np.floor(sums))
    assert measured[0] >= 3200 * 64 and max(measured[2:]) < measured[0] / 10
