"""Corpus jobs over tables made up for the tests, against plain recounts of what they promise.

The tables have over a thousand rows, with copies, near copies, nulls and a source with a third of the rows.
"""

import base64
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from tessera.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "the of and to in is was for that with river stone cloud paper window garden music letter winter market".split()
GERMAN = "der die und das nicht mit sich auf für ist im dem werden eine schön straße fluss stein papier fenster".split()


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def crc(number: int) -> int:
    return zlib.crc32(str(number).encode())


def made_up_documents() -> list[tuple]:
    r, docs = random.Random(12), []
    for i in range(1200):
        words = [f"{r.choice(GERMAN if i % 4 == 1 else WORDS)}{r.choice(['', '', r.randrange(30)])}" for _ in range(r.randrange(1, 60))]
        text = " ".join(words)
        if i % 3 == 0 and i > 30:
            text = docs[r.randrange(30)][1] or ""  # copies
        elif i % 7 == 0 and i > 30:
            text = (docs[r.randrange(30)][1] or "") + r.choice([" end", "\tEND ", " more words here"])  # near copies
        if i % 10 == 3:
            text = text.upper() + " !!! CLICK $$$"
        text = {5: None, 6: "", 7: " \n\t", 8: "12 !?", 9: "a b  c"}.get(i, text)
        source = None if i % 50 == 0 else "web" if i % 3 == 0 else r.choice(["books", "Zeitung", "forum"])
        docs.append((r.choice([1, 7]) * 10_000 + i, text, source, "de" if i % 4 == 1 else "en"))
    return docs


@pytest.fixture(scope="module")
def docs():
    return made_up_documents()


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string").repartition(5).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("CLICK" not in (text or ""))) for i, text, _, _ in docs]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    pages = [(i, f"http://a/{i}", text) for i, text, _, _ in docs]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows_by_id(df, id_col: str = "doc_id") -> dict[int, dict]:
    rows = [r.asDict() for r in df.collect()]
    found = {r.pop(id_col): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_duplicates(spark, docs, folder):
    groups: dict[str, list[int]] = {}
    for i, text, _, _ in docs:
        groups.setdefault(text or "", []).append(i)
    assert rows_by_id(queries.exact_duplicates(spark, folder)) == {
        i: {"keep_id": max(ids), "group_size": len(ids), "kept": i == max(ids), "text_sha256": sha(text)}
        for text, ids in groups.items() for i in ids
    }


def test_source_mix(spark, docs, folder):
    sizes = {i: len(WORD.findall(text or "")) for i, text, _, _ in docs}
    of_source: dict[str | None, int] = {}
    for i, _, source, _ in docs:
        of_source[source] = of_source.get(source, 0) + sizes[i]
    names = sorted(of_source, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(names)
    while free:  # share by weight, fix the sources above their limit, share again
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * of_source[s]}
        target |= {s: 2 * of_source[s] if over else level * weight[s] for s in over or free}
        left, free = left - sum(target[s] for s in over), free - over if over else set()
    got = rows_by_id(queries.source_mix(spark, folder))
    taken = dict.fromkeys(names, 0)
    for i, _, source, _ in docs:
        row = got[i]
        assert (row["size"], row["source_size"]) == (sizes[i], of_source[source]) and 0 <= row["taken"] <= 2 * sizes[i]
        assert row["target"] == pytest.approx(target[source])
        taken[source] += row["taken"]
    assert len(got) == len(docs) and all(abs(taken[s] - target[s]) <= 2 for s in names), (taken, target)
    assert rows_by_id(queries.source_mix(spark, folder)) == got


def test_document_quality(spark, docs, folder):
    got = rows_by_id(queries.document_quality(spark, folder))
    assert set(got) == {d[0] for d in docs}
    assert all(r["held_out"] == (crc(i) % 3 == 1) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for i, r in got.items())
    right = [got[i]["predicted"] == ("CLICK" not in (text or "")) for i, text, _, _ in docs if got[i]["held_out"]]
    assert np.mean(right) > 0.97


def test_document_language(spark, docs, folder):
    got = rows_by_id(queries.document_language(spark, folder))
    assert set(got) == {d[0] for d in docs}
    assert all(r["held_out"] == (crc(i) % 4 == 2) and 0 <= r["score"] <= 1 for i, r in got.items())
    assert all((got[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")) for i, text, _, _ in docs)
    own = {i for k, (i, text, _, _) in enumerate(docs) if k % 3 and k % 7 and len(text or "") > 60}  # copies have their first text's language
    assert np.mean([got[i]["lang_pred"] == lang for i, _, _, lang in docs if i in own and got[i]["held_out"]]) > 0.95


def test_near_duplicates(spark, docs, folder):
    sets: dict[int, frozenset] = {}
    for i, text, _, _ in docs:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORD.findall(text or "")]
        sets[i] = frozenset(tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))) if w else frozenset()
    members: dict[frozenset, list[int]] = {}
    for i, shingles in sets.items():
        members.setdefault(shingles or frozenset([i]), []).append(i)
    group = {s: min(ids) for s, ids in members.items()}
    for a, b in itertools.combinations(members, 2):
        if 100 * len(a & b) >= 85 * len(a | b) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {s: low if g == high else g for s, g in group.items()}
    assert rows_by_id(queries.near_duplicates(spark, folder)) == {
        i: {"n_shingles": len(s), "component_id": group[s or frozenset([i])], "kept": i == group[s or frozenset([i])]} for i, s in sets.items()
    }


def test_web_archive_round_trip(spark, docs, folder):
    winner: dict[str, int] = {}
    for i, text, _, _ in docs:
        winner[text or ""] = max(i, winner.get(text or "", i))
    got = rows_by_id(queries.web_archive_round_trip(spark, folder), "page_id")
    for i, text, _, _ in docs:
        payload, first = (text or "").encode(), winner[text or ""]
        want = {
            "payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if i == first else "revisit", "refers_to": None if i == first else first,
        }
        assert {k: got[i][k] for k in want} == want
    assert len(got) == len(docs)


def test_byte_bpe_round_trip(spark, docs, folder):
    import tiktoken

    from tessera.llm.byte_bpe import PATTERN

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: plain.encode_ordinary(text or "") for i, text, _, _ in docs}
    assert rows_by_id(queries.byte_bpe_round_trip(spark, folder)) == {
        i: {"n_tokens": len(ids[i]), "ids_sha256": sha(np.array(ids[i], "<u4").tobytes()), "decoded_sha256": sha(text or "")} for i, text, _, _ in docs
    }


def test_token_id_files(spark, docs, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    want, start = {}, 0
    for i, text, _, _ in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[i] = {"start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(np.array(ids, "<u4").tobytes())}
        start += len(ids)
    assert rows_by_id(queries.token_id_files(spark, folder)) == want


def test_near_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(700, 64))
    near = base[:300] + 0.2 * rng.normal(size=(300, 64))
    vectors = np.concatenate((base, near, base[:100], base[0] + 0.15 * rng.normal(size=(150, 64))))
    ids = rng.permutation(5000)[: len(vectors)]
    rows = [(int(i), v) for i, v in zip(ids, vectors.tolist(), strict=True)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    component = ids.copy()
    while True:
        smaller = np.where(linked, component, ids.max() + 1).min(1)
        if (smaller == component).all():
            break
        component = smaller
    got = rows_by_id(queries.near_duplicate_vectors(spark, str(tmp_path)), "vec_id")
    assert got == {
        int(i): {"n_links": int(linked[k].sum()) - 1, "component_id": int(component[k]), "kept": bool(component[k] == i)} for k, i in enumerate(ids)
    }
