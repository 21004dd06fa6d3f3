"""Corpus operators on small tables made up for the tests, with nulls, ties, repeats and long texts."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_copies, mixing, near_copies, near_vectors, quality
from tessera.llm.archives import read_archives, write_archives
from tessera.llm.byte_bpe import PATTERN, Vocabulary
from tessera.llm.components import connected_components
from tessera.llm.language import train_languages
from tessera.llm.near_vectors import near_vector_groups
from tessera.llm.packed import in_slices
from tessera.llm.personal_data import KINDS, pattern_spans, train_field
from tessera.llm.storage import stored
from tessera.llm.token_store import WordEncoder, code_lengths, pack, read_token_ids, unpack, write_token_ids
from tessera.session import session_conf

DOCS = "doc_id long, text string, lang string, source string, kept string"
WORDS = "the of and to in is was for that with river stone cloud paper window garden music letter winter market".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, "own column") for i, t, s in rows], DOCS)


def test_exact_copies(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (3, "A", "x"), (4, None, "x"), (5, "", "x"), (5, "", "x"), (None, "b", "x"), (6, "c" * 300_000, None)]
    for keep, best in (("smallest", {"a": 1, "": 4}), ("largest", {"a": 2, "": 5})):
        got = exact_copies.mark_copies(table(spark, rows), keep=keep).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r[exact_copies.KEEP_ID] == best.get(r["text"] or "", r["doc_id"]), r
    kept = exact_copies.drop_copies(table(spark, rows))
    assert kept.count() == 5 and kept.columns[-1] == "kept"
    assert exact_copies.drop_copies(table(spark, [])).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(i, prose(i, i % 50), s) for i, s in enumerate(random.Random(1).choices(["a", "b", "c", None], [20, 5, 5, 1], k=800))]
    mixed = mixing.mix_sources(table(spark, rows + [(3, None, "a")]).withColumn(mixing.SIZE, mixing.word_count("text")))
    got = mixed.groupBy("source").agg(F.sum(mixing.TAKEN), F.first(mixing.TARGET), F.first(mixing.SOURCE_SIZE), F.max(F.col(mixing.TAKEN) > 2 * F.col(mixing.SIZE))).collect()
    total = sum(r[3] for r in got)
    assert sum(r[2] for r in got) == pytest.approx(1.5 * total)
    assert all(abs(r[1] - r[2]) <= 4 and r[2] <= 2 * r[3] and not r[4] for r in got)
    assert mixing.mixed_documents(table(spark, [])).count() == 0


def test_mix_reaches_targets_of_tiny_sources(spark):
    sizes = {"huge": [1_000_000] * 1200, "small": [500] * 80, "tiny": [311] * 4, "word": [1]}
    rows = [(i, s, n) for i, (s, n) in enumerate((s, n) for s, all_of_it in sizes.items() for n in all_of_it)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, f"doc_id long, source string, {mixing.SIZE} long"))
    got = mixed.groupBy("source").agg(F.sum(mixing.TAKEN), F.first(mixing.TARGET)).collect()
    assert len(got) == 4 and all(taken == pytest.approx(target, rel=0.01) for _, taken, target in got), got


def test_mixed_documents_reach_targets(spark):
    r = random.Random(2)
    docs = table(spark, [(i, prose(i, r.randrange(1, 900)), "abcdef"[i % 6] if i % 9 else None) for i in range(400)])
    words = mixing.word_count("text")
    targets = mixing.mix_sources(docs.withColumn(mixing.SIZE, words)).groupBy("source").agg(F.first(mixing.TARGET), F.max(mixing.SIZE)).collect()
    got = dict(mixing.mixed_documents(docs).groupBy("source").agg(F.sum(words)).collect())
    assert all(abs(got[s] - target) <= longest / 2 + 4 for s, target, longest in targets), (got, targets)


def test_components(spark):
    r = random.Random(5)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(60)]
    smallest = {n: n for link in links for n in link}
    for _ in range(100):
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "test").collect())
    assert got == {n: c for n, c in smallest.items() if n in got} and all(a == b or (a in got and b in got) for a, b in links)


def test_components_of_a_long_chain(spark, monkeypatch):
    from tessera.llm import components

    written = []
    monkeypatch.setattr(components, "stored", lambda df, job: written.append(job) or stored(df, job))
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 300)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long"), "test").collect())
    assert got == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(300)}
    assert len(written) < 40  # two tables a round


@pytest.mark.parametrize("block, shingles", [(512, 4_000_000), (512, 150), (2, 4_000_000)])
def test_near_copies_match_brute_force(spark, monkeypatch, block, shingles):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "SHINGLES", shingles)
    r, texts = random.Random(2), []
    for i in range(25):
        base = prose(i, 60).split()
        for _ in range(6):
            texts.append(" ".join(w if r.random() > 0.02 else "new" for w in base))
    texts += ["", None, "two words", "Two WORDS", "one", prose(99, 60_000)]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    docs = table(spark, [(i, t, "x") for i, t in enumerate(texts)])
    got = {r["id"]: (r["n_shingles"], r["component"]) for r in near_copies.near_copy_groups(docs, words=3, threshold=0.85).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_quality_and_language_on_held_out_rows(spark):
    rows = [(i, prose(i, 30) if i % 3 else " ".join(w + "!!" for w in prose(i, 30).upper().split()), "x") for i in range(300)]
    docs, labels = table(spark, rows), spark.range(300).selectExpr("id as doc_id", "cast(id % 3 > 0 as int) as quality")
    model = quality.train_quality(quality.labelled_sample(docs.where("doc_id < 200"), labels, "quality"))
    assert {r["doc_id"] % 3 > 0 for r in quality.keep_good(docs.where("doc_id >= 200"), model).collect()} == {True}
    assert 0 <= docs.limit(1).select(model.scorer()(F.lit(None).cast("string"))).first()[0] <= 1

    german = "der die und das nicht mit sich auf für ist im dem werden eine schön straße".split()
    texts = [(i, " ".join(random.Random(i).choices(german if i % 2 else WORDS, k=30)), "de" if i % 2 else "en") for i in range(100)]
    data = spark.createDataFrame(texts + [(200, None, "en"), (201, "12 !?", "en")], "doc_id long, text string, lang string")
    identify = train_languages(data.where("doc_id < 60")).identifier()
    got = data.where("doc_id >= 60").select("lang", "doc_id", identify("text")["lang"].alias("found")).collect()
    assert all(r["found"] == ("und" if r["doc_id"] >= 200 else r["lang"]) for r in got)


def test_byte_bpe_equals_tiktoken():
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    r, vocabulary = random.Random(4), Vocabulary(path)
    texts = ["", " ", "aaaaaaa", "a  b \n c", "x" * 5000] + ["".join(r.choices("aabcde  \n\t'st THé漢😀12-_.", k=r.randrange(60))) for _ in range(4000)]
    ids = in_slices(pa.array(texts), vocabulary.encode)
    assert ids.to_pylist() == [np.array(reference.encode_ordinary(t), "<u4").tobytes() for t in texts]
    assert [x.decode() for x in in_slices(ids, vocabulary.decode).to_pylist()] == texts


def test_archives_round_trip(spark):
    html = ["<p>same</p>", "<p>same</p>", None, "", "\r\n\r\nWARC/1.1", "é" * 100_000, "<p>own</p>"]
    pages = spark.createDataFrame([(i, None if i == 6 else f"http://a/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in read_archives(*write_archives(pages)).collect()}
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {0: 1, 2: 3}
    assert all(r["payload"] is None or r["payload"].decode() == (html[i] or "") for i, r in got.items()) and len(got) == 7
    assert read_archives(*write_archives(pages.limit(0))).count() == 0


def test_personal_data(spark):
    # Addresses and numbers made up for this test.
    text = "mail a.b@c.example.org or x@y, call +1 (555) 010-9999, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111"
    assert [(KINDS[k], text[a:b]) for a, k, b in pattern_spans(text)] == [
        ("email", "a.b@c.example.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
    ]
    assert pattern_spans("9" * 200_000 + "@" * 1000) == []
    docs = spark.createDataFrame([(i, text if i else None) for i in range(30)], "doc_id long, text string")
    spans = docs.select(train_field(docs).finder()("text").alias("s")).collect()
    assert sorted(sum(not x["added"] for x in r["s"]) for r in spans) == [0] + [4] * 29


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 24))
    vectors = np.concatenate((base, base[:40] + 0.02 * rng.normal(size=(40, 24)), base[:3])).tolist()
    odd = [None, [0.0] * 24, [1.0, float("nan")] * 12, [1.0, 2.0], [], [None] + [1.0] * 23, [float("inf")] + [1.0] * 23]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = {r["id"]: (r["n_links"], r["component"]) for r in near_vector_groups(rows).collect()}
    m = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = m @ m.T >= 0.95
    assert got == {i: (int(near[i].sum()) - 1, int(near[i].argmax())) for i in range(len(m))} | {len(m) + i: (0, len(m) + i) for i in range(len(odd))}


def test_near_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(6)
    vectors = []
    for size in (8, 24, 64):
        base = rng.normal(size=(30, size))
        vectors += np.concatenate((base, 3 * base + 0.02 * rng.normal(size=base.shape), -0.0 * base[:1], base[:2])).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r["id"]: (r["n_links"], r["component"]) for r in near_vector_groups(rows).collect()}
    for start in (0, 63, 126):
        for i in range(30):
            links = 2 if i < 2 else 1
            assert got[start + i] == got[start + 30 + i] == (links, start + i)
        assert got[start + 60] == (0, start + 60) and got[start + 61] == (2, start)


def test_near_vectors_find_pairs_beside_a_large_group(spark, monkeypatch):
    rng = np.random.default_rng(4)
    pairs = rng.normal(size=(600, 64))
    group = rng.normal(size=64) + 0.1 * rng.normal(size=(600, 64))
    vectors = np.concatenate((pairs, pairs + 0.25 * rng.normal(size=pairs.shape), group))
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    monkeypatch.setattr(near_vectors, "TABLES", 3)  # as few as miss many pairs at first
    got = {r["id"]: r["component"] for r in near_vector_groups(rows).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = [i for i in range(600) if units[i] @ units[600 + i] >= 0.95]
    assert len(linked) > 500 and np.mean([got[600 + i] == i for i in linked]) > 0.97
    assert {got[i] for i in range(1200, 1800)} == {1200}
    monkeypatch.setattr(near_vectors, "MORE_ROUNDS", 0)
    with pytest.raises(RuntimeError, match="recall"):
        near_vector_groups(rows)


def test_huffman_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(1, int), np.full(5000, 7), rng.zipf(1.3, 50_000) % 40_000, 2 ** np.arange(30).repeat(2) % 65_536):
        counts = np.bincount(ids) ** 3
        lengths = code_lengths(counts)
        assert lengths.max() <= 20 and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
        blocks, codes = pack(ids, lengths)
        assert (unpack(blocks, codes, len(ids), lengths) == ids).all()


def test_token_files_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["It's a TEST... isn't it?", None, "", "  two  spaces ", "T̈ İ ΣΑΣ", "x.'s \"quoted\".", "a<|endoftext|>b", prose(1, 30_000)]
    docs = spark.createDataFrame([(10 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = read_token_ids(*write_token_ids(docs, path)).orderBy("start").collect()
    tokenizer.encode_special_tokens = True
    assert [r["doc_id"] for r in rows] == sorted(10 - i for i in range(len(texts)))
    start = 0
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == tokenizer.encode(texts[10 - r["doc_id"]] or "", add_special_tokens=False).ids + [1] and r["start"] == start
        start += len(ids)
    assert read_token_ids(*write_token_ids(docs.limit(0), path)).count() == 0


def test_words_of_letters_reach_the_tokenizer_together():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain, given = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    r = random.Random(3)
    words = ["".join(r.choices("abcdeéßñµÀZ", k=r.randrange(1, 12))) for _ in range(5000)]
    texts = [" ".join(words), "One\n\ttwo\x0b12 x\xa0y.\xa0,\r\n", "", "Ωμέγα isn't Here\u2003now", "don't 'Tis\nit's"]
    want = [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in texts]

    def ids():
        return [np.frombuffer(x.as_py(), "<u4").tolist() for x in encoder.encode(pa.array(texts), 1)]

    assert ids() == want and len(given) < 200
    encoder.known.clear()
    encoder.ends[:] = False  # a vocabulary that does not mark the ends of words
    assert ids() == want


def test_token_files_in_order_of_their_names_hold_the_corpus_in_order(spark):
    from pyarrow import fs

    from tessera.llm.token_store import read_segments

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, prose(i, i % 90)) for i in range(3000)], "doc_id long, text string").repartition(7)
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):  # small partitions stay apart
        folder, files = write_token_ids(docs, path)
    names = sorted(r["file"] for r in files.collect())
    store, root = fs.FileSystem.from_uri(folder)
    found, end = [], 0
    for name in names:
        with store.open_input_stream(f"{root}/{name}") as stream:
            for doc_id, start, ids in read_segments(stream):
                assert start == end
                found.append(doc_id)
                end += len(ids) // 4
    assert found == list(range(3000)) and len(names) > 1
    tasks = read_token_ids(folder, files).select(F.spark_partition_id()).distinct().count()
    assert tasks > 1


def test_mix_of_very_many_sources(spark, monkeypatch):
    rows = [(i, f"s{i % 2000}", 20 + i % 7) for i in range(6000)]
    sized = spark.createDataFrame(rows, f"doc_id long, source string, {mixing.SIZE} long")
    sent = mixing.mix_sources(sized).orderBy("doc_id").collect()
    monkeypatch.setattr(mixing, "SENT_BLOCKS", 0)
    assert mixing.mix_sources(sized).orderBy("doc_id").collect() == sent
    taken, target = {}, {r["source"]: r[mixing.TARGET] for r in sent}
    for r in sent:
        taken[r["source"]] = taken.get(r["source"], 0) + r[mixing.TAKEN]
    assert len(taken) == 2000 and all(abs(taken[s] - target[s]) <= 2 for s in taken)


def test_shards_hold_the_sources_in_proportion(spark):
    sizes = {"=a": 60_000, "=b": 20_000, "=c": 20_000}
    targets = spark.createDataFrame([(s, n, 1.5 * n) for s, n in sizes.items()], f"__source string, {mixing.SOURCE_SIZE} long, {mixing.TARGET} double")
    targets = mixing.with_block_lengths(targets)
    filled = mixing.fill_shards(targets, mixing.allocate_seats(targets, 10, 2), seed=1)
    quotas = {(r[0], r[1]): r[2] for r in filled.groupBy("__source", "__shard").count().collect()}
    total = sum(quotas.values())
    assert all(abs(quotas[s, shard] - total / 10 * n / 100_000) <= 2 for s, n in sizes.items() for shard in range(10))
    times = [r[0] for r in filled.groupBy("__source", "__block").count().select("count").distinct().collect()]
    assert sorted(times) == [1, 2]  # every block once, half of them again
