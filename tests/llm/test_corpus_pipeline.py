"""The five pipeline stages on small tables made up for the tests."""

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

# The last columns have names that the operators use for columns of their own.
DOCS = "doc_id long, text string, source string, label int, id long, component long, kept boolean, size long, bands string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, i, i, 0, None, None, "own") for i, t, s in rows], DOCS)


def stored_tables(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_cleans_and_encodes(spark, tmp_path):
    good = [(i, prose(i, 80), "ab"[i % 2]) for i in range(0, 120)]
    bad = [(i, " ".join(w + "!!" for w in prose(i, 80).upper().split()), "a") for i in range(200, 260)]
    copies = [(i + 300, good[i][1], None) for i in range(10)]
    near = [(i + 400, good[i][1] + " more", "b") for i in range(20, 30)]
    odd = [(500, None, "a"), (501, "", None), (None, prose(7000, 80), "b"), (3, good[3][1], "b"), (502, prose(502, 40_000), "a")]
    labels = [(i, 1) for i, _, _ in good] + [(i, 0) for i, _, _ in bad] + [(None, 1), (0, None), (999, 1)]
    folder = stored_tables(spark, tmp_path, good + bad + copies + near + odd, labels)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        if name != "token ids":
            assert docs.columns == before.columns
    clean = {i for i, _, _ in good}
    assert clean <= set(kept["quality"]) and not {i for i, _, _ in bad} & set(kept["quality"])
    assert clean <= set(kept["exact copies"]) and not {i for i, _, _ in copies} & set(kept["exact copies"])
    assert clean <= set(kept["near copies"]) and not {i for i, _, _ in near} & set(kept["near copies"])
    assert kept["near copies"].count(None) == 1 and 502 in kept["near copies"]
    assert set(kept["source mix"]) <= set(kept["near copies"])
    texts = {i: t for i, t, _ in good + odd}
    assert all(r["decoded"] == (texts[r["doc_id"]] or "") for r in docs.collect())


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_pipeline_on_empty_documents(spark, tmp_path, labels):
    folder = stored_tables(spark, tmp_path, [], labels)
    assert corpus_pipeline.run(spark, folder).count() == 0
