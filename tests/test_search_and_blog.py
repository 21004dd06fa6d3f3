"""Search ingestion (exact text through CSV, guards, reruns) and blog upserts.

Response bodies, texts and posts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tessera.plans.blog import apply_saves, word_counts
from tessera.plans.search import (
    NoResponseError,
    UNIQUE_URL_TABLE_DDL,
    append_new_urls,
    ingest_search_pages,
)
from tessera.sources.files import create_table_if_missing

TRICKY = [
    'He said "hi", then left',
    "line one\nline two\r\nline three",
    "  padded  ",
    "",
    "<b>굵게</b> &#39;quoted&#39; &quot;x&quot; café",
    ",leading comma",
]

PAGE_SCHEMA = "page_id long, query string, page int, fetched_at timestamp, status int, body string"


def _page(page_id, docs, minute=0, status=200):
    body = json.dumps({"documents": docs, "meta": {"is_end": True, "pageable_count": 1, "total_count": 1}})
    return (page_id, "q", 1, dt.datetime(2022, 5, 1, 0, minute), status, body)


def test_ingest_keeps_text_exactly(spark, tmp_path):
    docs = [{"contents": t, "datetime": t, "title": t, "url": f"u{i}"} for i, t in enumerate(TRICKY)]
    docs.append({"contents": "no datetime", "title": None, "url": "u-last"})
    pages = spark.createDataFrame(
        [_page(1, docs), (2, "q", 2, dt.datetime(2022, 5, 1), 500, None), (3, "q", 3, dt.datetime(2022, 5, 1), 200, '{"documents": [')],
        PAGE_SCHEMA,
    )
    table = ingest_search_pages(spark, pages, "search_text_exact", str(tmp_path / "run"))
    got = sorted((r.url, r.created_at, r.contents, r.title) for r in table.collect())
    expected = sorted([(f"u{i}", t, t, t) for i, t in enumerate(TRICKY)] + [("u-last", None, "no datetime", None)])
    assert got == expected
    quarantined = spark.read.parquet(str(tmp_path / "run" / "quarantine")).collect()
    assert [r.page_id for r in quarantined] == [3]


def test_ingest_fails_without_any_response(spark, tmp_path):
    pages = spark.createDataFrame([(1, "q", 1, dt.datetime(2022, 5, 1), 429, None)], PAGE_SCHEMA)
    with pytest.raises(NoResponseError):
        ingest_search_pages(spark, pages, "search_never_written", str(tmp_path / "run"))
    assert not spark.catalog.tableExists("search_never_written")


def test_url_loads_are_rerun_safe(spark, tmp_path):
    early = _page(1, [{"contents": "first", "datetime": "", "title": "t", "url": "same"}], minute=1)
    late = _page(2, [{"contents": "later", "datetime": "", "title": "t", "url": "same"},
                     {"contents": "new", "datetime": "", "title": "t", "url": "other"}], minute=2)
    create_table_if_missing(spark, "search_rerun_urls", UNIQUE_URL_TABLE_DDL, str(tmp_path / "t"))
    late_df = spark.createDataFrame([late], PAGE_SCHEMA)
    both = spark.createDataFrame([early, late], PAGE_SCHEMA)
    for run in (both, late_df, both):
        append_new_urls(spark, run, "search_rerun_urls")
    got = sorted((r.url, r.contents) for r in spark.table("search_rerun_urls").collect())
    assert got == [("other", "new"), ("same", "first")]


def test_upsert_rules(spark):
    t = lambda h: dt.datetime(2022, 4, 1, h)
    posts = spark.createDataFrame(
        [(1, "old", "c", t(1), t(5)), (2, "keep", "c", t(1), t(2)), (3, "tie", "c", t(1), t(6))],
        "pk long, title string, content string, created_time timestamp, updated_time timestamp",
    )
    saves = spark.createDataFrame(
        [(10, 1, "new", "c2", t(7)), (10, 1, "new", "c2", t(7)), (11, 1, "older", "c0", t(3)),
         (12, 4, "born", "x", t(9)), (13, 4, "born2", "y", t(8)), (14, 3, "tied save", "z", t(6)),
         (9, 3, "tied lower id", "z", t(6))],
        "save_id long, pk long, title string, content string, saved_at timestamp",
    )
    got = {r.pk: (r.title, r.created_time, r.updated_time) for r in apply_saves(posts, saves).collect()}
    assert got == {
        1: ("new", t(1), t(7)),
        2: ("keep", t(1), t(2)),
        3: ("tied save", t(1), t(6)),
        4: ("born", t(8), t(9)),
    }


def test_word_counts_order(spark):
    texts = spark.createDataFrame([("b a  a\tCafé\ncafé",), ("a b",)], "content string")
    got = [(r.word, r.occurrences) for r in word_counts(texts, "content").collect()]
    assert got == [("a", 3), ("b", 2), ("Café", 1), ("café", 1)]


def test_landed_response_files_read_whole(spark, tmp_path):
    from tessera.plans.search import classify_pages, flatten_documents
    from tessera.sources.files import read_landed_responses

    folder = tmp_path / "landed"
    folder.mkdir()
    body = json.dumps({"documents": [{"contents": "a\\nb", "datetime": "", "title": "t", "url": "u"}], "meta": {}},
                      indent=2)
    (folder / "page-1.json").write_text(body, encoding="utf-8")
    (folder / "page-2.json").write_text('{"documents": [', encoding="utf-8")
    pages = read_landed_responses(spark, str(folder))
    classified = classify_pages(pages)
    assert sorted((r.reason or "ok") for r in classified.collect()) == ["ok", "unparsable"]
    assert [r.url for r in flatten_documents(classified).collect()] == ["u"]


def test_ingest_landed_files(spark, tmp_path):
    from tessera.sources.files import read_landed_responses

    folder = tmp_path / "landed"
    folder.mkdir()
    body = json.dumps({"documents": [{"contents": "x", "datetime": "", "title": "t", "url": "u1"},
                                     {"contents": "y", "datetime": "", "title": "t", "url": "u2"}], "meta": {}})
    (folder / "a.json").write_text(body, encoding="utf-8")
    (folder / "b.json").write_text("not json", encoding="utf-8")
    table = ingest_search_pages(spark, read_landed_responses(spark, str(folder)), "landed_docs", str(tmp_path / "run"))
    assert sorted(r.url for r in table.collect()) == ["u1", "u2"]
    quarantined = spark.read.parquet(str(tmp_path / "run" / "quarantine")).collect()
    assert len(quarantined) == 1 and quarantined[0].source.endswith("b.json")


def test_new_urls_add_up_to_the_unique_url_table(spark, odd_dir):
    from tessera.plans.search import search_ingest_rerun_safe, search_new_urls_by_day

    new = search_new_urls_by_day(spark, odd_dir).agg({"new_urls": "sum"}).first()[0]
    unique = search_ingest_rerun_safe(spark, odd_dir).filter("url IS NOT NULL").count()
    assert new == unique
