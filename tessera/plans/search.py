"""Landed web-search responses: flatten, quarantine, load and count.

Each landed page holds one response body, JSON with a ``documents`` array
of {contents, datetime, title, url} and a ``meta`` object. Bodies are
parsed by Spark's JSON-to-VARIANT parser, so a truncated or non-object body
is detected per row and quarantined rather than failing the load. Text is
kept exactly: markup, entities, quotes, newlines and spacing are unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.functions.messages import accept_repeated_keys, is_object, parse_json_text
from tessera.operators.columns import add_once
from tessera.session import run_dir, table_path
from tessera.sources.files import (
    append_csv_by_position,
    create_table_if_missing,
    read_parquet,
    write_csv,
    write_parquet,
)

DOCUMENTS_TYPE = "array<struct<contents:string, datetime:string, title:string, url:string>>"
SEARCH_TABLE_DDL = "created_at STRING, contents STRING, title STRING, url STRING"
UNIQUE_URL_TABLE_DDL = "url STRING, created_at STRING, contents STRING, title STRING"


class NoResponseError(ValueError):
    """Raised when a load received no response body at all."""


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed search pages."""
    accept_repeated_keys(spark)
    return read_parquet(spark, table_path(data_dir, "search_pages"))


def _body() -> Column:
    return parse_json_text(F.col("body"))


def readable(body: Column) -> Column:
    """True when the body is a JSON object whose ``documents`` is an array."""
    docs = F.variant_get(body, "$.documents", "variant")
    return is_object(body) & F.coalesce(F.schema_of_variant(docs).startswith("ARRAY<"), F.lit(False))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``reason`` ('no_body', 'unparsable' or NULL when readable)
    and ``docs``, the typed documents array of readable pages.

    The body is parsed once per row (``add_once``), so later filters on
    ``reason`` or ``docs`` do not copy the parsing into each reference."""
    parsed = add_once(pages, {"_body": _body()})
    body = F.col("_body")
    reason = (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(~readable(body), F.lit("unparsable"))
    )
    docs = F.try_variant_get(body, "$.documents", DOCUMENTS_TYPE)
    return add_once(parsed, {"reason": reason, "docs": F.when(reason.isNull(), docs)}, keep=pages.columns)


def flatten_documents(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per document of every readable page, with ``pos`` its
    0-based place in the array; ``datetime`` becomes ``created_at`` text."""
    keep = keep or []
    readable_pages = classified.filter(F.col("reason").isNull())
    exploded = readable_pages.select(*keep, F.posexplode("docs").alias("pos", "doc"))
    return exploded.select(
        *keep,
        "pos",
        F.col("doc.datetime").alias("created_at"),
        F.col("doc.contents").alias("contents"),
        F.col("doc.title").alias("title"),
        F.col("doc.url").alias("url"),
    )


def require_response(pages: DataFrame) -> None:
    """Stop a load that received no response body at all."""
    if pages.filter(F.col("body").isNotNull()).isEmpty():
        raise NoResponseError("no search response was received; nothing is written")


def ingest_search_pages(
    spark: SparkSession, pages: DataFrame, table: str, out_dir: str
) -> DataFrame:
    """Append the documents of ``pages`` to ``table`` (created if missing).

    Fails before writing anything when no page has a body. Unreadable pages
    go to ``out_dir/quarantine``. Documents are landed as headerless CSV in
    ``out_dir/landing`` and appended to the table by position.
    """
    require_response(pages)
    # Parse every body once: the classified pages are stored, and both the
    # quarantine and the documents are read from that copy.
    classified_path = f"{out_dir}/classified"
    write_parquet(classify_pages(pages), classified_path)
    classified = read_parquet(spark, classified_path)
    write_parquet(
        classified.filter(F.col("reason") == "unparsable").drop("reason", "docs"), f"{out_dir}/quarantine"
    )
    docs = flatten_documents(classified).select("created_at", "contents", "title", "url")
    landing = f"{out_dir}/landing"
    write_csv(docs, landing, header=False)
    create_table_if_missing(spark, table, SEARCH_TABLE_DDL, f"{out_dir}/table")
    append_csv_by_position(spark, landing, table)
    return spark.table(table)


def _table_name(prefix: str, folder: str) -> str:
    return f"{prefix}_{folder.rstrip('/').rsplit('/', 1)[-1]}"


def search_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every landed response into a new four-column text table."""
    out = run_dir(spark, "search_ingest")
    return ingest_search_pages(spark, load_pages(spark, data_dir), _table_name("search_documents", out), out)


def append_new_urls(spark: SparkSession, pages: DataFrame, table: str) -> None:
    """Append the documents of ``pages`` whose url ``table`` does not hold
    yet, each url once, taken from its first occurrence (earliest
    fetched_at, then lowest page_id, then position in the array).

    The first occurrence is a ``min_by`` aggregate, which Spark reduces per
    partition before the shuffle, so a url repeated on many pages costs one
    row per partition; only then are stored urls removed.
    """
    docs = flatten_documents(classify_pages(pages), keep=["fetched_at", "page_id"])
    first = docs.groupBy("url").agg(
        F.min_by(
            F.struct("created_at", "contents", "title"), F.struct("fetched_at", "page_id", "pos")
        ).alias("d")
    )
    # One row per url is left, so the anti join against the stored urls
    # sees no hot key however often a url repeats.
    stored = spark.table(table).select(F.col("url").alias("_stored"))
    fresh = first.join(stored, first["url"].eqNullSafe(stored["_stored"]), "left_anti")
    fresh.select("url", "d.created_at", "d.contents", "d.title").write.insertInto(table)


def search_ingest_rerun_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pages in two runs ordered by fetch time, each page once, into a
    table that stores each url once. Loading a run again adds nothing."""
    out = run_dir(spark, "search_ingest_rerun_safe")
    table = _table_name("search_urls", out)
    create_table_if_missing(spark, table, UNIQUE_URL_TABLE_DDL, f"{out}/table")
    pages = load_pages(spark, data_dir)
    cut = pages.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    earlier = F.coalesce(F.unix_micros("fetched_at") < F.lit(cut), F.lit(False))
    for run in (pages.filter(earlier), pages.filter(~earlier)):
        append_new_urls(spark, run, table)
    return spark.table(table)


def search_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that give no documents: no body, or a body that does not parse."""
    classified = classify_pages(load_pages(spark, data_dir))
    return classified.filter(F.col("reason").isNotNull()).select("page_id", "status", "reason")


def search_daily_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term and UTC fetch day: pages, readable pages, documents
    and distinct urls, in one pass: a page gives a row per document, or one
    row without a position if it has none, and its first row counts the page."""
    classified = classify_pages(load_pages(spark, data_dir))
    rows = classified.select(
        "query", utc_date(F.col("fetched_at")).alias("fetch_date"), "reason", F.posexplode_outer("docs").alias("pos", "doc")
    )
    first = F.coalesce("pos", F.lit(0)) == 0
    return rows.groupBy("query", "fetch_date").agg(
        F.count_if(first).alias("pages"),
        F.count_if(first & F.col("reason").isNull()).alias("readable_pages"),
        F.count("pos").alias("documents"),
        F.count_distinct("doc.url").alias("distinct_urls"),
    )


def search_new_urls_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term and UTC fetch day: urls seen there for the first
    time. A url's first occurrence is its earliest fetch, then lowest
    page_id, then position in the documents array, as the rerun-safe load
    keeps it; each url counts on exactly one (term, day). The first
    occurrence is a ``min_by`` reduced per partition before the shuffle."""
    docs = flatten_documents(
        classify_pages(load_pages(spark, data_dir)), keep=["query", "fetched_at", "page_id"]
    ).filter(F.col("url").isNotNull())
    first = docs.groupBy("url").agg(
        F.min_by(F.struct("query", "fetched_at"), F.struct("fetched_at", "page_id", "pos")).alias("f")
    )
    return first.groupBy(
        F.col("f.query").alias("query"), utc_date(F.col("f.fetched_at")).alias("fetch_date")
    ).agg(F.count(F.lit(1)).alias("new_urls"))


_PAGES = """
WITH c AS (
  SELECT *, CASE WHEN body IS NULL THEN 'no_body'
                 WHEN NOT (json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.documents') = 'ARRAY')
                 THEN 'unparsable' END AS reason
  FROM search_pages
), p AS (
  SELECT *, from_json(json_extract(body, '$.documents'),
                      '[{"contents":"VARCHAR","datetime":"VARCHAR","title":"VARCHAR","url":"VARCHAR"}]') AS docs
  FROM c WHERE reason IS NULL
), d AS (
  SELECT fetched_at, page_id, query, i AS pos, docs[i + 1] AS doc FROM p, range(len(docs)) t(i)
)
"""

# Every document of every readable page.
SEARCH_INGEST_SQL = _PAGES + """
SELECT doc.datetime AS created_at, doc.contents AS contents, doc.title AS title, doc.url AS url FROM d
"""

# First occurrence of each url.
SEARCH_INGEST_RERUN_SAFE_SQL = _PAGES + """
SELECT url, created_at, contents, title FROM (
  SELECT doc.url AS url, doc.datetime AS created_at, doc.contents AS contents, doc.title AS title,
         row_number() OVER (PARTITION BY doc.url ORDER BY fetched_at, page_id, pos) AS rn
  FROM d) WHERE rn = 1
"""

# Pages that give no documents, with the reason.
SEARCH_PAGE_REJECTS_SQL = _PAGES + "SELECT page_id, status, reason FROM c WHERE reason IS NOT NULL"

# Pages, readable pages, documents and distinct urls per term and UTC day.
SEARCH_DAILY_URL_COUNTS_SQL = _PAGES + """
, pc AS (
  SELECT query, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, CAST(count(*) AS BIGINT) AS pages,
         CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS readable_pages
  FROM c GROUP BY 1, 2
), dc AS (
  SELECT query, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, CAST(count(*) AS BIGINT) AS documents,
         CAST(count(DISTINCT doc.url) AS BIGINT) AS distinct_urls
  FROM d GROUP BY 1, 2
)
SELECT pc.query, pc.fetch_date, pc.pages, pc.readable_pages, coalesce(dc.documents, 0) AS documents,
       coalesce(dc.distinct_urls, 0) AS distinct_urls
FROM pc LEFT JOIN dc ON pc.query = dc.query AND pc.fetch_date = dc.fetch_date
"""

# Urls first seen on each search term and UTC fetch day.
SEARCH_NEW_URLS_BY_DAY_SQL = _PAGES + """
, f AS (
  SELECT doc.url AS url, query, fetched_at,
         row_number() OVER (PARTITION BY doc.url ORDER BY fetched_at, page_id, pos) AS rn
  FROM d WHERE doc.url IS NOT NULL
)
SELECT query, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, CAST(count(*) AS BIGINT) AS new_urls
FROM f WHERE rn = 1 GROUP BY 1, 2
"""
