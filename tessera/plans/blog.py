"""Blog posts: audited upserts, key lookups, listings, labels and words.

The blog table is keyed by ``pk``. Saves arrive after a snapshot; applying
them writes a new snapshot in which each post carries the latest version,
its creation time set once and its update time moved by every save.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import bracket_label, path_for, words
from tessera.operators.joins import lookup_by_keys
from tessera.operators.ranking import with_next, with_position
from tessera.session import run_dir, table_path
from tessera.sources.files import read_parquet, write_parquet

POST_COLUMNS = ["pk", "title", "content", "created_time", "updated_time"]


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blog snapshot table."""
    return read_parquet(spark, table_path(data_dir, "blog_posts"))


def load_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post saves that arrived after the snapshot."""
    return read_parquet(spark, table_path(data_dir, "post_saves"))


def apply_saves(posts: DataFrame, saves: DataFrame) -> DataFrame:
    """The snapshot after the saves, one row per pk.

    Versions of a pk are its snapshot row (at updated_time) and its saves
    (at saved_at). The latest version wins; at equal time a save beats the
    snapshot and a larger save_id beats a smaller one. Exact repeated
    saves pick the same winner, so they need no separate de-duplication.
    Known posts keep their creation time; a new post is created at its
    first save. One grouped aggregate with map-side partial results, so a
    post saved many times moves one row per partition.
    """
    snapshot = posts.select(
        "pk", "title", "content", F.col("updated_time").alias("t"), F.lit(0).alias("kind"),
        F.lit(-1).cast("long").alias("save_id"), "created_time",
    )
    saved = saves.select(
        "pk", "title", "content", F.col("saved_at").alias("t"), F.lit(1).alias("kind"),
        "save_id", F.lit(None).cast("timestamp").alias("created_time"),
    )
    versions = snapshot.unionByName(saved)
    latest = versions.groupBy("pk").agg(
        F.max_by(F.struct("title", "content", "t"), F.struct("t", "kind", "save_id")).alias("w"),
        F.max("created_time").alias("snapshot_created"),
        F.min(F.when(F.col("kind") == 1, F.col("t"))).alias("first_save"),
    )
    return latest.select(
        "pk",
        F.col("w.title").alias("title"),
        F.col("w.content").alias("content"),
        F.coalesce("snapshot_created", "first_save").alias("created_time"),
        F.col("w.t").alias("updated_time"),
    )


def post_audit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saves and write the result as a new snapshot; the old
    snapshot is left as it is."""
    out = f"{run_dir(spark, 'post_audit_upsert')}/snapshot"
    write_parquet(apply_saves(load_posts(spark, data_dir), load_saves(spark, data_dir)), out)
    return read_parquet(spark, out).select(*POST_COLUMNS)


def version_history(posts: DataFrame, saves: DataFrame) -> DataFrame:
    """Every version of every post with the time span in which it was valid.

    Versions are those of :func:`apply_saves`, and the same one wins at equal times. A
    version holds until the post's next one. Texts move once, by post and time; the spans
    come from the keys alone.
    """
    snapshot = posts.select("pk", F.col("updated_time").alias("valid_from"), F.lit(None).cast("long").alias("save_id"), "title", "content")
    versions = snapshot.unionByName(saves.select("pk", F.col("saved_at").alias("valid_from"), "save_id", "title", "content"))
    spans = with_next(versions.select("pk", "valid_from").distinct(), ["pk"], "valid_from", "valid_to")
    order = F.struct(F.col("save_id").isNotNull(), "save_id")
    kept = versions.groupBy("pk", "valid_from").agg(F.max_by(F.struct("save_id", "title", "content"), order).alias("v"))
    return kept.join(spans, ["pk", "valid_from"]).select("pk", "valid_from", "valid_to", "v.save_id", "v.title", "v.content")


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each blog post, to show a post as it stood at any moment."""
    return version_history(load_posts(spark, data_dir), load_saves(spark, data_dir))


def post_lookup_by_key(spark: SparkSession, data_dir: str, keys: DataFrame | list | None = None) -> DataFrame:
    """Posts fetched by a list or a table of keys, by default the keys of all
    saved posts. A repeated key matches once, an unknown one never."""
    keys = load_saves(spark, data_dir).select("pk") if keys is None else keys
    return lookup_by_keys(load_posts(spark, data_dir), keys, "pk").select(*POST_COLUMNS)


def posts_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """All posts numbered from the largest key down."""
    posts = load_posts(spark, data_dir).select("pk", "title", "created_time")
    return with_position(posts, [F.col("pk").desc()]).select("position", "pk", "title", "created_time")


def post_labels_and_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label ``[pk] title`` and page path ``/blog/pk/`` of every post."""
    posts = load_posts(spark, data_dir)
    return posts.select(
        "pk",
        bracket_label(F.col("pk"), F.col("title")).alias("label"),
        path_for("blog", F.col("pk")).alias("url"),
    )


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """Occurrences of every whitespace-separated word, most frequent first,
    ties by word in code-point order."""
    exploded = texts.select(F.explode(words(F.col(column))).alias("word"))
    counted = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.orderBy(F.col("occurrences").desc(), F.col("word").asc())


def post_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over all post texts, most frequent first."""
    return word_counts(load_posts(spark, data_dir), "content")


# Snapshot after applying the saves.
POST_AUDIT_UPSERT_SQL = """
WITH v AS (
  SELECT pk, title, content, updated_time AS t, 0 AS kind, -1 AS sid FROM blog_posts
  UNION ALL
  SELECT pk, title, content, saved_at AS t, 1 AS kind, save_id AS sid FROM post_saves
), w AS (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY t DESC, kind DESC, sid DESC) AS rn FROM v),
s AS (SELECT pk, min(saved_at) AS first_save FROM post_saves GROUP BY pk)
SELECT w.pk, w.title, w.content, coalesce(b.created_time, s.first_save) AS created_time, w.t AS updated_time
FROM w LEFT JOIN blog_posts b ON b.pk = w.pk LEFT JOIN s ON s.pk = w.pk WHERE w.rn = 1
"""

# Posts whose key was saved.
POST_LOOKUP_BY_KEY_SQL = """
SELECT pk, title, content, created_time, updated_time FROM blog_posts WHERE pk IN (SELECT pk FROM post_saves)
"""

# All posts by descending key.
POSTS_NEWEST_FIRST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pk DESC) AS BIGINT) AS position, pk, title, created_time FROM blog_posts
"""

# Display label and page path of each post.
POST_LABELS_AND_URLS_SQL = """
SELECT pk, '[' || CAST(pk AS VARCHAR) || '] ' || title AS label, '/blog/' || CAST(pk AS VARCHAR) || '/' AS url
FROM blog_posts
"""

# Word frequencies over all post texts.
POST_WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(content, '\\s+')) AS word FROM blog_posts)
WHERE word <> '' GROUP BY word ORDER BY occurrences DESC, word
"""

# Every version of each post with its time span.
POST_HISTORY_SQL = """
WITH v AS (
  SELECT pk, updated_time AS valid_from, CAST(NULL AS BIGINT) AS save_id, title, content FROM blog_posts
  UNION ALL SELECT pk, saved_at, save_id, title, content FROM post_saves
), k AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY pk, valid_from ORDER BY save_id DESC NULLS LAST) = 1
)
SELECT pk, valid_from, lead(valid_from) OVER (PARTITION BY pk ORDER BY valid_from) AS valid_to, save_id, title, content FROM k
"""
