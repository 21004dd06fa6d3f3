"""Movie ratings: keyed reductions, joins to the catalogue and genre reports.

``movies`` is a catalogue of fixed size, while ``movie_ratings`` grows with
the data and has hot users and movies. Ratings are therefore reduced per
movie or per user before anything else touches them, and joins keep the
ratings on their side without shuffling them when they can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import join_inner, join_left, join_right_via_dimension
from tessera.operators.keyed import (
    colocate_by_key,
    count_by_key,
    distinct_count,
    gather_sorted,
    project_keys,
    reduce_by_key_with_total,
)
from tessera.session import run_dir, table_path
from tessera.sources.files import read_parquet, write_bucketed, write_parquet

NO_GENRES = "(no genres listed)"


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table."""
    return read_parquet(spark, table_path(data_dir, "movie_ratings"))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalogue."""
    return read_parquet(spark, table_path(data_dir, "movies"))


# ------------------------------------------------------- keyed reductions

def rating_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user key of every rating, duplicates kept."""
    return project_keys(load_ratings(spark, data_dir), "userId")


def reduce_ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, min and max rating per user plus a grand-total row (userId NULL)."""
    return reduce_by_key_with_total(load_ratings(spark, data_dir), "userId", "rating", "rating")


def group_movies_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie id each user rated, as one ascending list per user."""
    return gather_sorted(load_ratings(spark, data_dir), "userId", "movieId", "movie_ids")


def count_ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per user."""
    return count_by_key(load_ratings(spark, data_dir), "userId", "ratings")


def distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and distinct movies in the ratings."""
    ratings = load_ratings(spark, data_dir)
    return ratings.agg(
        distinct_count(ratings, "userId").cast("bigint").alias("users"),
        distinct_count(ratings, "movieId").cast("bigint").alias("movies"),
    )


def colocate_ratings_by_user(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Every rating once, laid out so that one user's rows share a partition."""
    ratings = load_ratings(spark, data_dir).select("userId", "movieId", "rating", "timestamp")
    return colocate_by_key(ratings, "userId", partitions)


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, log2_registers: int = 12
) -> DataFrame:
    """Estimated distinct raters per movie from a HyperLogLog sketch.

    Each partition builds one small sketch per movie and only sketches are
    shuffled, so memory per movie is fixed however many users rated it.
    """
    ratings = load_ratings(spark, data_dir)
    return ratings.groupBy("movieId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(log2_registers))).cast("bigint").alias("raters_estimate")
    )


# ------------------------------------------------------------------ joins

def _rating_columns(ratings: DataFrame) -> DataFrame:
    return ratings.select("userId", "movieId", "rating")


def _titles(movies: DataFrame) -> DataFrame:
    return movies.select("movieId", "title")


def join_ratings_movies_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with titles, for movies in the catalogue only."""
    joined = join_inner(_rating_columns(load_ratings(spark, data_dir)), _titles(load_movies(spark, data_dir)), "movieId")
    return joined.select("userId", "movieId", "rating", "title")


def join_ratings_movies_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating, with its title when the movie is known."""
    joined = join_left(_rating_columns(load_ratings(spark, data_dir)), _titles(load_movies(spark, data_dir)), "movieId")
    return joined.select("userId", "movieId", "rating", "title")


def join_ratings_movies_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue movie with each of its ratings, unrated movies once.
    Built as an inner join plus the unrated movies, so the large ratings
    table is never shuffled by movie (a hot movie would skew that)."""
    joined = join_right_via_dimension(
        _rating_columns(load_ratings(spark, data_dir)), _titles(load_movies(spark, data_dir)), "movieId"
    )
    return joined.select("userId", "movieId", "rating", "title")


def popular_movie_join(
    spark: SparkSession, data_dir: str, threshold: int = 100, filter_first: bool = True
) -> DataFrame:
    """Movies with at least ``threshold`` ratings, with their title.

    The counts are reduced per movie first; the threshold may be applied
    before or after the join with the same result."""
    counts = count_by_key(load_ratings(spark, data_dir), "movieId", "ratings")
    titles = _titles(load_movies(spark, data_dir))
    if filter_first:
        joined = counts.filter(F.col("ratings") >= threshold).join(titles, "movieId")
    else:
        joined = counts.join(titles, "movieId").filter(F.col("ratings") >= threshold)
    return joined.select("movieId", "title", "ratings")


# ----------------------------------------------------------------- genres

def movie_genres(movies: DataFrame) -> DataFrame:
    """(movieId, genre): one row per distinct genre a movie lists."""
    pieces = F.array_distinct(
        F.filter(F.split("genres", r"\|"), lambda g: (g != "") & (g != NO_GENRES))
    )
    return movies.select("movieId", F.explode(pieces).alias("genre"))


def movie_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies, ratings and mean rating per genre. Ratings are reduced to
    one (count, sum) row per movie before meeting the genre list."""
    per_movie = load_ratings(spark, data_dir).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    genres = movie_genres(load_movies(spark, data_dir))
    joined = genres.join(per_movie, "movieId", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per genre and rating value (half stars). Ratings are reduced
    to one count per (movie, value) before meeting the genre list, so a hot
    movie adds a handful of rows, not all of its ratings."""
    per_value = load_ratings(spark, data_dir).groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("n"))
    joined = movie_genres(load_movies(spark, data_dir)).join(per_value, "movieId")
    return joined.groupBy("genre", "rating").agg(F.sum("n").cast("bigint").alias("ratings"))


# ------------------------------------------------- ratings stored by user

def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie, the higher one at equal times."""
    return ratings.groupBy("userId", "movieId").agg(F.max_by("rating", F.struct("timestamp", "rating")).alias("rating"))


def genre_taste(stored: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per user and genre beside the user's overall mean, from ratings stored by user."""
    overall = stored.groupBy("userId").agg(F.avg("rating").alias("user_avg"))
    by_genre = stored.join(movie_genres(movies), "movieId").groupBy("userId", "genre").agg(
        F.count(F.lit(1)).alias("movies"), F.avg("rating").alias("genre_avg")
    )
    return by_genre.join(overall, "userId").select("userId", "genre", "movies", "genre_avg", "user_avg")


def user_genre_taste(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Each user's taste by genre. The current ratings are stored by user once; both
    groupings and their join then read them without moving them again."""
    out = run_dir(spark, "user_genre_taste")
    table = f"current_ratings_{out.rsplit('/', 1)[1]}"
    write_bucketed(current_ratings(load_ratings(spark, data_dir)), table, f"{out}/ratings", "userId", buckets)
    try:
        write_parquet(genre_taste(spark.table(table), load_movies(spark, data_dir)), f"{out}/taste")
    finally:
        spark.sql(f"DROP TABLE {table}")  # the catalog's entry; the files stay
    return read_parquet(spark, f"{out}/taste")


# ------------------------------------------------------------ DuckDB SQL

# The user key of every rating.
RATING_USER_KEYS_SQL = "SELECT userId FROM movie_ratings"

# Per-user sum, min, max plus the grand total.
REDUCE_RATINGS_BY_USER_SQL = """
SELECT userId, sum(rating) AS rating_sum, min(rating) AS rating_min, max(rating) AS rating_max
FROM movie_ratings GROUP BY ROLLUP (userId)
"""

# Sorted movie ids per user.
GROUP_MOVIES_BY_USER_SQL = """
SELECT userId, list(movieId ORDER BY movieId) AS movie_ids FROM movie_ratings GROUP BY userId
"""

# Rating rows per user.
COUNT_RATINGS_BY_USER_SQL = """
SELECT userId, CAST(count(*) AS BIGINT) AS ratings FROM movie_ratings GROUP BY userId
"""

# Distinct users and movies.
DISTINCT_RATERS_SQL = """
SELECT CAST(count(DISTINCT userId) + CASE WHEN count(*) > count(userId) THEN 1 ELSE 0 END AS BIGINT) AS users,
       CAST(count(DISTINCT movieId) + CASE WHEN count(*) > count(movieId) THEN 1 ELSE 0 END AS BIGINT) AS movies
FROM movie_ratings
"""

# Every rating, unchanged.
COLOCATE_RATINGS_BY_USER_SQL = "SELECT userId, movieId, rating, timestamp FROM movie_ratings"

# Ratings with titles, catalogue movies only.
JOIN_RATINGS_MOVIES_INNER_SQL = """
SELECT r.userId, r.movieId, r.rating, m.title FROM movie_ratings r JOIN movies m ON r.movieId = m.movieId
"""

# Every rating, title when known.
JOIN_RATINGS_MOVIES_LEFT_SQL = """
SELECT r.userId, r.movieId, r.rating, m.title FROM movie_ratings r LEFT JOIN movies m ON r.movieId = m.movieId
"""

# Every catalogue movie with its ratings.
JOIN_RATINGS_MOVIES_RIGHT_SQL = """
SELECT r.userId, m.movieId, r.rating, m.title FROM movie_ratings r RIGHT JOIN movies m ON r.movieId = m.movieId
"""

# Movies with at least 100 ratings.
POPULAR_MOVIE_JOIN_SQL = """
SELECT m.movieId, m.title, c.ratings
FROM (SELECT movieId, CAST(count(*) AS BIGINT) AS ratings FROM movie_ratings GROUP BY movieId) c
JOIN movies m ON m.movieId = c.movieId WHERE c.ratings >= 100
"""

# Movies, ratings and mean rating per genre.
MOVIE_GENRE_COUNTS_SQL = """
WITH g AS (
  SELECT DISTINCT movieId, genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre <> '' AND genre <> '(no genres listed)'
), r AS (
  SELECT movieId, count(*) AS n, sum(rating) AS s FROM movie_ratings GROUP BY movieId
)
SELECT genre, CAST(count(*) AS BIGINT) AS movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings,
       sum(s) / sum(n) AS avg_rating
FROM g LEFT JOIN r USING (movieId) GROUP BY genre
"""

# Mean rating per user and genre, and the user's overall mean, over current ratings.
USER_GENRE_TASTE_SQL = """
WITH c AS (
  SELECT userId, movieId, rating FROM movie_ratings
  QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) = 1
), g AS (
  SELECT DISTINCT movieId, genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre <> '' AND genre <> '(no genres listed)'
), u AS (SELECT userId, avg(rating) AS user_avg FROM c GROUP BY userId)
SELECT userId, genre, CAST(count(*) AS BIGINT) AS movies, avg(rating) AS genre_avg, any_value(user_avg) AS user_avg
FROM c JOIN g USING (movieId) JOIN u USING (userId) GROUP BY userId, genre
"""

# Ratings per genre and rating value.
MOVIE_RATING_HISTOGRAM_SQL = """
WITH g AS (
  SELECT DISTINCT movieId, genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre <> '' AND genre <> '(no genres listed)'
)
SELECT g.genre, r.rating, CAST(count(*) AS BIGINT) AS ratings
FROM g JOIN movie_ratings r ON r.movieId = g.movieId GROUP BY 1, 2
"""
