"""The movie recommender job: split → fit and save → recommend with titles.

Stages hand over through storage: the split is stored as train and test
Parquet datasets, the fitted model is saved and loaded back, and the
recommendations are written as CSV with a header.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import recommend as als
from tessera.operators.splits import random_split_column
from tessera.plans.movies import load_movies, load_ratings
from tessera.session import run_dir
from tessera.sources.files import read_parquet, read_text_csv, write_csv, write_parquet

RECOMMENDATION_SCHEMA = "userId int, rank int, movieId int, score float, title string"


def stage_split(spark: SparkSession, data_dir: str, out: str, train_share: float = 0.8, seed: int = 42) -> str:
    """Store (userId, movieId, rating) of every rating with a random
    train/test split under ``out/ratings``; returns the path."""
    path = f"{out}/ratings"
    ratings = load_ratings(spark, data_dir).select("userId", "movieId", "rating")
    write_parquet(ratings.withColumn("split", random_split_column(train_share, seed)), path, ["split"])
    return path


def read_split(spark: SparkSession, split_path: str, split: str) -> DataFrame:
    """One side of the stored ratings split, without the split column."""
    return read_parquet(spark, split_path).filter(F.col("split") == split).drop("split")


def stage_training(spark: SparkSession, split_path: str, out: str) -> tuple[str, str]:
    """Fit on train, save the model (replacing an earlier one) and score the
    test rows it can score. Returns the model and the scores paths."""
    model = als.fit_als(read_split(spark, split_path, "train"))
    model_path, scores_path = f"{out}/model", f"{out}/test_scores"
    model.write().overwrite().save(model_path)
    write_parquet(als.score_known(model, read_split(spark, split_path, "test")), scores_path)
    return model_path, scores_path


def stage_recommend(
    spark: SparkSession, data_dir: str, split_path: str, model_path: str, out: str, n: int = 5
) -> str:
    """Top-n movies with titles for every test user, from the saved model.
    Recommendations of movies missing from the catalogue are dropped."""
    model = ALSModel.load(model_path)
    users = read_split(spark, split_path, "test").select("userId")
    recs = als.recommend(model, users, n)
    titles = load_movies(spark, data_dir).select(F.col("movieId").cast("int").alias("movieId"), "title")
    with_titles = recs.join(titles, "movieId").select("userId", "rank", "movieId", "score", "title")
    path = f"{out}/recommendations"
    write_csv(with_titles, path, header=True)
    return path


def movie_ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating's user, movie and rating with its stored train/test side."""
    path = stage_split(spark, data_dir, run_dir(spark, "movie_ratings_split"))
    return read_parquet(spark, path).select("userId", "movieId", "rating", "split")


def movie_als_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings the saved model can score, with its prediction."""
    out = run_dir(spark, "movie_als_training")
    _, scores = stage_training(spark, stage_split(spark, data_dir, out), out)
    return read_parquet(spark, scores)


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five titled recommendations for every known test user, from the saved model."""
    out = run_dir(spark, "movie_recommendations")
    split = stage_split(spark, data_dir, out)
    model_path, _ = stage_training(spark, split, out)
    path = stage_recommend(spark, data_dir, split, model_path, out)
    return read_text_csv(spark, path, RECOMMENDATION_SCHEMA, header=True)


def catalogue_coverage(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Every movie with the number of users it is recommended to, most first,
    and the share of the catalogue that is recommended to anyone."""
    users = recommendations.groupBy(F.col("movieId").cast("bigint").alias("movieId")).agg(
        F.count_distinct("userId").alias("users")
    )
    counted = movies.select(F.col("movieId").cast("bigint").alias("movieId"), "title").join(users, "movieId", "left")
    counted = counted.withColumn("users", F.coalesce("users", F.lit(0)).cast("bigint"))
    coverage = counted.agg(F.avg((F.col("users") > 0).cast("int"))).first()[0]
    return counted.withColumn("coverage", F.lit(coverage).cast("double")).orderBy(F.desc("users"), "movieId")


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the catalogue the stored top-five recommendations reach."""
    return catalogue_coverage(movie_recommendations(spark, data_dir), load_movies(spark, data_dir))


def similar_titles(model: ALSModel, movies: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` catalogue movies most like each catalogue movie that the model has learned."""
    titles = movies.select(F.col("movieId").cast("bigint").alias("similar_movieId"), F.col("title").alias("similar_title"))
    known = als.movie_vectors(model).join(titles.select(F.col("similar_movieId").alias("id")), "id", "left_semi")
    found = als.similar(known, n).select(
        F.col("query").alias("movieId"), "rank", F.col("item").alias("similar_movieId"), F.greatest(F.least("score", F.lit(1.0)), F.lit(-1.0)).alias("similarity")
    )
    return found.join(titles, "similar_movieId").select("movieId", "rank", "similar_movieId", "similarity", "similar_title")


def similar_movies(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five similar titles for every movie, by the vectors of the saved rating model."""
    out = run_dir(spark, "similar_movies")
    model_path, _ = stage_training(spark, stage_split(spark, data_dir, out), out)
    return similar_titles(ALSModel.load(model_path), load_movies(spark, data_dir), n)


def recommendation_hit_rate(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """How often unseen movies that are recommended were rated later, by the saved model and by popularity."""
    out = run_dir(spark, "recommendation_hit_rate")
    split = stage_split(spark, data_dir, out)
    model_path, _ = stage_training(spark, split, out)
    return als.hit_rates(ALSModel.load(model_path), read_split(spark, split, "train"), read_split(spark, split, "test"), n)


def recommendation_reasons_for(
    recommendations: DataFrame, train: DataFrame, model: ALSModel, movies: DataFrame
) -> DataFrame:
    """Each recommended movie with the most similar movie that its user liked.

    Liked are movies with a train rating not below the user's mean. Each of a user's few
    recommendations meets that user's liked movies only, and each task keeps the best
    one before anything is grouped.
    """
    mean = train.groupBy("userId").agg(F.avg("rating").alias("mean"))
    liked = train.join(mean, "userId").filter("rating >= mean").select("userId", F.col("movieId").alias("reason_movieId")).distinct()
    vectors = als.movie_vectors(model)
    titles = movies.select(F.col("movieId").alias("reason_movieId"), F.col("title").alias("reason_title"))
    candidates = vectors.withColumnsRenamed({"id": "reason_movieId", "vector": "reason"}).join(titles, "reason_movieId")
    product = F.aggregate(F.zip_with("vector", "reason", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    best = (
        recommendations.select("userId", "rank", "movieId").join(vectors.withColumnRenamed("id", "movieId"), "movieId")
        .join(liked.join(candidates, "reason_movieId"), "userId").filter("movieId <> reason_movieId")
        .withColumn("similarity", F.greatest(F.least(product, F.lit(1.0)), F.lit(-1.0)))
        .groupBy("userId", "rank").agg(F.max_by(F.struct("reason_movieId", "reason_title", "similarity"), "similarity").alias("r"))
    )
    return recommendations.join(best, ["userId", "rank"], "left").select(
        "userId", "rank", "movieId", "title", F.col("r.reason_movieId").cast("int").alias("reason_movieId"), "r.reason_title", "r.similarity"
    )


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored recommendations, each with a 'because you liked' title."""
    out = run_dir(spark, "recommendation_reasons")
    split = stage_split(spark, data_dir, out)
    model_path, _ = stage_training(spark, split, out)
    stored = read_text_csv(spark, stage_recommend(spark, data_dir, split, model_path, out), RECOMMENDATION_SCHEMA, header=True)
    return recommendation_reasons_for(stored, read_split(spark, split, "train"), ALSModel.load(model_path), load_movies(spark, data_dir))
