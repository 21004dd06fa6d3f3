"""Movie recommender: explicit-feedback matrix factorisation with ALS.

Spark's ALS partitions users and items into blocks and alternates
distributed least-squares solves; top-N recommendation multiplies user and
item factor blocks and keeps the best N per user inside each block, so no
user-item pair list is ever materialised.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.nearest import top_products
from tessera.operators.ranking import with_position

USER, ITEM, RATING = "userId", "movieId", "rating"


def as_int_ids(ratings: DataFrame) -> DataFrame:
    """User and movie ids as 32-bit integers, as ALS requires. With ANSI
    mode on, an id that does not fit raises rather than wrapping."""
    return ratings.select(
        F.col(USER).cast("int").alias(USER), F.col(ITEM).cast("int").alias(ITEM), F.col(RATING).cast("double").alias(RATING)
    )


def fit_als(
    train: DataFrame, rank: int = 10, max_iter: int = 5, reg_param: float = 0.1, seed: int = 42,
    blocks: int | None = None,
) -> ALSModel:
    """Explicit-feedback ALS with a fixed seed; unseen users or items score nothing."""
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
        userCol=USER, itemCol=ITEM, ratingCol=RATING,
        coldStartStrategy="drop", implicitPrefs=False,
    )
    if blocks:
        # More blocks spread the factor solves of a large rating table over
        # more tasks; the default follows the cluster's parallelism.
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als.fit(as_int_ids(train))


def score_known(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Predictions for rows whose user and movie the model has seen; the
    others are dropped (cold start)."""
    scored = model.transform(as_int_ids(rows))
    return scored.select(USER, ITEM, RATING, F.col("prediction").cast("float").alias("prediction"))


def recommend(model: ALSModel, users: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` movies per given user, as rows (userId, rank, movieId,
    score), ranked by score descending and then movieId ascending. Users
    the model has not seen get nothing; a user listed twice is served once."""
    wanted = users.select(F.col(USER).cast("int").alias(USER)).distinct()
    arrays = model.recommendForUserSubset(wanted, n)
    flat = arrays.select(USER, F.explode("recommendations").alias("r")).select(
        USER, F.col(f"r.{ITEM}").alias(ITEM), F.col("r.rating").cast("float").alias("score")
    )
    # At most n rows per user, so this window is bounded per key.
    order = Window.partitionBy(USER).orderBy(F.col("score").desc(), F.col(ITEM).asc())
    return flat.select(USER, F.row_number().over(order).cast("int").alias("rank"), ITEM, "score")


def movie_vectors(model: ALSModel) -> DataFrame:
    """(id, vector) of every movie whose learned vector is not all zeros, scaled to length one."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return model.itemFactors.withColumn("_length", length).filter(F.col("_length") > 0).select(
        F.col("id").cast("bigint").alias("id"), F.transform("features", lambda x: x.cast("double") / F.col("_length")).alias("vector")
    )


def similar(vectors: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` vectors with the highest cosine for each one of ``vectors`` (id and vector of length one)."""
    return top_products(vectors.withColumn("left_out", F.array("id")), vectors, n)


def hit_rates(model: ALSModel, train: DataFrame, test: DataFrame, n: int = 5) -> DataFrame:
    """How many movies in users' lists of ``n`` unseen movies they rated in ``test``, by list.

    Users are those of both splits. Their ``model`` list has the highest predicted
    scores and their ``popular`` list the most ratings in ``train``, both without the
    movies they rated in ``train``. Popular movies are numbered by rank, so a user's list
    is the first ``n`` numbers that are not among the user's own: no table of users and movies is built.
    """
    seen = train.groupBy(USER).agg(F.collect_set(ITEM).alias("seen"))
    wanted = test.groupBy(USER).agg(F.collect_set(ITEM).alias("wanted"))
    popular = with_position(train.groupBy(ITEM).agg(F.count(F.lit(1)).alias("ratings")), [F.desc("ratings"), F.col(ITEM)])
    ranks = popular.select(ITEM, F.col("position").cast("int").alias("position"))
    movies = ranks.count()

    def ranked(ratings: DataFrame, name: str) -> DataFrame:
        return ratings.select(USER, ITEM).distinct().join(ranks, ITEM).groupBy(USER).agg(F.collect_set("position").alias(name))

    users = seen.join(wanted, USER)
    first = F.sequence(F.lit(1), F.least(F.size("seen_ranks") + n, F.lit(movies)))
    by_count = ranked(train, "seen_ranks").join(wanted.select(USER), USER).join(ranked(test, "wanted_ranks"), USER, "left").select(
        F.lit("popular").alias("method"), F.slice(F.array_except(first, "seen_ranks"), 1, n).alias("listed"),
        F.coalesce("wanted_ranks", F.array().cast("array<int>")).alias("wanted"),
    )
    vectors = model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    asked = users.join(vectors, F.col(USER) == F.col("id")).select("id", F.col("features").alias("vector"), F.col("seen").alias("left_out"))
    found = top_products(asked, model.itemFactors.select("id", F.col("features").alias("vector")), n)
    lists = found.groupBy(F.col("query").alias(USER)).agg(F.collect_set("item").alias("listed"))
    by_score = users.select(USER, "wanted").join(lists, USER, "left").select(
        F.lit("model").alias("method"), F.coalesce("listed", F.array().cast("array<bigint>")).alias("listed"), "wanted"
    )

    def counted(lists: DataFrame) -> DataFrame:
        return lists.select("method", F.size("listed").alias("n"), F.size(F.array_intersect("listed", "wanted")).alias("hits"))

    methods = train.sparkSession.createDataFrame([("model",), ("popular",)], "method string")
    sums = counted(by_score).unionByName(counted(by_count)).groupBy("method").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("listed"), F.sum("hits").alias("hits"),
        F.sum((F.col("hits") > 0).cast("int")).alias("hit_users"),
    )
    filled = methods.join(sums, "method", "left").fillna(0)
    return filled.withColumn("precision", F.when(F.col("listed") > 0, F.col("hits") / F.col("listed")))
