"""Groups of similar taxi trips by k-means over passengers, distance and pick-up hour.

Scaling and centres are stages of one model, so they are saved together and a batch
and a stream assign trips alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.ml.fare import NUMERIC

CLUSTER = "cluster"


def fit_clusters(trips: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 20) -> PipelineModel:
    """Find up to ``k`` centres in mart rows, with every number divided by its sample standard
    deviation (a number that never varies counts as 0)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=NUMERIC, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="scaled", withMean=False, withStd=True),
        KMeans(featuresCol="scaled", predictionCol=CLUSTER, k=k, seed=seed, maxIter=max_iter),
    ]).fit(trips)


def cluster_profile(assigned: DataFrame, *means: str) -> DataFrame:
    """Per cluster of assigned rows: trips, their share of all trips, and the mean of each column in ``means``."""
    sizes = assigned.groupBy(CLUSTER).agg(F.count(F.lit(1)).alias("trips"), *[F.avg(c).alias(f"avg_{c}") for c in means])
    total = sizes.agg(F.sum("trips").alias("_all"))  # one row
    return sizes.crossJoin(F.broadcast(total)).select(
        CLUSTER, "trips", (F.col("trips") / F.col("_all")).alias("share"), *[f"avg_{c}" for c in means]
    )
