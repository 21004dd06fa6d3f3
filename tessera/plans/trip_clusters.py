"""Clusters of similar taxi trips: found in the stored mart, saved, and applied to a trip stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.ml.fare import load_model, save_model
from tessera.ml.trip_clusters import cluster_profile, fit_clusters
from tessera.plans.fare import read_split, stage_mart
from tessera.session import run_dir, table_path
from tessera.sources.files import read_sink
from tessera.streaming.trips import CLUSTERED_SCHEMA, run_trip_clustering_stream


def stage_clusters(spark: SparkSession, mart_path: str, out: str, k: int = 5) -> str:
    """Fit on the train split of a stored mart and save the scaling with the centres; returns the path."""
    path = f"{out}/trip_clusters"
    save_model(fit_clusters(read_split(spark, mart_path, "train"), k), path)
    return path


def trip_cluster_stream(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every trip that passes the mart's filters with the number of its cluster, assigned as it arrives."""
    out = run_dir(spark, "trip_cluster_stream")
    model_path = stage_clusters(spark, stage_mart(spark, data_dir, out), out, k)
    sink = run_trip_clustering_stream(
        spark, table_path(data_dir, "taxi_trips"), model_path, f"{out}/assigned", f"{out}/checkpoints/clusters"
    )
    return read_sink(spark, sink, CLUSTERED_SCHEMA)


def trip_cluster_profile(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """What tells the clusters apart: size, share, and mean passengers, distance, hour and amount of each."""
    out = run_dir(spark, "trip_cluster_profile")
    mart = stage_mart(spark, data_dir, out)
    assigned = load_model(stage_clusters(spark, mart, out, k)).transform(spark.read.parquet(mart))
    return cluster_profile(assigned, "passenger_count", "trip_distance", "pickup_time", "total_amount")
