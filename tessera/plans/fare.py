"""The fare job: mart → tuning → training → scoring, each stage stored.

Stages hand over through storage, as separate jobs would: the mart is
stored as train and test Parquet datasets, tuning writes a one-row
parameter table, training saves one pipeline model (feature stages and
regression together) and writes its test predictions with Spark. Each
stage can be started on its own from the stored outputs of the previous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import fare as model_lib
from tessera.operators.splits import sample_rows
from tessera.plans.taxi import build_feature_mart, clean_trips, keeps, load_trips, shape_mart
from tessera.session import run_dir, table_path
from tessera.sources.files import read_parquet, read_sink, write_parquet
from tessera.streaming.trips import run_fare_scoring_stream

PARAMS_SCHEMA = "alpha double, reg_param double"
SCORED_SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, "
    "total_amount double, prediction double"
)


# ----------------------------------------------------------------- stages

def stage_mart(spark: SparkSession, data_dir: str, out: str) -> str:
    """Build and store the mart under ``out/mart``; returns its path."""
    path = f"{out}/mart"
    build_feature_mart(spark, load_trips(spark, data_dir), path)
    return path


def read_split(spark: SparkSession, mart_path: str, split: str) -> DataFrame:
    """One side of a stored mart, without the split column."""
    return read_parquet(spark, mart_path).filter(F.col("split") == split).drop("split")


def stage_tuning(
    spark: SparkSession, mart_path: str, out: str, fraction: float = 0.1, seed: int = 42,
    folds: int = 5, max_iter: int = 30,
) -> tuple[str, str]:
    """Cross-validate the grid on a sample of the train split; store the
    per-candidate metrics and the winning pair. Returns both paths."""
    sample = sample_rows(read_split(spark, mart_path, "train"), fraction, seed)
    metrics = model_lib.cross_validate(sample, folds=folds, seed=seed, max_iter=max_iter)
    metrics_path, params_path = f"{out}/grid_metrics", f"{out}/params"
    write_parquet(model_lib.grid_metrics_frame(spark, metrics).coalesce(1), metrics_path)
    alpha, reg = model_lib.best_params(metrics)
    write_parquet(spark.createDataFrame([(alpha, reg)], PARAMS_SCHEMA).coalesce(1), params_path)
    return metrics_path, params_path


def read_params(spark: SparkSession, params_path: str) -> tuple[float, float]:
    """The stored (alpha, reg_param) pair."""
    row = read_parquet(spark, params_path).first()
    return float(row["alpha"]), float(row["reg_param"])


def stage_training(spark: SparkSession, mart_path: str, params_path: str, out: str) -> tuple[str, str]:
    """Fit on the train split with the stored parameters, save the model
    (replacing an earlier one) and write the test predictions. Returns the
    model path and the predictions path."""
    alpha, reg = read_params(spark, params_path)
    model = model_lib.train_model(read_split(spark, mart_path, "train"), alpha, reg)
    model_path, predictions_path = f"{out}/model", f"{out}/predictions"
    model_lib.save_model(model, model_path)
    write_parquet(model_lib.predict(model, read_split(spark, mart_path, "test")), predictions_path)
    return model_path, predictions_path


def _through_training(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str, str, str]:
    out = run_dir(spark, job)
    mart = stage_mart(spark, data_dir, out)
    _, params = stage_tuning(spark, mart, out)
    model_path, predictions = stage_training(spark, mart, params, out)
    return out, mart, model_path, predictions


# ------------------------------------------------------------------- jobs

def fare_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of every categorical value as the fitted feature stage assigns it."""
    return model_lib.category_index(clean_trips(load_trips(spark, data_dir)))


def fare_scaled_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric inputs of every mart row and their scaled values."""
    return model_lib.scaled_numeric(clean_trips(load_trips(spark, data_dir)))


def fare_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature vector of every mart row."""
    return model_lib.feature_vectors(clean_trips(load_trips(spark, data_dir)))


def fare_grid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated RMSE of every candidate pair."""
    out = run_dir(spark, "fare_grid_metrics")
    metrics, _ = stage_tuning(spark, stage_mart(spark, data_dir, out), out)
    return read_parquet(spark, metrics)


def fare_hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning (alpha, reg_param), also stored for the training job."""
    out = run_dir(spark, "fare_hyperparameter_search")
    _, params = stage_tuning(spark, stage_mart(spark, data_dir, out), out)
    return read_parquet(spark, params)


def fare_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every test row from the model fitted on train."""
    _, _, _, predictions = _through_training(spark, data_dir, "fare_model_training")
    return read_parquet(spark, predictions)


def fare_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the whole job: chosen pair, split sizes, test RMSE and the
    RMSE of predicting the train mean."""
    out, mart, _, predictions = _through_training(spark, data_dir, "fare_prediction_job")
    alpha, reg = read_params(spark, f"{out}/params")
    split_stats = read_parquet(spark, mart).agg(
        F.sum((F.col("split") == "train").cast("long")).alias("train_rows"),
        F.sum((F.col("split") == "test").cast("long")).alias("test_rows"),
        F.avg(F.when(F.col("split") == "train", F.col("total_amount"))).alias("train_mean"),
    ).first()
    train_mean = float(split_stats["train_mean"])
    errors = read_parquet(spark, predictions).agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("total_amount"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(train_mean) - F.col("total_amount"), 2))).alias("baseline_rmse"),
    ).first()
    summary = spark.createDataFrame(
        [(alpha, reg, int(split_stats["train_rows"] or 0), int(split_stats["test_rows"] or 0),
          float(errors["rmse"]), float(errors["baseline_rmse"]))],
        "alpha double, reg_param double, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double",
    )
    path = f"{out}/summary"
    write_parquet(summary, path)
    return read_parquet(spark, path)


def fare_model_reload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved model back and score the raw test rows with it."""
    out, mart, model_path, _ = _through_training(spark, data_dir, "fare_model_reload_scoring")
    reloaded = model_lib.load_model(model_path)
    path = f"{out}/reloaded_predictions"
    write_parquet(model_lib.predict(reloaded, read_split(spark, mart, "test")), path)
    return read_parquet(spark, path)


def fare_error_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the saved fare model per pick-up zone of the test trips. A
    positive mean error means that the model asks too much there."""
    _, mart, model_path, _ = _through_training(spark, data_dir, "fare_error_by_zone")
    scored = model_lib.load_model(model_path).transform(read_split(spark, mart, "test"))
    return model_lib.error_by(scored, "pickup_location_id")


def fare_model_backtest(spark: SparkSession, data_dir: str, alpha: float = 0.1, reg_param: float = 0.1) -> DataFrame:
    """Error of the fare model in each month when trained on all earlier months only."""
    path = f"{run_dir(spark, 'fare_model_backtest')}/mart"
    month = F.trunc("tpep_pickup_datetime", "month").alias("month")
    write_parquet(shape_mart(load_trips(spark, data_dir).filter(keeps()), month), path, ["month"])
    mart = read_sink(spark, path, shape_mart(load_trips(spark, data_dir), month).schema)
    return spark.createDataFrame(
        model_lib.backtest(mart, "month", alpha, reg_param),
        "month date, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double",
    )


def stream_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score taxi trips as they arrive on a stream with the saved model."""
    out, _, model_path, _ = _through_training(spark, data_dir, "stream_fare_scoring")
    sink = run_fare_scoring_stream(
        spark, table_path(data_dir, "taxi_trips"), model_path, f"{out}/scored", f"{out}/checkpoints/scoring"
    )
    return read_sink(spark, sink, SCORED_SCHEMA)


_MART_ROWS = """
WITH kept AS (
  SELECT passenger_count, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
         trip_distance, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_time,
         dayname(tpep_pickup_datetime) AS day_of_week, total_amount
  FROM taxi_trips
  WHERE total_amount > 0 AND total_amount < 5000 AND trip_distance > 0 AND trip_distance < 500
    AND passenger_count < 4
    AND CAST(tpep_pickup_datetime AS DATE) >= DATE '2021-01-01'
    AND CAST(tpep_pickup_datetime AS DATE) < DATE '2021-08-01'
)
"""

# Category index of each categorical feature value: falling frequency, ties by text.
FARE_CATEGORY_INDEX_SQL = _MART_ROWS + """
, c AS (
  SELECT 'pickup_location_id' AS feature, CAST(pickup_location_id AS VARCHAR) AS category FROM kept
  UNION ALL SELECT 'dropoff_location_id', CAST(dropoff_location_id AS VARCHAR) FROM kept
  UNION ALL SELECT 'day_of_week', day_of_week FROM kept
), n AS (SELECT feature, category, CAST(count(*) AS BIGINT) AS rows FROM c GROUP BY 1, 2)
SELECT feature, category, rows,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY rows DESC, category) - 1 AS INTEGER) AS category_index
FROM n
"""

# Numeric inputs divided by their sample standard deviation. Deviations
# summed in a different order can differ in the last bit, so compare
# to a relative tolerance.
FARE_SCALED_NUMERIC_SQL = _MART_ROWS + """
, s AS (
  SELECT passenger_count, trip_distance, pickup_time,
         stddev_samp(passenger_count) OVER () AS sp, stddev_samp(trip_distance) OVER () AS sd,
         stddev_samp(pickup_time) OVER () AS st
  FROM kept
)
SELECT passenger_count, trip_distance, pickup_time,
       CASE WHEN sp = 0 THEN 0.0 ELSE passenger_count / sp END AS passenger_count_scaled,
       CASE WHEN sd = 0 THEN 0.0 ELSE trip_distance / sd END AS trip_distance_scaled,
       CASE WHEN st = 0 THEN 0.0 ELSE pickup_time / st END AS pickup_time_scaled
FROM s
"""
