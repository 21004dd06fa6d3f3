"""Fare regression: feature stages, cross-validated tuning, training, scoring.

Features of a mart row, in order: one-hot blocks for pick-up zone, drop-off
zone and weekday (categories indexed by falling frequency, ties by text;
values unseen when fitting encode as all zeros), then passenger count, trip
distance and pick-up hour, each divided by its sample standard deviation
without centring. The model is elastic-net linear regression on
``total_amount``. Multi-column stages keep the pipeline at five feature
stages plus the regression.

Everything runs on Spark ML; only fitted parameters and metrics reach the
driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CATEGORICAL = ["pickup_location_id", "dropoff_location_id", "day_of_week"]
NUMERIC = ["passenger_count", "trip_distance", "pickup_time"]
LABEL = "total_amount"

# Candidate values of the elastic-net mixing (alpha, the L1 share) and of
# the regularisation strength: 0.1 to 0.5 in steps of 0.1.
GRID_VALUES = (0.1, 0.2, 0.3, 0.4, 0.5)


def feature_stages() -> list:
    """Index → one-hot → assemble numbers → scale → assemble all."""
    indexed = [f"{c}_index" for c in CATEGORICAL]
    onehot = [f"{c}_onehot" for c in CATEGORICAL]
    return [
        StringIndexer(
            inputCols=CATEGORICAL, outputCols=indexed,
            stringOrderType="frequencyDesc", handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True),
        VectorAssembler(inputCols=NUMERIC, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=False, withStd=True),
        VectorAssembler(inputCols=onehot + ["numeric_scaled"], outputCol="features"),
    ]


def fit_features(mart: DataFrame) -> PipelineModel:
    """Fit the five feature stages on mart rows."""
    return Pipeline(stages=feature_stages()).fit(mart)


def regression(alpha: float, reg_param: float, max_iter: int) -> LinearRegression:
    """Elastic-net linear regression on total_amount by the normal equations."""
    return LinearRegression(
        featuresCol="features", labelCol=LABEL, maxIter=max_iter, solver="normal",
        elasticNetParam=alpha, regParam=reg_param,
    )


# -------------------------------------------------------- feature reports

def category_index(mart: DataFrame) -> DataFrame:
    """(feature, category, rows, category_index): the index the fitted
    indexer stage assigns, by falling row count with ties by text in
    code-point order. One pass counts every (feature, category); the
    numbering then runs per feature over those counts, one row per category,
    so its size is the vocabulary, not the data."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in CATEGORICAL
    ])
    counts = mart.select(F.inline(pairs)).groupBy("feature", "category").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("feature").orderBy(F.col("rows").desc(), F.col("category").asc())
    return counts.select(
        "feature", "category", "rows", (F.row_number().over(order) - 1).cast("int").alias("category_index")
    )


def scaled_numeric(mart: DataFrame) -> DataFrame:
    """The three numbers and each divided by its sample standard deviation
    (0 when that deviation is 0). The deviations come from the fitted
    scaler; the division is a plain column expression."""
    assembled = VectorAssembler(inputCols=NUMERIC, outputCol="numeric").transform(mart)
    scaler = StandardScaler(inputCol="numeric", outputCol="scaled", withMean=False, withStd=True).fit(assembled)
    std = scaler.std.toArray()
    scaled = [
        (F.col(c) / F.lit(float(s)) if s != 0 else F.lit(0.0)).cast("double").alias(f"{c}_scaled")
        for c, s in zip(NUMERIC, std)
    ]
    return mart.select(*NUMERIC, *scaled)


def feature_vectors(mart: DataFrame) -> DataFrame:
    """total_amount and the full feature vector as an array of doubles."""
    model = fit_features(mart)
    return model.transform(mart).select(LABEL, vector_to_array("features").alias("features"))


# ------------------------------------------------------------- tuning

def cross_validate(
    sample: DataFrame,
    alphas=GRID_VALUES,
    reg_params=GRID_VALUES,
    folds: int = 5,
    seed: int = 42,
    max_iter: int = 30,
    parallelism: int = 8,
) -> list[tuple[float, float, float]]:
    """Mean held-out RMSE of every (alpha, reg_param) over ``folds`` folds.

    The feature stages are refitted on each fold's training part; all
    candidates of a fold then share those features and are fitted as
    concurrent Spark jobs. The held-out part is scored by every candidate
    in one pass: each model adds its own prediction column and one
    aggregate computes all the errors. Returns [(alpha, reg_param, avg_rmse)].
    """
    grid = list(product(alphas, reg_params))
    assigned = sample.withColumn("_fold", (F.rand(seed) * folds).cast("int")).cache()
    totals = [0.0] * len(grid)
    try:
        for fold in range(folds):
            train = assigned.filter(F.col("_fold") != fold)
            valid = assigned.filter(F.col("_fold") == fold)
            features = fit_features(train)
            train_f = features.transform(train).select("features", LABEL).cache()
            valid_f = features.transform(valid).select("features", LABEL).cache()

            def fit(i: int):
                alpha, reg = grid[i]
                return regression(alpha, reg, max_iter).fit(train_f).setPredictionCol(f"_p{i}")

            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                models = list(pool.map(fit, range(len(grid))))
            scored = valid_f
            for model in models:
                scored = model.transform(scored)
            errors = scored.agg(*[
                F.sqrt(F.avg(F.pow(F.col(f"_p{i}") - F.col(LABEL), 2))).alias(f"_e{i}") for i in range(len(grid))
            ]).first()
            for i in range(len(grid)):
                totals[i] += float(errors[f"_e{i}"])
            train_f.unpersist()
            valid_f.unpersist()
    finally:
        assigned.unpersist()
    return [(alpha, reg, totals[i] / folds) for i, (alpha, reg) in enumerate(grid)]


def grid_metrics_frame(spark: SparkSession, metrics: list[tuple[float, float, float]]) -> DataFrame:
    """Per-candidate metrics as a small DataFrame (one row per grid pair)."""
    return spark.createDataFrame(metrics, "alpha double, reg_param double, avg_rmse double")


def best_params(metrics: list[tuple[float, float, float]]) -> tuple[float, float]:
    """The pair with the lowest mean RMSE (first in grid order on ties)."""
    alpha, reg, _ = min(metrics, key=lambda m: m[2])
    return alpha, reg


# ------------------------------------------------------------- training

def train_model(train: DataFrame, alpha: float, reg_param: float, max_iter: int = 50) -> PipelineModel:
    """Feature stages and regression fitted on ``train``, kept together as
    one model so that scoring takes raw mart rows."""
    features = fit_features(train)
    featured = features.transform(train)
    lr = regression(alpha, reg_param, max_iter).fit(featured)
    return PipelineModel(stages=[*features.stages, lr])


def backtest(
    mart: DataFrame, period: str, alpha: float, reg_param: float, max_iter: int = 50, parallelism: int = 4
) -> list[tuple]:
    """Test the model as it would be used: for each ``period`` but the first, fit on all earlier
    rows and predict the period's own.

    Returns (period, train rows, test rows, rmse, baseline rmse), where the baseline predicts
    the mean amount of the train rows. ``mart`` should be stored by ``period``, so that each
    fit reads only its past. Only one row a period reaches the driver.
    """
    sizes = mart.groupBy(period).agg(F.count(F.lit(1)), F.sum(LABEL)).orderBy(period).collect()

    def test(i: int) -> tuple:
        now, test_rows, _ = sizes[i]
        train_rows = sum(rows for _, rows, _ in sizes[:i])
        mean = sum(amount for *_, amount in sizes[:i]) / train_rows
        model = train_model(mart.filter(F.col(period) < now), alpha, reg_param, max_iter)
        errors = model.transform(mart.filter(F.col(period) == now)).agg(
            *[F.sqrt(F.avg(F.pow(guess - F.col(LABEL), 2))) for guess in (F.col("prediction"), F.lit(mean))]
        )
        return now, train_rows, test_rows, *errors.first()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(test, range(1, len(sizes))))


def error_by(scored: DataFrame, *keys: str) -> DataFrame:
    """Per key of scored rows: trips, root-mean-square error and mean error of the prediction."""
    error = F.col("prediction") - F.col(LABEL)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("mean_error")
    )


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score raw mart rows: trip_distance, day_of_week, total_amount, prediction."""
    return model.transform(rows).select("trip_distance", "day_of_week", LABEL, "prediction")


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing an earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)


def rmse(scored: DataFrame, prediction: str = "prediction") -> float:
    """Root-mean-square error of a prediction column against total_amount."""
    return RegressionEvaluator(labelCol=LABEL, predictionCol=prediction, metricName="rmse").evaluate(scored)
