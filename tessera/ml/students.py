"""Predict a student's result class from activity and background, out of sample for every student."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = [
    "gender", "NationalITy", "PlaceofBirth", "StageID", "GradeID", "SectionID", "Topic", "Semester", "Relation",
    "ParentAnsweringSurvey", "ParentschoolSatisfaction", "StudentAbsenceDays",
]
ACTIVITY = ["raisedhands", "VisITedResources", "AnnouncementsView", "Discussion"]
RESULT = "Class"


def _prepared(students: DataFrame) -> DataFrame:
    """Texts without differences of case and outer spaces, and shares of 100; a missing text is a category, a missing number the middle."""
    texts = [F.coalesce(F.nullif(F.trim(F.lower(c)), F.lit("")), F.lit("?")).alias(c) for c in CATEGORIES]
    numbers = [(F.coalesce(F.col(c), F.lit(50)) / 100).alias(c) for c in ACTIVITY]
    return students.select("student_id", RESULT, *texts, *numbers)


def fit_results(students: DataFrame, reg_param: float = 0.01, max_iter: int = 50):
    """Multinomial logistic regression on the prepared columns; unseen categories encode as zeros."""
    index = StringIndexer(inputCol=RESULT, outputCol="label").fit(students)
    indexed, encoded = [f"{c}_index" for c in CATEGORIES], [f"{c}_onehot" for c in CATEGORIES]
    features = [
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded),
        VectorAssembler(inputCols=encoded + ACTIVITY, outputCol="features"),
        LogisticRegression(regParam=reg_param, maxIter=max_iter, family="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=index.labels),
    ]
    return Pipeline(stages=features).fit(index.transform(students))


def predict_results(students: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """(student_id, Class, predicted): each student predicted by a model of the other groups.

    Students are dealt into ``folds`` groups by a seeded hash of their id, so that reruns agree.
    With so few that one group holds all, there is nothing to learn from and ``predicted`` is null.
    """
    dealt = _prepared(students).withColumn("_fold", F.pmod(F.xxhash64("student_id", F.lit(seed)), F.lit(folds))).cache()
    try:
        used = [r[0] for r in dealt.select("_fold").distinct().orderBy("_fold").collect()]
        models = {fold: fit_results(dealt.filter(F.col("_fold") != fold)) for fold in used} if len(used) > 1 else {}
    finally:
        dealt.unpersist()
    if not models:
        return students.select("student_id", RESULT, F.lit(None).cast("string").alias("predicted"))
    parts = [m.transform(dealt.filter(F.col("_fold") == fold)).select("student_id", RESULT, "predicted") for fold, m in models.items()]
    return reduce(DataFrame.unionByName, parts)
