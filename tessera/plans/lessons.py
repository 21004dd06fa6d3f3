"""Small grouped reports over people and weather readings.

Repeated rows of one person (same id) describe the same person: counts
use distinct ids, and means are taken over one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.students import predict_results
from tessera.session import table_path
from tessera.sources.files import read_parquet


def _friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "friend_profiles"))


def age_band_count(
    spark: SparkSession, data_dir: str, lowest: int = 13, below: int = 19
) -> DataFrame:
    """Distinct people per age for lowest <= age < below (teenagers)."""
    people = _friends(spark, data_dir)
    return (
        people.filter((F.col("age") >= lowest) & (F.col("age") < below))
        .groupBy("age")
        .agg(F.count_distinct("id").alias("people"))
    )


def avg_friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean friends per age over distinct people, and their number."""
    people = _friends(spark, data_dir).select("id", "age", "friends")
    # Copies of one id are identical, so one row per id keeps the facts.
    one_per_person = people.dropDuplicates(["id"])
    return one_per_person.groupBy("age").agg(
        F.avg("friends").alias("avg_friends"), F.count(F.lit(1)).alias("people")
    )


def min_temp_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest valid daily minimum per region in degrees Celsius. A reading
    with a non-empty quality flag failed its check and is skipped."""
    readings = read_parquet(spark, table_path(data_dir, "weather_readings"))
    valid = readings.filter(
        (F.col("element") == "TMIN") & F.col("value").isNotNull() & (F.col("q_flag") == "")
    )
    return valid.groupBy("region").agg((F.min("value") / F.lit(10.0)).alias("min_temp_c"))


def country_student_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per country, as written in the table."""
    students = read_parquet(spark, table_path(data_dir, "students"))
    return students.groupBy(F.col("NationalITy").alias("country")).agg(F.count(F.lit(1)).alias("students"))


def student_result_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's result class, predicted by a model that has not seen that student."""
    return predict_results(read_parquet(spark, table_path(data_dir, "students")))


# Distinct teenagers per age.
AGE_BAND_COUNT_SQL = """
SELECT age, CAST(count(DISTINCT id) AS BIGINT) AS people FROM friend_profiles
WHERE age >= 13 AND age < 19 GROUP BY age
"""

# Mean friends per age over distinct people.
AVG_FRIENDS_BY_AGE_SQL = """
WITH p AS (SELECT DISTINCT id, age, friends FROM friend_profiles)
SELECT age, avg(friends) AS avg_friends, CAST(count(*) AS BIGINT) AS people FROM p GROUP BY age
"""

# Lowest valid TMIN per region, in degrees.
MIN_TEMP_BY_REGION_SQL = """
SELECT region, CAST(min(value) AS DOUBLE) / 10.0 AS min_temp_c FROM weather_readings
WHERE element = 'TMIN' AND value IS NOT NULL AND q_flag = '' GROUP BY region
"""

# Students per country.
COUNTRY_STUDENT_COUNTS_SQL = """
SELECT NationalITy AS country, CAST(count(*) AS BIGINT) AS students FROM students GROUP BY 1
"""
