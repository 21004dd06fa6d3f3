"""Ship passenger list: filters, aggregates, sorts, masking and UDFs.

These are the DataFrame lessons re-expressed as jobs over the whole
``passengers`` table. Aggregates ignore NULL ages; sorts use plain
code-point order with an explicit NULL position and end with the unique
PassengerId, so every order is total and repeatable.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.functions.text import mask_name
from tessera.operators.ranking import top_k, with_position
from tessera.session import table_path
from tessera.sources.files import read_parquet

PASSENGER_COLUMNS = [
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age",
    "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked",
]


def load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passenger table."""
    return read_parquet(spark, table_path(data_dir, "passengers"))


# ---------------------------------------------------------------- filters

def filter_by_name(passengers: DataFrame, name: str | DataFrame) -> DataFrame:
    """Passengers whose Name equals ``name`` exactly. ``name`` may also be
    a one-column DataFrame of names (matched by a semi join)."""
    if isinstance(name, str):
        return passengers.filter(F.col("Name") == F.lit(name))
    return passengers.join(name.select("Name"), "Name", "left_semi").select(*passengers.columns)


def filter_by_name_sql(passengers: DataFrame, name: str) -> DataFrame:
    """The same filter written as SQL text, with the name passed as a named
    parameter rather than pasted into the text."""
    return passengers.sparkSession.sql(
        "SELECT * FROM {passengers} WHERE Name = :name", args={"name": name}, passengers=passengers
    )


def passenger_name_filter(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Passengers called ``name``; by default, called like the passenger with
    the smallest PassengerId."""
    passengers = load_passengers(spark, data_dir)
    wanted = passengers.agg(F.min_by("Name", "PassengerId").alias("Name")) if name is None else name
    return filter_by_name(passengers, wanted).select(*PASSENGER_COLUMNS)


def passenger_boolean_filter(
    spark: SparkSession, data_dir: str, pclass: int = 1, sex: str = "female", age: float = 60
) -> DataFrame:
    """(Pclass = c AND Sex = s) OR Age > a; a NULL age fails only its own test."""
    passengers = load_passengers(spark, data_dir)
    cond = ((F.col("Pclass") == pclass) & (F.col("Sex") == sex)) | (F.col("Age") > age)
    return passengers.filter(cond).select("PassengerId", "Pclass", "Sex", "Age")


def passenger_name_like(spark: SparkSession, data_dir: str, pattern: str = "%A%") -> DataFrame:
    """Passengers whose upper-cased name matches a LIKE pattern."""
    passengers = load_passengers(spark, data_dir)
    upper_name = F.upper("Name")
    return passengers.filter(upper_name.like(pattern)).select(
        "PassengerId", "Name", upper_name.alias("upper_name")
    )


# ------------------------------------------------------------- aggregates

def passenger_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of passenger rows."""
    return load_passengers(spark, data_dir).agg(F.count(F.lit(1)).alias("passengers"))


def passenger_age_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest and youngest age and the age sum, NULL ages ignored."""
    return load_passengers(spark, data_dir).agg(
        F.max("Age").alias("max_age"), F.min("Age").alias("min_age"), F.sum("Age").alias("sum_age")
    )


def count_present(df: DataFrame) -> DataFrame:
    """One row: non-NULL values of every column, under the column's name."""
    return df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])


def passenger_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing values of every passenger column, in one row."""
    return count_present(load_passengers(spark, data_dir).select(*PASSENGER_COLUMNS))


def class_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest age per class."""
    return load_passengers(spark, data_dir).groupBy("Pclass").agg(F.max("Age").alias("max_age"))


def _age_stats():
    return [F.max("Age").alias("max_age"), F.min("Age").alias("min_age")]


def class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum, minimum, sum and mean age per class."""
    return load_passengers(spark, data_dir).groupBy("Pclass").agg(
        *_age_stats(), F.sum("Age").alias("sum_age"), F.avg("Age").alias("avg_age")
    )


def aggregate_by_spec(df: DataFrame, key: str, spec: dict[str, str]) -> DataFrame:
    """A different aggregate per column, named ``<func>_<column>``."""
    funcs = {"max": F.max, "min": F.min, "sum": F.sum, "avg": F.avg, "mean": F.avg, "count": F.count}
    exprs = []
    for column, func in spec.items():
        label = "avg" if func == "mean" else func
        exprs.append(funcs[func](column).alias(f"{label}_{column}"))
    return df.groupBy(key).agg(*exprs)


def class_column_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest age, sibling total and mean fare per class."""
    passengers = load_passengers(spark, data_dir)
    out = aggregate_by_spec(passengers, "Pclass", {"Age": "max", "SibSp": "sum", "Fare": "mean"})
    return out.select("Pclass", "max_Age", F.col("sum_SibSp").cast("bigint"), "avg_Fare")


def old_classes_having(spark: SparkSession, data_dir: str, limit: float = 70) -> DataFrame:
    """Filter after grouping: classes whose oldest passenger is over the limit."""
    passengers = load_passengers(spark, data_dir)
    stats = passengers.groupBy("Pclass").agg(*_age_stats(), F.avg("Age").alias("avg_age"))
    return stats.filter(F.col("max_age") > limit)


def old_passengers_by_class(spark: SparkSession, data_dir: str, limit: float = 70) -> DataFrame:
    """Filter before grouping: only passengers over the limit are counted."""
    passengers = load_passengers(spark, data_dir)
    return (
        passengers.filter(F.col("Age") > limit)
        .groupBy("Pclass")
        .agg(F.count(F.lit(1)).alias("passengers"), *_age_stats(), F.avg("Age").alias("avg_age"))
    )


def passenger_survival_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and sex: passengers, survivors and the survival rate."""
    passengers = load_passengers(spark, data_dir)
    return passengers.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.sum("Survived").cast("bigint").alias("survivors"),
        F.avg("Survived").alias("survival_rate"),
    )


# ------------------------------------------------------------------ sorts

def sort_names_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passengers numbered by name descending in code-point order."""
    passengers = load_passengers(spark, data_dir).select("PassengerId", "Name")
    ranked = with_position(passengers, [F.col("Name").desc(), F.col("PassengerId").asc()])
    return ranked.select("position", "PassengerId", "Name")


def sort_multi_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passengers numbered by class and fare, both descending."""
    passengers = load_passengers(spark, data_dir).select("PassengerId", "Pclass", "Fare")
    ranked = with_position(
        passengers, [F.col("Pclass").desc(), F.col("Fare").desc(), F.col("PassengerId").asc()]
    )
    return ranked.select("position", "PassengerId", "Pclass", "Fare")


def sort_mixed_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passengers numbered by class ascending and age descending, NULL ages last."""
    passengers = load_passengers(spark, data_dir).select("PassengerId", "Pclass", "Age")
    ranked = with_position(
        passengers,
        [F.col("Pclass").asc(), F.col("Age").desc_nulls_last(), F.col("PassengerId").asc()],
    )
    return ranked.select("position", "PassengerId", "Pclass", "Age")


def sort_project(spark: SparkSession, data_dir: str, project_first: bool = True) -> DataFrame:
    """Names and ages by age (NULL first) then name. Projecting before or
    after the sort prunes the scan to the same columns either way."""
    passengers = load_passengers(spark, data_dir)
    order = [F.col("Age").asc_nulls_first(), F.col("Name").asc(), F.col("PassengerId").asc()]
    if project_first:
        ranked = with_position(passengers.select("PassengerId", "Name", "Age"), order)
    else:
        ranked = with_position(passengers, order)
    return ranked.select("position", "Name", "Age")


def top_fares(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest fares, ranked."""
    passengers = load_passengers(spark, data_dir).select("PassengerId", "Name", "Fare")
    best = top_k(passengers, [F.col("Fare").desc(), F.col("PassengerId").asc()], n)
    return best.select("rank", "PassengerId", "Name", "Fare")


# ------------------------------------------------------- text and UDFs

def mask_passenger_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name with all but its first and last character starred."""
    passengers = load_passengers(spark, data_dir)
    return passengers.select("PassengerId", mask_name(F.col("Name")).alias("masked_name"))


def register_squared(spark: SparkSession, name: str = "squared") -> None:
    """Register ``name`` for SQL text: an Arrow-batched function that
    squares an integer and is declared to return a 64-bit integer."""

    # Defined here so that workers receive the function itself.
    @F.pandas_udf(LongType())
    def squared(x: pd.Series) -> pd.Series:
        values = x.astype("Int64")
        return values * values

    spark.udf.register(name, squared)


def register_squared_untyped(spark: SparkSession, name: str = "squared_text") -> None:
    """Register the squaring function with no declared result type; Spark
    then returns its result as a string. Rows reach it in Arrow batches."""

    def squared(x):
        return None if x is None else x * x

    spark.udf.register(name, F.udf(squared, useArrow=True))


def udf_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """SibSp squared by the typed function, called from SQL text."""
    load_passengers(spark, data_dir).createOrReplaceTempView("passengers")
    register_squared(spark)
    return spark.sql(
        "SELECT PassengerId, SibSp, squared(SibSp) AS sibsp_squared FROM passengers"
    )


def udf_default_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """SibSp squared by the untyped function, which returns text."""
    load_passengers(spark, data_dir).createOrReplaceTempView("passengers")
    register_squared_untyped(spark)
    return spark.sql(
        "SELECT PassengerId, SibSp, squared_text(SibSp) AS sibsp_squared FROM passengers"
    )


# ------------------------------------------------------------ DuckDB SQL

# Passengers named like the passenger with the smallest PassengerId.
PASSENGER_NAME_FILTER_SQL = """
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
FROM passengers WHERE Name = (SELECT Name FROM passengers ORDER BY PassengerId LIMIT 1)
"""

# Class-and-sex or age condition.
PASSENGER_BOOLEAN_FILTER_SQL = """
SELECT PassengerId, Pclass, Sex, Age FROM passengers
WHERE (Pclass = 1 AND Sex = 'female') OR Age > 60
"""

# Upper-cased names matching '%A%'.
PASSENGER_NAME_LIKE_SQL = """
SELECT PassengerId, Name, upper(Name) AS upper_name FROM passengers WHERE upper(Name) LIKE '%A%'
"""

# Row count.
PASSENGER_COUNT_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS passengers FROM passengers"

# Age extremes and sum.
PASSENGER_AGE_EXTREMES_SQL = """
SELECT max(Age) AS max_age, min(Age) AS min_age, sum(Age) AS sum_age FROM passengers
"""

# Non-NULL values per column.
PASSENGER_COLUMN_COUNTS_SQL = "SELECT " + ", ".join(
    f"CAST(count({c}) AS BIGINT) AS {c}" for c in PASSENGER_COLUMNS
) + " FROM passengers"

# Oldest age per class.
CLASS_MAX_AGE_SQL = "SELECT Pclass, max(Age) AS max_age FROM passengers GROUP BY Pclass"

# Age statistics per class.
CLASS_STATS_SQL = """
SELECT Pclass, max(Age) AS max_age, min(Age) AS min_age, sum(Age) AS sum_age, avg(Age) AS avg_age
FROM passengers GROUP BY Pclass
"""

# A different aggregate per column, per class.
CLASS_COLUMN_SPEC_SQL = """
SELECT Pclass, max(Age) AS max_Age, CAST(sum(SibSp) AS BIGINT) AS sum_SibSp, avg(Fare) AS avg_Fare
FROM passengers GROUP BY Pclass
"""

# Classes whose oldest passenger is over 70 (HAVING).
OLD_CLASSES_HAVING_SQL = """
SELECT Pclass, max(Age) AS max_age, min(Age) AS min_age, avg(Age) AS avg_age
FROM passengers GROUP BY Pclass HAVING max(Age) > 70
"""

# Passengers over 70, grouped by class (WHERE).
OLD_PASSENGERS_BY_CLASS_SQL = """
SELECT Pclass, CAST(count(*) AS BIGINT) AS passengers, max(Age) AS max_age, min(Age) AS min_age,
       avg(Age) AS avg_age
FROM passengers WHERE Age > 70 GROUP BY Pclass
"""

# Names descending by code point.
SORT_NAMES_DESC_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Name DESC, PassengerId) AS BIGINT) AS position, PassengerId, Name
FROM passengers
"""

# Class then fare, both descending.
SORT_MULTI_DESC_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Pclass DESC, Fare DESC, PassengerId) AS BIGINT) AS position,
       PassengerId, Pclass, Fare
FROM passengers
"""

# Class ascending, age descending with NULL last.
SORT_MIXED_DIRECTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Pclass ASC, Age DESC NULLS LAST, PassengerId) AS BIGINT) AS position,
       PassengerId, Pclass, Age
FROM passengers
"""

# Names and ages by age (NULL first) then name.
SORT_PROJECT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Age ASC NULLS FIRST, Name ASC, PassengerId) AS BIGINT) AS position,
       Name, Age
FROM passengers
"""

# Ten highest fares.
TOP_FARES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Fare DESC, PassengerId) AS INTEGER) AS rank, PassengerId, Name, Fare
FROM passengers ORDER BY Fare DESC, PassengerId LIMIT 10
"""

# First and last character kept, the rest starred.
MASK_PASSENGER_NAMES_SQL = """
SELECT PassengerId,
       CASE WHEN Name IS NULL THEN NULL
            WHEN length(Name) >= 3 THEN left(Name, 1) || repeat('*', length(Name) - 2) || right(Name, 1)
            WHEN length(Name) = 1 THEN Name || Name
            ELSE Name END AS masked_name
FROM passengers
"""

# Typed squared function.
UDF_SQUARED_SQL = """
SELECT PassengerId, SibSp, CAST(SibSp AS BIGINT) * SibSp AS sibsp_squared FROM passengers
"""

# Untyped squared function: the square as text.
UDF_DEFAULT_STRING_SQL = """
SELECT PassengerId, SibSp, CAST(CAST(SibSp AS BIGINT) * SibSp AS VARCHAR) AS sibsp_squared FROM passengers
"""

# Passengers, survivors and survival rate per class and sex.
PASSENGER_SURVIVAL_BY_CLASS_SQL = """
SELECT Pclass, Sex, CAST(count(*) AS BIGINT) AS passengers, CAST(sum(Survived) AS BIGINT) AS survivors,
       avg(Survived) AS survival_rate
FROM passengers GROUP BY Pclass, Sex
"""
