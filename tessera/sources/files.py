"""File and table readers and writers.

Readers return lazy DataFrames, so filters and column choices made later
reach the scan (Parquet gets pushed filters and a pruned read schema).
Writers replace or append whole datasets; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options that keep free text unchanged through a write and a read:
# quotes are escaped by doubling, no whitespace is trimmed, records may span
# lines but end with a line feed only (so text may hold any line break), and NULL is kept apart from the empty string (the writer quotes an
# empty string as "" and the reader turns that back into an empty string).
CSV_TEXT_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\u0000",
    "encoding": "UTF-8",
}


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` (local, HDFS or object store) and a maker of its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: column ``value``."""
    return spark.read.text(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
) -> DataFrame:
    """CSV with a header. Pass ``schema`` to skip the inference scan;
    without one, types are inferred as the lesson code does."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_glob(
    spark: SparkSession, pattern: str, schema: StructType | str | None = None
) -> DataFrame:
    """Many CSV files, named by a glob such as ``trips/*``, as one table."""
    return read_csv(spark, pattern, schema=schema)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """A Parquet file or directory, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Response files landed one per file (JSON bodies) as rows of
    (source, body): the whole text of each file, parsed later per row so
    that one unreadable file is quarantined instead of failing the read."""
    return spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("source"), F.col("value").alias("body")
    )


def read_sink(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows a stream sink holds at ``path``. A sink that never received a
    batch (empty input) has no folder yet; it reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if getattr(error, "getCondition", lambda: None)() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet dataset at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    """Store rows as the new table ``table`` at ``path``, laid out by ``key``.

    Rows of one key share a bucket, so joins and groupings by it need no shuffle.
    Repartitioning first gives each bucket one file.
    """
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.option("path", path).format("parquet").saveAsTable(table)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Export as CSV parts under ``path``, text kept exactly."""
    df.write.mode(mode).options(**CSV_TEXT_OPTIONS).option("header", header).csv(path)


def read_text_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Read CSV written by :func:`write_csv`, columns by position."""
    return (
        spark.read.schema(schema)
        .options(**CSV_TEXT_OPTIONS)
        .option("header", header)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def create_table_if_missing(
    spark: SparkSession, name: str, columns_ddl: str, location: str | None = None
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` as a Parquet table."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet{loc}")


def append_csv_by_position(
    spark: SparkSession, csv_path: str, table: str, header: bool = False
) -> None:
    """Append headerless CSV files to ``table``, matching columns by position."""
    schema = spark.table(table).schema
    read_text_csv(spark, csv_path, schema, header=header).write.insertInto(table)
