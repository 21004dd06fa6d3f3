"""Tables in the shared folder, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.files import file_system


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` as a Parquet table in a new folder that all executors share.

    Later steps read the files instead of computing ``df`` again, also after
    the loss of an executor.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_task_each(rows: DataFrame, column: str) -> DataFrame:
    """Few rows that stand for much work, such as names of files, each in a task of its own.

    Ranges deal them out evenly, and a given number of tasks is not merged although the rows are small.
    """
    return rows.repartitionByRange(max(1, rows.count()), column)


def hashed_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """Up to ``most`` rows with different identifiers, those with the smallest hashes.

    Only identifiers are sorted, so tasks pass on no texts beyond the sample's.
    """
    ids = rows.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(F.xxhash64(id_col), id_col).limit(most)
    return rows.join(F.broadcast(ids), id_col).dropDuplicates([id_col])


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this run has written under ``run_dir`` and no longer needs."""
    fs, make = file_system(spark, path)
    fs.delete(make(path), True)
