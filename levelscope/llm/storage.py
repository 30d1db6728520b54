"""Intermediate tables of the corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from levelscope.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared work folder and continues from the files.

    Later steps, retries and lost executors then read the files instead of
    computing the plan again, and joins above see plain scans, whose skewed
    partitions adaptive execution can split.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
