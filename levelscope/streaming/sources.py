"""Append-only streams over the telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levelscope.sources.schemas import TABLE_SCHEMAS
from levelscope.sources.tables import table_path


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads table ``name`` as an append-only stream with its declared schema.

    A table stored as a folder of part files is streamed from that folder;
    a table stored as one file is streamed from its parent folder, filtered
    to that file name. New files are picked up in arrival order.
    """
    path = table_path(base, name)
    files = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(base)
    return reader.parquet(path)
