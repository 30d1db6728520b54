"""Reading the telemetry tables.

A table lives at ``<base>/<name>.parquet`` (a file or a directory of part
files). ``Tables`` bundles the lazily opened inputs of one run so that plan
functions can take exactly the frames they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from levelscope.sources.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads one telemetry table with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan by
    Catalyst, so callers should not select columns eagerly here.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Tables:
    """The inputs of the reports, opened lazily from one base folder."""

    spark: SparkSession
    base: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def games(self) -> DataFrame:
        return self._read("games")

    @property
    def resources(self) -> DataFrame:
        return self._read("resources")

    @property
    def levels(self) -> DataFrame:
        return self._read("levels")

    @property
    def rounds(self) -> DataFrame:
        return self._read("rounds")

    @property
    def game_activity(self) -> DataFrame:
        return self._read("game_activity")

    @property
    def account_activity(self) -> DataFrame:
        return self._read("account_activity")

    @property
    def blacklist(self) -> DataFrame:
        return self._read("blacklist")
