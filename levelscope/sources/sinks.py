"""Table sinks: overwrite, register, and date-partition replacement.

Reports are stored as Parquet. A whole-table report is overwritten in one
write and registered in the catalog. Date-partitioned reports replace whole
dates: the rows of the recomputed dates are written with a dynamic partition
overwrite (other dates are untouched) and recomputed dates without rows are
cleared with a static partition overwrite, so an empty result clears a date.

Long jobs over many dates record finished dates in a progress log next to the
table. A stopped job that is started again with the same parameters skips the
dates it finished; a job that completed, or one with other parameters, starts a
new pass, so it recomputes every date.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType,
                   partition_cols: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Registers ``path`` as external table ``name`` unless it already exists.

    An existing table whose schema or location differs is re-registered
    (only the catalog entry is replaced; data is never dropped).
    """
    if spark.catalog.tableExists(name):
        if _same_schema(spark.table(name).schema, schema) and _bare(table_location(spark, name)) == _bare(path):
            return
        spark.sql(f"DROP TABLE {_quote(name)}")
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({_ddl(schema)}) USING {fmt}{parts} LOCATION '{path}'")


def table_location(spark: SparkSession, name: str) -> str:
    """Where table ``name`` lies, or where it belongs in the warehouse if it does not exist yet."""
    if spark.catalog.tableExists(name):
        found = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").first()
        if found is not None:
            return found["data_type"]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name.replace('.', '/')}"


def _bare(path: str) -> str:
    """A path to compare: a local one may or may not name its scheme."""
    return re.sub("^file:/*", "/", path).rstrip("/")


def _recover(spark: SparkSession, name: str) -> None:
    """Makes partitions written by path visible through the catalog table."""
    spark.catalog.recoverPartitions(name)


def overwrite_table(spark: SparkSession, df: DataFrame, path: str, name: str | None = None,
                    fmt: str = "parquet", even_files: bool = True) -> DataFrame:
    """Replaces the data and the schema of table ``name``, or of the files at ``path`` without a name.

    A table is written to a new folder under ``path`` and points to it once it is
    complete, so a write that fails leaves the old table as it was. Folders of
    earlier versions stay for readers that still use them. ``even_files`` moves
    all rows once more for files of similar size. Returns the stored table as read
    back.
    """
    if even_files:
        df = df.hint("rebalance")
    if name is None:
        df.write.mode("overwrite").format(fmt).save(path)
        return spark.read.format(fmt).load(path)
    version = f"{re.sub('/version-[0-9a-f]+$', '', path.rstrip('/'))}/version-{uuid.uuid4().hex}"
    df.write.format(fmt).save(version)
    if spark.catalog.tableExists(name) and _same_schema(spark.table(name).schema, df.schema):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{version}'")
    else:
        register_table(spark, name, version, df.schema, fmt=fmt)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _same_schema(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def materialize(spark: SparkSession, df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Stores an intermediate result and continues from the stored copy.

    This cuts the lineage: later stages and retries read the stored files
    instead of recomputing the inputs. The rows are written where they are.
    """
    return overwrite_table(spark, df, path, name, even_files=False)


def replace_dates(spark: SparkSession, df: DataFrame, name: str, path: str, part_col: str,
                  dates: Sequence[dt.date]) -> None:
    """Replaces the partitions of ``dates`` in table ``name`` with the rows of ``df``.

    Rows dated outside ``dates`` are not written. Dates of ``dates`` without a
    row are cleared. Partition columns come last in the stored layout.
    """
    wanted = sorted(set(dates))
    # Rebalanced by the partition column: adaptive execution merges small
    # partitions and splits large ones, so each date gets a few well-sized
    # files instead of one file per task.
    rows = df.where(F.col(part_col).isin(wanted)).hint("rebalance", part_col)
    seen = Observation(f"dates-{uuid.uuid4().hex[:8]}")
    (
        rows.observe(seen, F.collect_set(F.col(part_col)).alias("written"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(path)
    )
    written = set(seen.get.get("written") or [])
    register_table(spark, name, path, _partitioned_schema(df.schema, part_col), partition_cols=[part_col])
    _recover(spark, name)
    empty_dates = [d for d in wanted if d not in written]
    if empty_dates:
        data_cols = [f for f in df.schema.fields if f.name != part_col]
        empty = spark.createDataFrame([], StructType(data_cols))
        view = f"_empty_{uuid.uuid4().hex[:8]}"
        empty.createOrReplaceTempView(view)
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for d in empty_dates:
            spark.sql(
                f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION (`{part_col}` = DATE'{d.isoformat()}') "
                f"SELECT {cols} FROM {view}"
            )
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)


def _partitioned_schema(schema: StructType, part_col: str) -> StructType:
    fields = [f for f in schema.fields if f.name != part_col] + [f for f in schema.fields if f.name == part_col]
    return StructType(fields)


class ProgressLog:
    """Finished dates of a resumable multi-date job, stored under ``path``.

    Each finished chunk appends one small Parquet file ``(pass_no, done_dt,
    complete, run)``; ``run`` names the parameters of the job. The log is read and written through Spark, so it works on
    any file system the cluster uses.
    """

    SCHEMA = "pass_no int, done_dt date, complete boolean, run string"

    def __init__(self, spark: SparkSession, path: str, run: str = ""):
        self.spark = spark
        self.path = path
        self.run = run

    def _newest_pass(self) -> list[Row]:
        try:
            log = self.spark.read.schema(self.SCHEMA).parquet(self.path)
            newest = log.agg(F.max("pass_no")).first()[0]
            return log.where(F.col("pass_no") == newest).collect()
        except Exception as err:  # the log does not exist yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise

    def current_pass(self) -> tuple[int, set[dt.date]]:
        """The pass to work on and the dates it already finished."""
        rows = self._newest_pass()
        if not rows:
            return 1, set()
        if any(r.complete or r.run != self.run for r in rows):
            return rows[0].pass_no + 1, set()
        return rows[0].pass_no, {r.done_dt for r in rows}

    def record(self, pass_no: int, dates: Sequence[dt.date], complete: bool = False) -> None:
        rows = [(pass_no, d, False, self.run) for d in dates]
        if complete:
            rows.append((pass_no, None, True, self.run))
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def write_dates_resumable(spark: SparkSession, build: Callable[[list[dt.date]], DataFrame], name: str, path: str,
                          part_col: str, dates: Sequence[dt.date], chunk_size: int = 31,
                          progress_path: str | None = None,
                          on_chunk: Callable[[list[dt.date]], None] | None = None,
                          schema: StructType | None = None, run: str = "") -> DataFrame:
    """Builds and stores a date-partitioned table chunk by chunk, resumably.

    ``build(chunk)`` returns the rows of the dates in ``chunk``; each chunk is
    computed as one Spark job and replaces those dates whole. After a chunk is
    stored its dates are recorded, so a restart skips them. ``on_chunk`` is
    called after each stored chunk (used by tests to simulate a stop).
    ``schema`` is the shape of the rows; without it, it is taken from the
    plan of ``build`` on the first date. ``run`` names further parameters that
    the rows depend on: only a run with equal dates and parameters resumes a
    stopped one. Returns the stored rows of ``dates``.
    """
    log = ProgressLog(spark, progress_path or f"{path.rstrip('/')}_progress", f"{min(dates)} to {max(dates)} {run}")
    shape = schema or build(sorted(set(dates))[:1]).schema
    register_table(spark, name, path, _partitioned_schema(shape, part_col), partition_cols=[part_col])
    pass_no, done = log.current_pass()
    todo = [d for d in sorted(set(dates)) if d not in done]
    for start in range(0, len(todo), chunk_size):
        chunk = todo[start:start + chunk_size]
        replace_dates(spark, build(chunk), name, path, part_col, chunk)
        log.record(pass_no, chunk)
        if on_chunk is not None:
            on_chunk(chunk)
    log.record(pass_no, [], complete=True)
    spark.catalog.refreshTable(name)
    lo, hi = min(dates), max(dates)
    return spark.table(name).where(F.col(part_col).between(F.lit(lo), F.lit(hi)))
