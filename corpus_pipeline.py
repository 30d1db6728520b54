"""From raw documents to training data: clean, de-duplicate, decontaminate, mix and encode.

Each stage takes the documents its predecessor kept, as stored, and all but the
last return documents again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from levelscope.llm import decontamination, mixing, near_dedup, token_files, toxicity
from levelscope.llm.jobs import END_ID, TOKENIZER_FILE
from levelscope.llm.storage import stored
from levelscope.session import work_path
from levelscope.sources.tables import table_path


def _small_batches(spark: SparkSession) -> None:
    """Documents can be long, so fewer of them than Spark's default go to a Python worker at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier trained on the ``labels`` table finds toxic."""
    _small_batches(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.train(toxicity.with_labels(docs, labels)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    _small_batches(spark)
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes of every source what its target weight asks for, some documents twice, in random order."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents as compressed token ids, in the mix's order, and reports each one from the files."""
    _small_batches(spark)
    path = work_path(spark, "token-corpus")
    token_files.write_corpus(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID, by_id=False)
    return token_files.read_documents(spark, path, with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
