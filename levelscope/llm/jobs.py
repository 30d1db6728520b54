"""Runnable corpus jobs: each takes a session and the folder of the tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    pieces,
    token_files,
    toxicity,
    whitening,
)
from levelscope.session import work_path
from levelscope.sources.tables import table_path

#: The tokenizer file of the token-id output, in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: The model file of the piece encoding, in the same folder.
PIECE_MODEL = "piece_bpe_32k.model"
WHITENED_SCHEMA = """vec_id long, component int, n long, deviation long, whitened double, explained double,
    identity_error double"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def token_output_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as compressed token ids and reports each document from the files read back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = work_path(spark, "token-corpus")
    token_files.write_corpus(_table(spark, folder, "documents"), path, tokenizer, END_ID)
    return token_files.read_documents(spark, path, with_ids=False)


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources at their target weights takes, and into which shards."""
    planned = mixing.plan_mix(_table(spark, folder, "documents"), ["doc_id"])
    return planned.select("doc.doc_id", "size", "source_size", "target",
                          (F.size("copies") * F.col("size")).alias("taken"), F.col("copies.shard").alias("shards"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled documents outside the held-out fifth."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(5, 0)
    model = toxicity.train(toxicity.with_labels(docs.where(~held_out), _table(spark, folder, "labels")))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(4, 2)
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items are found in which documents."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the class of near duplicates it belongs to."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages of several lines that an earlier document has."""
    return line_dedup.remove_repeated_passages(_table(spark, folder, "documents"))


def whitened_embeddings_job(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """Every embedding's place on the main components of all distinct embeddings, scaled to unit variance."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whitening.in_steps(F.col("embedding")).alias("x"))
    model = whitening.fit(vectors, components)
    if model is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    explained = F.element_at(F.lit((model.variances / model.total_variance).tolist()), F.col("component"))
    return (
        whitening.whiten(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .withColumn("component", F.col("place") + 1)
        .select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
    )


def piece_round_trip_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's piece ids and of the text that they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    decoded = pieces.decode_pieces(pieces.encode_pieces(_table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
