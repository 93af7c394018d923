"""From raw documents to token shards for training.

The stages run one after the other. Each takes the documents that the one
before kept, and all but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.llm import decontamination, language_id, mixing, near_duplicates, token_shards
from campusflow.llm.stored import read_columns, stored
from campusflow.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language: null texts and texts
    without a letter. The languages are learned from ``docs`` itself; if none
    of them names one, everything with a letter stays."""
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(model.column("text").getField("lang") != language_id.UNDETERMINED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of near-duplicate documents the one with the least id. Documents
    without an id all stay."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select(F.col("id").alias("copy"))
    return docs.join(stored(copies, "copies"), docs["doc_id"] == F.col("copy"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a question of the table ``benchmark``."""
    leaks = decontamination.find_leaks(docs, read_columns(spark, sf_dir, "benchmark", "item_id", "text"))
    leaks = stored(leaks.select(F.col("id").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, docs["doc_id"] == F.col("leak"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: documents come cut, whole or
    twice, as the mix takes them."""
    mixed = mixing.mix_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards in training order to a new folder of the shared
    one, and return where each document lies in them."""
    path = scratch_path(spark, "token-shards")
    vocabulary = token_shards.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_shards.write_training_order(docs, vocabulary, path).withColumn("path", F.concat(F.lit(f"{path}/shard="), F.col("shard")))


STAGES = [
    ("known languages", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each result written once
    in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
