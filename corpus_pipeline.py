"""Prepare a folder's ``documents`` for training: filter, deduplicate, redact, mix, pack.

``STAGES`` lists the steps in order, each a function of the session, the
documents that the step before left, and the folder of tables. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.jobs import documents, tokenizer_file
from payrisk.llm.mixing import mix_sources
from payrisk.llm.near_dedup import drop_near_duplicates
from payrisk.llm.packing import pack
from payrisk.llm.quality import keep_quality
from payrisk.llm.secret_scan import redact_secrets
from payrisk.session import written
from payrisk.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, trusting those labelled good."""
    return keep_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, its credentials replaced by a mark and n_chars counted anew."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of rare sources up to twice."""
    return mix_sources(docs, repetitions=2.0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_duplicates),
    ("secret scan", remove_secrets),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next reads it."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
