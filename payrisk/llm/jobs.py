"""The text operators applied to a folder of tables, each ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.language import identify_languages, learn
from payrisk.llm.mixing import mix_sources
from payrisk.llm.near_dedup import near_duplicates
from payrisk.llm.packing import pack
from payrisk.llm.quality import judge_quality
from payrisk.llm.repeated_text import remove_repeated
from payrisk.llm.secret_scan import scan_secrets
from payrisk.llm.token_alignment import align_tokenizers
from payrisk.llm.word_bpe import decode_ids, encode_texts
from payrisk.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document, trusting those labelled good."""
    return judge_quality(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default the environment
    variable TOKENIZER_DIR names it.
    """
    return pack(documents(spark, data_dir), tokenizer_file(tokenizer_dir))


def tokenizer_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default the environment
    variable TOKENIZER_DIR names it.
    """
    tokenizer = tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    rows = decode_ids(encode_texts(documents(spark, data_dir), tokenizer), tokenizer)
    return rows.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie over every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``;
    by default the environment variable TOKENIZER_DIR names it.
    """
    files = tokenizer_file(tokenizer_dir), tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokenizers(documents(spark, data_dir), *files).withColumn("groups_sha256", digest).drop("groups")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's places in a mix that repeats rare sources up to twice."""
    mixed = mix_sources(documents(spark, data_dir), repetitions=2.0)
    return mixed.select("doc_id", "source", "mix_pass", "mix_weight", "mix_place")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word runs."""
    return near_duplicates(documents(spark, data_dir), words=4, percent=80)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    The quarter whose ids have remainder 2 is held out to measure accuracy.
    """
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur elsewhere too."""
    return remove_repeated(documents(spark, data_dir), 200).drop("spans")
