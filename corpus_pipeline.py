"""Prepare a document collection for training: five stages, each stored before the next reads it.

Toxic documents go, one document of each group of near-duplicates stays, secrets are
masked, sources are mixed to their target weights, and the texts are encoded as token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.llm import byte_bpe, jobs, mixing, secret_scan, simhash, toxicity
from ghgledger.session import work_dir
from ghgledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model, fitted to the labels under ``sf_dir``, scores 0.5 or more."""
    model = jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts."""
    masked = secret_scan.remove_secrets(docs, jobs.secret_filter(spark))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks for."""
    return mixing.mix_sources(docs)[1]


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``lossless`` says whether the ids decode to the same bytes."""
    coded = docs.select("doc_id", "lang", "source", "text",
                        byte_bpe.bpe_round_trip(F.col("text"), byte_bpe.read_vocabulary(spark)).alias("coded"))
    same = F.col("coded.decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"), same.alias("lossless"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; results are stored in the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
