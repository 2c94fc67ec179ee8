"""From raw documents to training sequences, one stored stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; :func:`run`
writes it as Parquet and hands what it reads back to the next stage, so that a
lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerops.llm import mixing, near_texts, packing, quality, secrets
from ledgerops.llm.common import stored
from ledgerops.llm.jobs import END_ID


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or lie far from the bulk of their language and source."""
    return quality.judge_quality(quality.text_statistics(docs)).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the least doc_id."""
    return near_texts.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by its kind; no document is dropped."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take from each source what its weight asks for: documents whole, several times or in part."""
    mixed = mixing.materialise_mix(mixing.plan_mix(mixing.sized(docs)))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
