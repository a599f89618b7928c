"""Turn raw documents into a mixed, encoded training corpus.

Each stage takes (spark, docs, data_dir), works on everything the stage before it
kept, and is written to shared storage before the next one starts. ``data_dir``
holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clicktier.llm import mixing, near_duplicates, pieces, quality_rules, toxicity
from clicktier.session import work_area


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs, quality_rules.fit_trusted(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.keep_civil(docs, toxicity.fit_lexicon(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share 80 percent of their shingles or more."""
    return near_duplicates.keep_one(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in mixed order, left out or repeated so that each source meets its target."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix, checked by decoding them."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), ["doc_id", "source"])


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs, base = spark.read.parquet(f"{data_dir}/documents.parquet"), work_area(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
