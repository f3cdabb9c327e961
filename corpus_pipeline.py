"""From raw documents to packed training sequences.

Each stage takes all that the one before kept, written as Parquet and read
again, so a lost executor costs one stage's tasks and not the whole run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.llm import harmonic, neardup, private, quality, toxicity
from crumbwise.sources.tables import table_path
from crumbwise.workspace import fresh_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """After a change of texts: ``n_chars``, where documents have it, says their length again."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most toxic passage scores below one half."""
    scored = toxicity.score_toxicity(docs, toxicity.corpus_model(spark, sf_dir), into="__score")
    return scored.where("__score < 0.5").select(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that a host repeats everywhere."""
    return _recounted(quality.clean(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.one_of_each(docs)


def redact_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _recounted(private.redacted(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all remaining documents, and their places in sequences of 4096."""
    return harmonic.packed_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], harmonic.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("private data", redact_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the stages' tables stay in the session's shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
