"""The corpus pipeline: from raw documents to packed training sequences.

Five stages run one after the other: quality rules, exact copies, near copies, personal data
and packing. Each stage works on all that the one before it kept. Its result is written as
Parquet to the shared folder and read back, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfold.llm import copies, fingerprints, packing, personal, quality
from clickfold.llm.queries import vocabulary_path
from clickfold.session import fresh_dir
from clickfold.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of linked fingerprints."""
    return fingerprints.drop_near_copies(docs, shingle_words=3, max_bits=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths counted anew."""
    return personal.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its tokens and its place in a training sequence."""
    return packing.balance_steps(packing.pack_documents(docs, vocabulary_path()))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents table, after all stages."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
