"""The corpus jobs over a folder of tables: (spark, table_dir) -> DataFrame.

Vocabulary files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickfold.llm import (
    audit, copies, fingerprints, licenses, lines, packing, personal, quality, repeats, sharding, tokens, toxicity,
)
from clickfold.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _table(spark: SparkSession, table_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def token_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return tokens.round_trip(spark, _table(spark, table_dir), vocabulary_path())


def repeated_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of every document repeats long strings from elsewhere."""
    return repeats.repeat_report(_table(spark, table_dir))


def fingerprint_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash."""
    return fingerprints.fingerprint_groups(_table(spark, table_dir))


def quality_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts, distances to the language references and the verdict for every document."""
    return quality.verdicts(_table(spark, table_dir))


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.document_licenses(_table(spark, table_dir))


def copy_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact copies and the one of each group that stays."""
    return copies.copy_groups(_table(spark, table_dir))


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.piece_digests(_table(spark, table_dir), vocabulary_path())


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones."""
    return toxicity.toxicity_scores(_table(spark, table_dir), _table(spark, table_dir, "labels"))


def personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal.personal_report(_table(spark, table_dir))


def repeated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line up to one edit."""
    return lines.line_report(_table(spark, table_dir))


def filter_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each of five text filters removes, for every order in which they can run."""
    return audit.audit_filters(_table(spark, table_dir), _table(spark, table_dir, "labels"))


def balanced_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """The shard of every document and its place there."""
    return sharding.shard_places(_table(spark, table_dir))
