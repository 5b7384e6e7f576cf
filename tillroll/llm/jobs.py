"""Jobs over the corpus tables: one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import line_frequency, line_windows, mixing, near_copies, packing, quality_classifier, shards, toxicity, url_blocks, winnowing
from tillroll.llm import repeated_bytes as repeats
from tillroll.sources.tables import read_table


def mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix at the sources' weights takes of each document."""
    return mixing.document_shares(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether the quality rules keep it."""
    return line_frequency.quality_report(read_table(spark, data_dir, "documents"))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited form, with their likeness."""
    return winnowing.fingerprint_report(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages that stood earlier in the corpus."""
    return line_windows.line_report(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its address and its aliases."""
    return url_blocks.page_verdicts(read_table(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document stands in the training sequences."""
    return packing.packed(read_table(spark, data_dir, "documents"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the class of its near copies."""
    return near_copies.text_classes(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document with a classifier trained on the labelled ones."""
    return quality_classifier.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, in strings of 400 bytes and more."""
    return repeats.repeat_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of each document with a network trained on the labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard once one is appended."""
    return shards.shard_report(read_table(spark, data_dir, "documents"))
