"""Prepare the documents of a folder for training: filter, deduplicate, mask and pack them.

Each stage works on all documents that the one before it left, and its result is written
as Parquet before the next one starts, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecask.llm import near_duplicates, packing, personal_data, quality_classifier, quality_rules
from lakecask.llm.jobs import documents, vocabulary
from lakecask.llm.storage import stored
from lakecask.sources.tables import read_named


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the trained classifier doesn't take for bad ones."""
    scored = quality_classifier.classify_quality(docs, read_named(spark, sf_dir, "labels"), into="_score")
    return scored.where(F.coalesce("_score", F.lit(1.0)) >= 0.5).select(docs.columns)


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge_quality(docs, into="_measures").where("_measures.kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of up to 2048 ids: one row for each piece, with its ids and its place."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
