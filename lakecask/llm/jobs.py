"""The corpus operators applied to whole tables of a folder; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_named
from . import (bpe, embedding_duplicates, mixing, near_duplicates, packing, personal_data, phrases,
               quality_classifier, quality_rules, secrets)
from .spans import listed, of_kinds


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "documents")


def _span_columns(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """Number of spans of each kind, a digest of these kinds' spans, and all spans as text."""
    counts = [F.size(of_kinds(F.col(spans), kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    digest = F.sha2(listed(of_kinds(F.col(spans), *kinds)), 256)
    return [*counts, digest.alias("base_sha256"), listed(F.col(spans)).alias("spans")]


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans of personal data, their number by kind and a digest of the base kinds."""
    found = personal_data.find_personal_data(documents(spark, tables_dir).select("doc_id", "text"), into="found")
    return found.select("doc_id", *_span_columns("found", personal_data.BASE_KINDS))


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans of secrets, their number by kind and a digest of the base kinds."""
    found = secrets.find_secrets(documents(spark, tables_dir).select("doc_id", "text"), into="found")
    return found.select("doc_id", *_span_columns("found", secrets.BASE_KINDS))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of words, symbols and repeats, distances from its language, and the verdict."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    return quality_rules.judge_quality(docs, into="measures").select("doc_id", "measures.*")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: digests of its token ids and of the text decoded from them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    path = vocabulary("byte_bpe_50k.json")
    both = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its place in the packed sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), vocabulary("word_bpe_49k.json"), with_ids=False)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the chance that it is of good quality, and whether it is kept."""
    scored = quality_classifier.classify_quality(documents(spark, tables_dir), read_named(spark, tables_dir, "labels"))
    return scored.select("doc_id", "quality_score", (F.coalesce("quality_score", F.lit(1.0)) >= 0.5).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of four-word shingles and its group of near duplicates."""
    return near_duplicates.find_near_duplicates(documents(spark, tables_dir), words=4)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: how many others of its label are nearly parallel, and its group of them."""
    return embedding_duplicates.find_near_vectors(read_named(spark, tables_dir, "embeddings"))


def best_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: its 2000 best phrases of two to five words that occur 100 times or more."""
    return phrases.mine_phrases(documents(spark, tables_dir))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the words of it that a mix of all sources takes, one and a half times their size."""
    mixed = mixing.mix_sources(documents(spark, tables_dir), weights=(5.0, 2.0, 1.0), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
