"""The text operators applied to whole tables; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import (
    alignment,
    decontamination,
    language_id,
    language_model,
    licenses,
    packing,
    quality,
    set_join,
    simhash,
    token_counts,
    toxicity,
)
from tierline.llm.tables import id_remainder
from tierline.sources.tables import read_table

#: Labelled texts from which toxicity is learned.
TOXICITY_FIT_ROWS = 20_000
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> bytes:
    """A tokenizer's definition from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that never saw a seventh of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 7) == 2
    scores = language_model.score_texts(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from a sample of the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 5) == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna().filter(~held_out)
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TOXICITY_FIT_ROWS)
    model = toxicity.fit(docs.join(F.broadcast(sample), "doc_id"))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    return packing.pack(read_table(spark, data_dir, "documents"), definition, SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one to keep."""
    return set_join.similar_groups(read_table(spark, data_dir, "documents"), shingle=3, percent=85)


def _digest(groups: str) -> str:
    return sha256(groups.encode()).hexdigest() if groups else ""


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document correspond, and how usual that is in the corpus."""
    found = alignment.align(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(),
        tokenizer_file("piece_bpe_32k.model"), show=_digest,
    )
    counted = alignment.with_pair_counts(found.withColumnRenamed("groups", "groups_sha256"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 3) == 1
    found = language_id.predict(docs, language_id.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the place."""
    return decontamination.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))
