"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept. All but the last return documents with their columns;
the last returns the place of every piece in its training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.llm import decontamination, jobs, language_id, packing, quality, simhash
from tierline.llm.tables import written
from tierline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive or outliers of their language and source."""
    return quality.keep_good(docs)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in none of the languages that the documents are labelled with."""
    return language_id.keep_known(docs, language_id.fit(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle=3, max_bits=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all remaining documents in sequences of 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json").decode(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", known_languages),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over ``documents``, each result written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
