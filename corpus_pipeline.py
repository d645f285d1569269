"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's docs. All but the last return documents in
their own columns. ``run`` applies the stages to a folder's ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgstats.llm import contamination, language, packing, quality, similarity_join
from msgstats.llm.shared import stored
from msgstats.llm.tokens import tokenizer_path

SEQUENCE_TOKENS = 4096
#: Token after each document.
END_ID = 1


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and read like the trusted ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.score_quality(docs, labels).where("kept").select(docs.columns)


def documents_in_a_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that have letters and fit one of the languages learned from ``lang``."""
    found = language.identify_language(docs, language.train_languages(docs))
    return found.where("fits").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, Jaccard similarity 0.8 or more."""
    return similarity_join.one_of_each(docs, similarity=80, size=5)


def documents_without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; those made mostly of them go."""
    return contamination.remove_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of token ids, each with the places of the documents in it."""
    with open(tokenizer_path()) as file:
        return packing.pack_documents(docs, file.read(), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", good_documents),
    ("language identification", documents_in_a_known_language),
    ("near copies", distinct_documents),
    ("benchmark decontamination", documents_without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each stage's result is stored in between."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
