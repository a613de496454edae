"""From raw documents to a training mix.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps;
its result is written to the shared folder and read back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import benchmark_items
from strata.llm.exact_dedup import drop_duplicates
from strata.llm.language_id import fit_languages, language_of
from strata.llm.near_dedup import drop_near_duplicates
from strata.llm.source_mix import mix_sources
from strata.session import prepare, scratch_root


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents close to some language that the corpus names; the others go."""
    found = language_of(F.col("text"), fit_languages(docs))
    return docs.where(~found["rejected"])


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return docs.where(F.size(benchmark_items(F.col("text"), benchmark)) == 0)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the mix of sources takes, with how many ``copies`` of each."""
    return mix_sources(docs).where("copies > 0")


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", without_benchmarks),
    ("source mix", mixed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``source_dir``."""
    prepare(spark)
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    folder = scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
