"""Training-data jobs over whole tables: each takes ``(spark, source_dir)``,
where ``source_dir`` holds the tables as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import benchmark_items
from strata.llm.exact_dedup import mark_duplicates, normalised
from strata.llm.host_rules import MEASURES, judge_documents
from strata.llm.language_id import fit_languages, language_of
from strata.llm.language_model import fit_window_model, pseudo_likelihood
from strata.llm.near_dedup import near_duplicate_groups
from strata.llm.quality import fit_quality, quality_score
from strata.llm.repeated_passages import cut_repeats
from strata.llm.source_mix import mix_sources
from strata.llm.url_filter import judge_urls
from strata.llm.web_archive import read_captures, write_archive
from strata.session import prepare, scratch_root

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights
    5, 2, 1 repeating over the sources and half as many words again as there are."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_table(spark, source_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which document of the same text stays."""
    digest = F.sha2(normalised(F.col("text")), 256).alias("text_sha256")
    marked = mark_duplicates(_table(spark, source_dir, "documents").select("doc_id", "text", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and report each page's record."""
    folder = scratch_root(spark, "archive")
    write_archive(_table(spark, source_dir, "pages"), folder, date="2024-01-01T00:00:00Z")
    page = lambda name: F.col("metadata.fields")[name].cast("long")
    digest = F.when(F.col("response.kind") == "response", F.sha1("response.payload")).otherwise(F.col("response.digest"))
    return read_captures(spark, folder).select(
        page("page-id").alias("page_id"),
        F.coalesce(F.octet_length("response.payload").cast("long"), "response.http_length").alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        page("refers-to-page").alias("refers_to"),
    )


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(3, 1))
    model = fit_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").where(~_held_out(5, 0))
    scored = docs.select("doc_id", _held_out(5, 0).alias("held_out"), quality_score(F.col("text"), fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held = benchmark_items(F.col("text"), _table(spark, source_dir, "benchmark"))
    return docs.select("doc_id", F.explode(held).alias("found")).select("doc_id", "found.*")


def repeats_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is left once passages that repeat anywhere are cut."""
    cut = cut_repeats(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs, shingle=3, similarity=0.85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well a model of the whole corpus predicts each document, in total and per word."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", pseudo_likelihood(F.col("text"), fit_window_model(docs)).alias("found"))
    per_word = F.when(F.col("found.n_words") > 0, F.col("found.log_probability") / F.col("found.n_words"))
    return scored.select("doc_id", "found.*", per_word.alias("mean_log_probability"))


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass quality rules on their text and on their source."""
    judged = judge_documents(_table(spark, source_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "host_rate")
