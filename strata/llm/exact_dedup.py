"""Exact duplicates found by progressive refinement.

Documents are first compared by length, then by a hash of their first
characters, and only those that still share both have their full text hashed.
The keys that survive each step are written to the shared folder: they are small
beside the texts, and with their true size known Spark need not move a text to
join it with few of them.
Two texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import keep_marked, stored

PREFIX_CHARS = 128


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character unchanged."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _shared(keys: DataFrame) -> DataFrame:
    """Distinct rows of ``keys`` that occur more than once."""
    return keys.groupBy(*keys.columns).agg(F.count("*").alias("n")).where("n > 1").drop("n")


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` as ``doc``, with ``full`` (hash of the text), ``keep``
    and ``size`` where other rows have the same text."""
    text = normalised(F.col(text_col))
    keyed = docs.select(
        F.struct("*").alias("doc"),
        F.col(id_col).alias("id"),
        F.octet_length(text).alias("length"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix"),
    )
    by_length = stored(_shared(keyed.select("length")), "keys")
    by_prefix = stored(_shared(keyed.select("length", "prefix").join(by_length, "length", "left_semi")), "keys")
    refined = (
        keyed.join(by_prefix.withColumn("open", F.lit(True)), ["length", "prefix"], "left")
        # Only rows of a group that is still open have their whole text hashed.
        .select("doc", "id", F.when(F.col("open"), F.sha2(normalised(F.col("doc")[text_col]), 256)).alias("full"))
    )
    groups = (
        refined.where(F.col("full").isNotNull())
        .groupBy("full")
        .agg(F.max("id").alias("keep"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return refined.join(stored(groups, "keys"), "full", "left")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id stays; a null id counts as the
    smallest.  Rows that repeat both id and text are one document: all of them
    are marked as kept when their id is the largest (``drop_duplicates`` leaves
    one).  Extra columns pass through, except those named like a result, which
    are replaced.  An empty table gives an empty result.
    """
    passed = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return _grouped(docs, id_col, text_col).select(
        *[F.col("doc").getField(c).alias(c) for c in passed],
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    The row with the largest id stays; of rows that repeat both id and text, one.
    """
    hashes = [F.xxhash64(c).alias(name) for name, c in (("a", id_col), ("b", text_col))]
    keyed = docs.select(F.struct("*").alias("doc"), *hashes)
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *hashes)
    return keep_marked(keyed, mark_duplicates(ids, "id", "text").select("a", "b", "kept"))
