"""Joins that stay balanced when keys are NULL or hot.

An outer join hashes every NULL key to the same shuffle partition, so a few
percent of NULL keys in a large table become one oversized task.  Here NULL keys
are spread by a second join column that never matches.  Hot non-NULL keys are
left to adaptive execution, which splits skewed sort-merge partitions and
broadcasts a side that turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

_SPREAD = "_null_key_spread"
KEY_BITS = 1 << 25


def left_join_keyed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (``key``), with NULL keys spread over the shuffle.

    ``right`` must be unique on ``key``.
    """
    plain = [f.name for f in left.schema.fields if isinstance(f.dataType, AtomicType)]
    spread = F.when(F.col(key).isNull(), F.xxhash64(*plain)).otherwise(F.lit(0).cast("long"))
    return (
        left.withColumn(_SPREAD, spread)
        .join(right.withColumn(_SPREAD, F.lit(0).cast("long")), [key, _SPREAD], "left")
        .drop(_SPREAD)
    )


def rows_with_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``wanted``, for many rows of which few are wanted.

    A table of ``KEY_BITS`` bits, at most half a million numbers, tells which keys may be wanted
    before any row is moved.  The more keys are wanted, the more other rows pass it; the join
    then drops them.
    """
    bit = lambda: F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    place = lambda df: df.withColumns({"_word": F.floor(bit() / 64), "_bit": (bit() % 64).cast("int")})
    words = place(wanted.select(key)).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    near = place(rows).join(F.broadcast(words.withColumnRenamed("_word", "_wanted")), F.expr("_word = _wanted and getbit(_bits, _bit) = 1"), "left_semi")
    return near.drop("_word", "_bit").join(wanted.select(key), key, "left_semi")
