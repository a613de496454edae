"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Every document of a source is taken
as many whole times as the target covers the source; what is left of the target
is filled by a sample of the source's documents, each taken once more.  For the
sample, documents are ranked by their random odds u/(1-u) divided by their
inclusion odds and taken in that order until the words are reached.  Inclusion
odds grow with the square root of a document's size, so longer documents are
somewhat likelier to be repeated and empty ones never are.

The cut in each source's ranking is found from sums per slice of the ranking,
refined twice, so no task sorts a source, and no join deals documents by source alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
_SLICE_BITS = 10  # of a rank, for each of two refinements
_RANK_BITS = 52


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _rank(row_hash: Column, size: Column) -> Column:
    """Place in the sampling order as an integer of ``_RANK_BITS`` bits: random odds
    over inclusion odds, mapped from 0..infinity to 0..1."""
    u = (F.shiftrightunsigned(row_hash, 11) + 0.5) / float(1 << 53)
    odds = u / (1 - u)
    return F.floor(odds / (odds + F.sqrt(size)) * ((1 << _RANK_BITS) - 1)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source: ``share`` of all words split by weight.

    ``sources`` has one row for each source: ``source`` (a struct with its name) and ``source_size``.  Weights are
    dealt to sources in code-point order, null last, and repeat.  A target stops
    at ``most`` times its source's size; what is above goes to the others by weight.
    """
    order = Window.orderBy(F.col("source.name").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumns(
        {"cap": F.col("source_size") * float(most), "full_at": F.col("source_size") * float(most) / F.col("weight")}
    )
    # Sources fill up in the order of full_at; the level is what a unit of weight
    # gets once those before have stopped at their caps.
    filling = Window.orderBy("full_at", F.col("source.name").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(share) - F.sum("cap").over(filling) + F.col("cap")) / F.sum(
        "weight"
    ).over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    final = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.withColumn("final", final).select(
        "source", "source_size", F.coalesce(F.least("cap", F.col("final") * F.col("weight")), "cap").alias("target")
    )


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source the whole copies of its documents and the last rank that gets one more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    state = targets.withColumn("whole", whole).withColumns(
        {"rest": F.col("target") - F.col("whole") * F.col("source_size"), "slice": F.lit(0).cast("long")}
    )
    coarse, fine = _RANK_BITS - _SLICE_BITS, _RANK_BITS - 2 * _SLICE_BITS
    for wider, shift in ((_RANK_BITS, coarse), (coarse, fine), (fine, 0)):
        inside = sized
        if wider < _RANK_BITS:
            inside = sized.withColumn("slice", F.shiftright("rank", wider)).join(state.select("source", "slice"), ["source", "slice"], "left_semi")
        parts = inside.groupBy("source", F.shiftright("rank", shift).alias("slice")).agg(F.sum("size").alias("words"))
        parts = parts.join(state.select("source", "rest"), "source")
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
        crossed = (
            parts.withColumns({"up_to": up_to, "before": up_to - F.col("words")})
            .where((F.col("up_to") >= F.col("rest")) & (F.col("before") < F.col("rest")))
            .select("source", "slice", "before", "up_to")
        )
        state = stored(state.drop("slice").join(crossed, "source", "left"), "slices")
        if shift:
            state = state.withColumn("rest", F.col("rest") - F.col("before")).drop("before", "up_to")
    nearer = F.col("up_to") - F.col("rest") <= F.col("rest") - F.col("before")
    cut = F.when(F.col("rest") > 0, F.col("slice") - F.when(nearer, 0).otherwise(1))
    return state.select("source", "source_size", "target", "whole", F.coalesce(cut, F.lit(-1)).alias("cut"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the document, 0 included; ``size`` is
    its number of words.  See ``source_targets`` for the other arguments.  The
    same rows give the same mix again.  Null sources form one source; null texts
    have size 0; rows that repeat id and text are taken or left together.  Extra
    columns pass through, except those named like a result, which are replaced.
    An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    passed = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    keyed = docs.select(
        F.struct(*passed).alias("doc"),
        F.struct(F.col(source_col).alias("name")).alias("source"),  # null sources meet in joins
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("hash"),
    ).withColumn("rank", _rank(F.col("hash"), F.col("size")))
    sized = keyed.select("source", "size", "rank").checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = stored(_cuts(sized, source_targets(sources, weights, share, most)), "cuts")
    extra = F.when(F.col("rank") <= F.col("cut"), 1).otherwise(0)
    return keyed.join(cuts, "source").select(
        "doc.*", "size", "source_size", "target", (F.col("whole") + extra).alias("copies")
    )
