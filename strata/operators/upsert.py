"""Keyed upsert and the change rows it produces, as DataFrame joins.

``merge_upsert`` gives what ``MERGE ... WHEN MATCHED UPDATE WHEN NOT MATCHED
INSERT`` gives: target rows whose key is not in the source stay, source rows
replace or add theirs, nothing is deleted.  Keys compare NULL-safe, so a NULL
key group (e.g. bookings without a destination) replaces itself instead of
piling up.  Both sides are joined on the keys only, so Spark plans a hash or
sort-merge join and adaptive execution broadcasts a side that turns out small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"
# Doubles recomputed in another addition order differ in the last bits; values
# within this relative distance count as unchanged.
DOUBLE_TOLERANCE = 1e-9


class DuplicateSourceKeys(ValueError):
    """The upsert source holds a key more than once."""


def _key_match(left: str, right: str, keys: list[str]) -> Column:
    return reduce(
        lambda acc, k: acc & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")),
        keys[1:],
        F.col(f"{left}.{keys[0]}").eqNullSafe(F.col(f"{right}.{keys[0]}")),
    )


def check_unique_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise when a key occurs twice in ``source`` (one aggregation job)."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKeys(f"upsert source repeats key {dup[0].asDict()}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows with unmatched keys, plus every source row."""
    kept = target.alias("t").join(source.alias("s"), _key_match("t", "s", keys), "left_anti")
    return kept.select(*target.columns).unionByName(source.select(*target.columns))


def _differs(old: Column, new: Column, is_double: bool) -> Column:
    if not is_double:
        return ~old.eqNullSafe(new)
    close = F.abs(old - new) <= F.greatest(F.abs(old), F.abs(new)) * F.lit(DOUBLE_TOLERANCE)
    same = (old.isNull() & new.isNull()) | (old.isNotNull() & new.isNotNull() & close)
    return ~same


def upsert_changes(target: DataFrame, source: DataFrame, keys: list[str], commit_version: int) -> DataFrame:
    """Change rows an upsert of ``source`` into ``target`` makes.

    A key new to the target gives one ``insert`` row; a key whose values
    change gives ``update_preimage`` (old values) and ``update_postimage``
    (new values); a key recomputed to equal values gives nothing.
    """
    values = [c for c in target.columns if c not in keys]
    doubles = {f.name for f in target.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    old = target.select(*target.columns, F.lit(True).alias("_present")).alias("o")
    new = source.select(*target.columns).alias("n")
    joined = new.join(old, _key_match("n", "o", keys), "left")
    changed = reduce(
        lambda acc, c: acc | _differs(F.col(f"o.{c}"), F.col(f"n.{c}"), c in doubles),
        values[1:],
        _differs(F.col(f"o.{values[0]}"), F.col(f"n.{values[0]}"), values[0] in doubles),
    ) if values else F.lit(False)
    present = F.col("o._present").isNotNull()
    version = F.lit(commit_version).cast("long").alias("commit_version")

    def image(side: str, change_type: str) -> list[Column]:
        return (
            [F.col(f"n.{k}").alias(k) for k in keys]
            + [F.col(f"{side}.{c}").alias(c) for c in values]
            + [F.lit(change_type).alias("change_type"), version]
        )

    inserts = joined.where(~present).select(*image("n", INSERT))
    updates = joined.where(present & changed)
    return inserts.unionByName(updates.select(*image("o", UPDATE_PREIMAGE))).unionByName(
        updates.select(*image("n", UPDATE_POSTIMAGE))
    )
