import pytest
from pyspark.sql import functions as F

from strata.operators.joins import left_join_keyed, rows_with_keys
from strata.operators.latest import last_non_null, nulls_lowest, pick_per_key
from strata.operators.upsert import DuplicateSourceKeys, check_unique_keys, merge_upsert, upsert_changes


def test_upsert_keeps_replaces_inserts(spark):
    target = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k int, v double")
    source = spark.createDataFrame([(2, 25.0), (3, 30.0)], "k int, v double")
    got = sorted(tuple(r) for r in merge_upsert(target, source, ["k"]).collect())
    assert got == [(1, 10.0), (2, 25.0), (3, 30.0)]


def test_upsert_null_key_group_replaces_itself(spark):
    target = spark.createDataFrame([(None, 1.0), (1, 2.0)], "k int, v double")
    source = spark.createDataFrame([(None, 5.0)], "k int, v double")
    got = sorted(merge_upsert(target, source, ["k"]).collect(), key=repr)
    assert len(got) == 2 and (None, 5.0) in [tuple(r) for r in got]


def test_duplicate_source_keys_rejected(spark):
    source = spark.createDataFrame([(2, 1.0), (2, 2.0)], "k int, v double")
    with pytest.raises(DuplicateSourceKeys):
        check_unique_keys(source, ["k"])


def test_change_rows(spark):
    target = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "k int, v double")
    source = spark.createDataFrame([(2, 25.0), (3, 30.0 + 1e-12), (4, 40.0)], "k int, v double")
    rows = sorted(tuple(r) for r in upsert_changes(target, source, ["k"], 7).collect())
    assert rows == [
        (2, 20.0, "update_preimage", 7),
        (2, 25.0, "update_postimage", 7),
        (4, 40.0, "insert", 7),
    ]


def test_pick_per_key_rank_and_ties(spark):
    df = spark.createDataFrame(
        [
            (1, None, 0, "a", None),
            (1, 5, 1, "b", None),
            (1, 5, 1, None, 7.0),
            (1, 5, 2, "z", 9.0),
            (2, None, 3, "c", 1.0),
        ],
        "k int, upd int, batch int, s string, x double",
    )
    out = pick_per_key(df, ["k"], [nulls_lowest(F.col("upd")), -F.col("batch")], ["s", "x", "batch"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "b", 7.0, 1), (2, "c", 1.0, 3)]


def test_last_non_null(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, "a", None), (1, 2, 2, None, 3.0), (1, 2, 3, "c", None), (1, 0, 9, "z", 1.0)],
        "k int, t int, uid int, s string, x double",
    )
    out = last_non_null(df, ["k"], [F.col("t"), F.col("uid")], ["s", "x"])
    assert [tuple(r) for r in out.collect()] == [(1, "c", 3.0)]


def test_left_join_keyed_keeps_null_keys(spark):
    left = spark.createDataFrame([(1, "x"), (None, "y"), (3, "z")], "k int, a string")
    right = spark.createDataFrame([(1, "one")], "k int, name string")
    got = sorted((tuple(r) for r in left_join_keyed(left, right, "k").collect()), key=repr)
    assert got == sorted([(1, "x", "one"), (None, "y", None), (3, "z", None)], key=repr)


def test_rows_with_keys_equals_a_semi_join(spark):
    rows = spark.range(50_000).selectExpr("if(id % 10 = 0, null, id % 40000) as k", "id as v")
    for wanted in (spark.range(0, 90_000, 7).selectExpr("id as k", "1 as w"), spark.sql("select cast(null as long) as k"), rows.limit(0)):
        found, want = rows_with_keys(rows, wanted, "k"), rows.join(wanted, "k", "left_semi")
        assert found.columns == ["k", "v"]
        assert sorted(tuple(r) for r in found.collect()) == sorted(tuple(r) for r in want.collect())
