import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType

from strata.functions.refine import refine
from strata.functions.temporal import epoch_seconds_to_timestamp, parse_date_text, parse_iso_instant
from strata.functions.text import normalize_country, normalize_email


def test_epoch_seconds_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1700000000.9,), (-1.5,), (None,)], "x double")
    got = [r[0] for r in df.select(F.unix_micros(epoch_seconds_to_timestamp(F.col("x")))).collect()]
    assert got == [1700000000 * 1_000_000, -1_000_000, None]


def test_millisecond_epoch_is_read_as_seconds(spark):
    df = spark.createDataFrame([(1700000000000,)], "x long")
    year = df.select(F.year(epoch_seconds_to_timestamp(F.col("x")))).collect()[0][0]
    assert year == 55840


def test_date_rule(spark):
    texts = [
        "2024-3-5",
        "2024-03-05T10:00:00.000Z",
        "  2024-03-05  ",
        "2024-03-05 10:00",
        "nope",
        "",
        "n/a",
        "31/12/2024",
        "0000-00-00",
        "2024-02-30",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text(F.col("t"))).collect()]
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, d, None, None, None, None, None, None, None]


def test_date_rule_ignores_white_space_of_any_kind(spark):
    df = spark.createDataFrame([(t,) for t in ("\t2024-3-5\n", "\n2024-03-05 10:00 \r\n", "2024-03-05 a\nb", "2024-03-05x", "2024")], "t string")
    got = [r[0] for r in df.select(parse_date_text(F.col("t"))).collect()]
    assert got == [dt.date(2024, 3, 5)] * 2 + [None] * 3


def test_strict_date_rule_raises(spark):
    import pytest

    df = spark.createDataFrame([("TBD",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_date_text(F.col("t"), strict=True)).collect()


def test_iso_instants_with_offsets(spark):
    texts = ["2024-01-31T23:30:00.000-05:00", "2024-01-31 23:30:00", "2021-02-07T03:30:00.200+00:00", "garbage", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_iso_instant(F.col("t")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2024-02-01 04:30:00", "2024-01-31 23:30:00", "2021-02-07 03:30:00", None, None]


def test_refine_converts_only_matching_columns(spark):
    schema = StructType(
        [
            StructField("booking_id", LongType()),
            StructField("created_at", LongType()),
            StructField("paid_at", FloatType()),
            StructField("created", LongType()),
            StructField("end_time", DoubleType()),
            StructField("check_in", StringType()),
            StructField("created_text_at", StringType()),
        ]
    )
    df = spark.createDataFrame([(None, 0, 1.0, 5, 1.5, "2024-01-02", "2024-01-01T00:00:00Z")], schema)
    out = refine(df, processed_at=F.lit(None).cast("timestamp"))
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["created_at"] == "timestamp"
    assert types["end_time"] == "timestamp"
    assert types["paid_at"] == "float"
    assert types["created"] == "bigint"
    assert types["check_in"] == "date"
    assert types["created_text_at"] == "string"
    assert out.select("is_invalid").collect()[0][0] is True


def test_suffix_match_is_case_sensitive(spark):
    df = spark.createDataFrame([(6, 7)], "Created_AT long, Booking_ID long")
    out = refine(df)
    assert dict(out.dtypes)["Created_AT"] == "bigint"
    assert out.select("is_invalid").collect()[0][0] is False


def test_missing_id_flag_without_id_columns_is_false(spark):
    df = spark.createDataFrame([("a",), (None,)], "name string")
    flags = [r[0] for r in refine(df).select("is_invalid").collect()]
    assert flags == [False, False]


def test_contact_normalization(spark):
    # Made-up mailbox and country values for the test.
    df = spark.createDataFrame([("  Ana@Mail.Example ", " fr "), ("   ", ""), (None, None)], "e string, c string")
    got = [tuple(r) for r in df.select(normalize_email(F.col("e")), normalize_country(F.col("c"))).collect()]
    assert got == [("ana@mail.example", "FR"), (None, None), (None, None)]
