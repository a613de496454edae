"""Guest reviews: cleaned current reviews and listing-level rating metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.temporal import parse_iso_instant
from strata.functions.text import empty_as_null, strip_whitespace
from strata.operators.incremental import Aggregate, GoldTable, refresh
from strata.plans.layers import fresh_lake, source_table
from strata.plans.pipeline import bronze, silver
from strata.sources.landing import land_entity
from strata.sources.schemas import BIGINT, DOUBLE, INT, schema

REVIEW_COLUMNS = ["review_id", "booking_id", "property_id", "user_id", "rating", "comment", "created_at"]
RATINGS_SCHEMA = schema(
    ("property_id", BIGINT), ("year", INT), ("month", INT), ("ratings", BIGINT), ("rating_sum", BIGINT), ("avg_rating", DOUBLE)
)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id, deleted ones removed, values range-checked.

    Rows equal in review id are copies, so one of each is kept.  A rating
    outside 1-5 becomes NULL; comments are trimmed (empty becomes NULL);
    ``created_at`` text is parsed as an ISO-8601 instant.
    """
    kept = reviews.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))
    rating = F.col("rating").cast("int")
    cleaned = kept.select(
        "review_id",
        "booking_id",
        "property_id",
        "user_id",
        F.when(rating.between(1, 5), rating).alias("rating"),
        empty_as_null(strip_whitespace(F.col("comment"))).alias("comment"),
        parse_iso_instant(F.col("created_at")).alias("created_at"),
    )
    others = [c for c in REVIEW_COLUMNS if c != "review_id"]
    return cleaned.groupBy("review_id").agg(*[F.max(c).alias(c) for c in others]).select(*REVIEW_COLUMNS)


def review_summary(current: DataFrame) -> DataFrame:
    """Per listing: reviews, rated reviews, mean rating, latest review time."""
    return (
        current.where(F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("rating").alias("rated"),
            F.avg("rating").alias("avg_rating"),
            F.max("created_at").alias("last_review_at"),
        )
    )


def _rating_rows(silver: DataFrame) -> DataFrame:
    current = clean_reviews(silver.select(*REVIEW_COLUMNS, "is_deleted"))
    ts = F.col("created_at")
    return current.where(F.col("property_id").isNotNull() & ts.isNotNull() & F.col("rating").isNotNull()).select(
        "property_id", F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"), "rating"
    )


def _rating_measures():
    return [
        F.count(F.lit(1)).alias("ratings"),
        F.sum("rating").cast("long").alias("rating_sum"),
        (F.sum("rating") / F.count(F.lit(1))).alias("avg_rating"),
    ]


# Rating count and mean per listing and review month.  Reviews are de-duplicated
# by id inside the recompute; copies share their month, so a group's rows are
# all in the group's month folder.
MONTHLY_RATINGS = Aggregate(
    keys=["property_id", "year", "month"],
    schema=RATINGS_SCHEMA,
    rows=_rating_rows,
    measures=_rating_measures,
)


# ---------------------------------------------------------------- queries


def reviews_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_reviews(source_table(spark, source_dir, "reviews"))


def listing_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_summary(clean_reviews(source_table(spark, source_dir, "reviews")))


def monthly_ratings_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings per listing and month, refreshed after each landing batch."""
    lake = fresh_lake(spark, "ratings")
    reviews = source_table(spark, source_dir, "reviews")
    batches = sorted(r[0] for r in reviews.select("landing_batch").distinct().collect())
    table = GoldTable(lake.gold("reviews_monthly_ratings"), MONTHLY_RATINGS.schema, MONTHLY_RATINGS.keys)
    steps = [batches[i : i + 5] for i in range(0, len(batches), 5)]
    for step in steps:
        land_entity(spark, reviews, lake.landing("reviews"), batches=step)
        bronze(spark, lake, "reviews")
        silver(spark, lake, "reviews")
        refresh(spark, lake.silver("reviews"), table, MONTHLY_RATINGS)
    return table.read(spark)


_CLEAN_REVIEWS_SQL = """
SELECT DISTINCT review_id, booking_id, property_id, user_id,
       CASE WHEN rating BETWEEN 1 AND 5 THEN CAST(rating AS INT) END AS rating,
       nullif(regexp_replace(comment, '^\\s+|\\s+$', '', 'g'), '') AS comment,
       CAST(try_cast(regexp_replace(created_at, '^\\s+|\\s+$', '', 'g') AS TIMESTAMPTZ) AS TIMESTAMP) AS created_at
FROM reviews WHERE is_deleted IS NOT TRUE
"""

# Cleaned reviews: one per id, deleted removed, ratings 1-5, instants in UTC.
REVIEWS_CURRENT_SQL = _CLEAN_REVIEWS_SQL

# Per listing: reviews, rated reviews, mean rating and latest review.
LISTING_REVIEW_SUMMARY_SQL = f"""
WITH r AS ({_CLEAN_REVIEWS_SQL})
SELECT property_id, count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating,
       max(created_at) AS last_review_at
FROM r WHERE property_id IS NOT NULL GROUP BY property_id
"""

# Ratings per listing and UTC review month over all reviews.
MONTHLY_RATINGS_SQL = f"""
WITH r AS ({_CLEAN_REVIEWS_SQL})
SELECT property_id, CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month,
       count(*) AS ratings, CAST(sum(rating) AS BIGINT) AS rating_sum, sum(rating) / count(*) AS avg_rating
FROM r WHERE property_id IS NOT NULL AND created_at IS NOT NULL AND rating IS NOT NULL
GROUP BY 1, 2, 3
"""
