"""Queries over the sf0.001 tables compared with DuckDB reference SQL."""

import os

import pytest

from strata.plans import booking_state, bookings, building_blocks, gold, guests, layers, market, payments, quality, reviews
from tests.helpers import assert_matches_sql

CASES = [
    (bookings.bookings_dedup, bookings.BOOKINGS_DEDUP_SQL),
    (guests.users_current, guests.USERS_CURRENT_SQL),
    (guests.shared_email_accounts, guests.SHARED_EMAILS_SQL),
    (reviews.reviews_current, reviews.REVIEWS_CURRENT_SQL),
    (reviews.listing_review_summary, reviews.LISTING_REVIEW_SUMMARY_SQL),
    (payments.payments_dedup, payments.PAYMENTS_DEDUP_SQL),
    (payments.payment_method_mix, payments.PAYMENT_METHOD_MIX_SQL),
    (payments.payment_failure_rate, payments.PAYMENT_FAILURE_RATE_SQL),
    (layers.landing_to_gold_bookings_job, gold.MONTHLY_BOOKINGS_SQL),
    (booking_state.bookings_apply_updates, booking_state.BOOKINGS_APPLY_UPDATES_SQL),
    (bookings.bookings_enriched, bookings.BOOKINGS_ENRICHED_SQL),
    (bookings.bookings_status_history, bookings.BOOKINGS_STATUS_HISTORY_SQL),
    (guests.guest_lifetime_value, guests.GUEST_LIFETIME_VALUE_SQL),
    (guests.repeat_guest_rate_monthly, guests.REPEAT_GUEST_RATE_SQL),
    (market.cancellation_rate_monthly, market.CANCELLATION_RATE_SQL),
    (market.gold_monthly_by_status, market.MONTHLY_BY_STATUS_SQL),
    (market.top_destinations_monthly, market.TOP_DESTINATIONS_SQL),
    (market.top_listings_per_destination, market.TOP_LISTINGS_SQL),
    (market.booking_lead_time_buckets, market.LEAD_TIME_SQL),
    (market.stay_length_by_destination, market.STAY_LENGTH_SQL),
    (market.occupancy_nights_monthly, market.OCCUPANCY_SQL),
    (market.host_performance, market.HOST_PERFORMANCE_SQL),
    (market.listing_amenity_counts, market.AMENITY_COUNTS_SQL),
    (market.destination_seasonality, market.SEASONALITY_SQL),
    (market.guest_country_mix, market.COUNTRY_MIX_SQL),
    (market.price_per_night_by_property_type, market.PRICE_PER_NIGHT_SQL),
    (market.monthly_revenue_growth, market.REVENUE_GROWTH_SQL),
    (market.running_revenue_total, market.RUNNING_TOTAL_SQL),
    (payments.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
    (payments.unpaid_bookings, payments.UNPAID_BOOKINGS_SQL),
    (payments.refund_rate_monthly, payments.REFUND_RATE_SQL),
    (quality.unparseable_dates_report, quality.UNPARSEABLE_DATES_SQL),
    (quality.duplicate_bookings_report, quality.DUPLICATE_BOOKINGS_SQL),
    (quality.late_arrivals_report, quality.LATE_ARRIVALS_SQL),
    (quality.orphan_references_report, quality.ORPHAN_REFERENCES_SQL),
    (quality.epoch_unit_anomalies, quality.EPOCH_ANOMALIES_SQL),
    (quality.quarantine_invalid_bookings, quality.QUARANTINE_SQL),
    (building_blocks.typed_bookings_columns, building_blocks.TYPED_COLUMNS_SQL),
    (building_blocks.merge_upsert_months, building_blocks.MERGE_UPSERT_SQL),
    (building_blocks.affected_rows_join, building_blocks.AFFECTED_ROWS_SQL),
]

# The odd tables: NULLs, repeated rows and repeated keys.
ODD_CASES = [
    (bookings.bookings_dedup, bookings.BOOKINGS_DEDUP_SQL),
    (booking_state.bookings_apply_updates, booking_state.BOOKINGS_APPLY_UPDATES_SQL),
    (bookings.bookings_status_history, bookings.BOOKINGS_STATUS_HISTORY_SQL),
    (market.occupancy_nights_monthly, market.OCCUPANCY_SQL),
    (market.host_performance, market.HOST_PERFORMANCE_SQL),
    (payments.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
    (quality.duplicate_bookings_report, quality.DUPLICATE_BOOKINGS_SQL),
    (quality.orphan_references_report, quality.ORPHAN_REFERENCES_SQL),
    (reviews.reviews_current, reviews.REVIEWS_CURRENT_SQL),
]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_odd_tables_match_reference_sql(spark, data_dir, query, sql):
    source = os.path.join(data_dir, "odd")
    assert_matches_sql(query(spark, source), source, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf_small, query, sql):
    assert_matches_sql(query(spark, sf_small), sf_small, sql)


def test_gold_catchup_matches_reference_sql(spark, sf_small):
    assert_matches_sql(layers.gold_catchup_after_skipped_runs(spark, sf_small), sf_small, gold.MONTHLY_BOOKINGS_SQL)


def test_incremental_gold_on_odd_tables_matches_reference_sql(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    assert_matches_sql(layers.gold_bookings_monthly(spark, source), source, gold.MONTHLY_BOOKINGS_SQL)


def test_incremental_check_is_empty(spark, sf_small):
    assert layers.gold_incremental_check(spark, sf_small).count() == 0


def test_layers_reconcile(spark, sf_small):
    from strata.plans.quality import layer_reconciliation

    rows = layer_reconciliation(spark, sf_small).collect()
    assert len(rows) == 8 and all(r["consistent"] for r in rows)


def test_results_do_not_depend_on_the_callers_time_zone(spark, sf_small):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_matches_sql(market.gold_monthly_by_status(spark, sf_small), sf_small, market.MONTHLY_BY_STATUS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
