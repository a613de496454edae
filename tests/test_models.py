"""Guest and review cleanup on small made-up rows with odd values."""

import datetime as dt

from strata.plans.guests import shared_mailboxes, standardize_users
from strata.plans.reviews import clean_reviews


def test_latest_signup_wins_and_contacts_are_cleaned(spark):
    # Made-up accounts and mailboxes for the test.
    rows = [
        (1, " A@X.Example ", " Ana ", " fr", True, dt.datetime(2020, 1, 1)),
        (1, "b@x.example", "Ana B", "DE ", None, dt.datetime(2021, 1, 1)),
        (2, "  ", None, "", False, dt.datetime(2019, 5, 5)),
    ]
    users = spark.createDataFrame(rows, "user_id long, email string, name string, country string, is_business boolean, created_at timestamp")
    got = {r["user_id"]: r for r in standardize_users(users).collect()}
    assert (got[1]["email"], got[1]["name"], got[1]["country"]) == ("b@x.example", "Ana B", "DE")
    assert got[2]["email"] is None and got[2]["country"] is None


def test_shared_mailboxes_ignore_case_and_spaces(spark):
    # Made-up mailboxes for the test.
    users = spark.createDataFrame(
        [(3, "Same@X.example"), (1, " same@x.example "), (1, "same@x.example"), (2, "other@x.example"), (4, None)],
        "user_id long, email string",
    )
    rows = [tuple(r) for r in shared_mailboxes(users).collect()]
    assert rows == [("same@x.example", 2, [1, 3])]


def test_reviews_are_range_checked_trimmed_and_parsed(spark):
    # Made-up review text for the test.
    rows = [
        (1, 10, 100, 7, 5, "  Lovely stay\n", "2024-01-31T23:30:00.000-05:00", False, 0),
        (1, 10, 100, 7, 5, "  Lovely stay\n", "2024-01-31T23:30:00.000-05:00", False, 1),
        (2, 11, 100, 8, 10, "   ", "2024-01-31 23:30:00", None, 0),
        (3, 12, 101, 9, 4, "gone", "2024-02-01T00:00:00Z", True, 0),
        (4, None, 101, 9, 0, None, "not a time", False, 0),
    ]
    reviews = spark.createDataFrame(
        rows,
        "review_id long, booking_id long, property_id long, user_id long, rating int, comment string, "
        "created_at string, is_deleted boolean, landing_batch int",
    )
    got = {r["review_id"]: r for r in clean_reviews(reviews).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1]["comment"] == "Lovely stay" and got[1]["rating"] == 5
    assert got[1]["created_at"] == dt.datetime(2024, 2, 1, 4, 30)
    assert got[2]["rating"] is None and got[2]["comment"] is None
    assert got[2]["created_at"] == dt.datetime(2024, 1, 31, 23, 30)
    assert got[4]["rating"] is None and got[4]["created_at"] is None
