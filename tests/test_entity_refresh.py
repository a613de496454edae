"""Gold tables over one chosen row per entity, refreshed as more copies of entities land."""

from dataclasses import replace

from strata.operators.incremental import GoldTable, full_recompute
from strata.plans.payments import MONTHLY_PAYMENTS
from strata.plans.pipeline import bronze, gold, read_silver_table, silver
from strata.sources.landing import land_entity
from strata.sources.lake import Lake

COLUMNS = "payment_id long, booking_id long, amount double, payment_method string, status string, paid_at double, landing_batch int"
JANUARY, FEBRUARY, MARCH = 1704067200.5, 1706745600.5, 1709251200.5


def test_rows_are_chosen_once_for_a_refresh(spark, scratch):
    lake, calls = Lake(scratch), []

    def chosen(rows):
        calls.append(rows)
        return MONTHLY_PAYMENTS.entity_rows(rows)

    spec = replace(MONTHLY_PAYMENTS, entity_rows=chosen)
    batches = [
        [(1, 1, 10.0, "card", "completed", JANUARY, 0), (2, 2, 20.0, "card", "completed", JANUARY, 0), (3, 3, 5.0, "cash", "completed", FEBRUARY, 0)],
        # Payment 2 comes again, in another month; a payment has no id.
        [(2, 2, 20.0, "card", "refunded", MARCH, 1), (None, 4, 7.0, "card", "completed", MARCH, 1)],
    ]
    for number, rows in enumerate(batches):
        land_entity(spark, spark.createDataFrame(rows, COLUMNS), lake.landing("payments"), batches=[number])
        bronze(spark, lake, "payments")
        silver(spark, lake, "payments")
        calls.clear()
        gold(spark, lake, "payments", "by_method", spec=spec)
        keyed = [rows for rows in calls if not rows.where("payment_id is not null").isEmpty()]
        assert len(keyed) == 1
        table = GoldTable(lake.gold("by_method"), spec.schema, spec.keys).read(spark)
        now = full_recompute(read_silver_table(spark, lake, "payments"), MONTHLY_PAYMENTS).select(*table.columns)
        assert {tuple(r) for r in now.collect()} <= {tuple(r) for r in table.collect()}
