"""Customer reports on the tables with odd rows, and on small rows made up for the worked cases."""

import pytest

from tests.compare import compare
from tidemark.operators import customers
from tidemark.plans import reports
from tidemark.plans.oracles import reference_sql


@pytest.mark.parametrize("name", ["customer_weekly_retention", "customer_rfm_scores", "customer_velocity_alerts", "linked_customers"])
def test_reports_on_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    assert compare(getattr(reports, name)(spark, folder), folder, reference_sql()[name]) is None


def silver(spark, rows):
    fields = "transaction_id string, user_id bigint, email string, amount double, status string, merchant_country string, timestamp string"
    return spark.createDataFrame(rows, fields)


def test_long_chain_of_accounts_is_one_group(spark):
    rows = [("t", i, f"{i // 2}@x", 1.0, None, None, None) for i in range(60)] + [("t", i, f"odd{(i + 1) // 2}@x", 1.0, None, None, None) for i in range(60)]
    rows += [("t", 99, "", 1.0, None, None, None), ("t", None, "0@x", 1.0, None, None, None), ("t", 98, "alone@x", 1.0, None, None, None)]
    got = {tuple(r) for r in customers.linked_customers(silver(spark, rows)).collect()}
    assert got == {(i, 0, 60, 1 if i in (0, 59) else 2) for i in range(60)}


def test_bursts_cross_midnight_and_include_both_ends(spark):
    times = ["2025-01-01T23:55:00", "2025-01-01T23:59:59.5", "2025-01-02T00:05:00", "2025-01-02T00:09:59.500001", "2025-01-02", None]
    rows = [(f"t{i}", 7, None, 2.0 if i else None, "declined", f"C{i}", t) for i, t in enumerate(times)]
    got = customers.velocity_alerts(silver(spark, rows)).collect()
    assert [(r["transaction_id"], r["transactions"], r["window_amount"], r["declined"], r["countries"]) for r in got] == [("t2", 3, 4.0, 3, 3)]


def test_empty_silver_gives_empty_reports(spark):
    none = silver(spark, [])
    for report in (customers.weekly_retention, customers.rfm_scores, customers.velocity_alerts, customers.linked_customers):
        assert report(none).collect() == []
