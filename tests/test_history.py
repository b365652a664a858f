"""The change feed of sales and the versions of customers, against rebuilds of every past day."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from lakewarden.functions import utc_day
from lakewarden.plans.history import (
    TRACKED_SALES_COLUMNS, customer_periods, customers_history_query, gold_sales_restatements_query, sales_changes, sales_restatements,
    silver_sales_changes_query,
)
from lakewarden.plans.merges import customers_current_full
from lakewarden.plans.refine import silver_sales

START = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)
SALES = "sales_id long, customer_id string, product_id string, quantity string, amount double, sale_date string, region string, src_file string, landed_at timestamp, extra string"


def silver_rows(bronze):
    rows = silver_sales(bronze).select("sales_id", *TRACKED_SALES_COLUMNS).collect()
    return {row.sales_id: tuple(row)[1:] for row in rows}


def replay(changes):
    """Apply changes in order of days, checking each against what it changes."""
    state = {}
    for row in sorted(changes, key=lambda row: row.change_day):
        new, old = tuple(row[c] for c in TRACKED_SALES_COLUMNS), state.get(row.sales_id)
        assert row.change_type == ("insert" if old is None else "delete" if new == old else "update")
        assert row.previous_amount == (None if old is None else old[3])
        if row.change_type == "delete":
            del state[row.sales_id]
        else:
            state[row.sales_id] = new
    return state


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_changes_add_up_to_silver(spark, request, table):
    root = request.getfixturevalue(table)
    bronze = spark.read.parquet(f"{root}/raw_sales.parquet")
    assert replay(silver_sales_changes_query(spark, root).collect()) == silver_rows(bronze)


def test_changes_equal_daily_rebuilds(spark):
    day = lambda n, hour=0: START + timedelta(days=n, hours=hour)
    rows = [
        (1, "7", "p", "1", 5.0, "2026-01-01", "North", "a", day(0), "x"),
        (1, "7", "p", "1", 5.0, "2026-01-01", "North", "b", day(1), "x"),  # only the file differs
        (1, "7", "p", "1", 6.0, "2026-01-01", "North", "c", day(2), "x"),
        (1, "n/a", "p", "1", 6.0, "2026-01-01", "North", "d", day(3), "x"),  # vanishes
        (1, "7", "p", None, 6.0, "2026-01-01", "North", "e", day(5), "x"),  # comes back
        (2, "8", "q", "2", None, None, None, "a", day(0), "x"),  # never kept
        (3, "8", "q", "2", 1.0, None, None, "a", day(1, 2), "x"), (3, "8", "q", "2", 2.0, None, None, "a", day(1), "x"),
        (None, "9", "r", "1", 1.0, None, None, "a", day(0), "x"), (None, "9", "r", "1", 3.0, None, None, "b", day(4), "x"),
    ]
    bronze = spark.createDataFrame(rows, SALES)
    expected, before = [], {}
    for n in range(6):
        now = silver_rows(bronze.filter(utc_day("landed_at") <= day(n).date()))
        for key in now.keys() | before.keys():
            new, old = now.get(key), before.get(key)
            if new != old:
                kind = "insert" if old is None else "delete" if new is None else "update"
                expected.append((day(n).date(), key, kind, *(new or old), old and old[3]))
        before = now
    assert sorted(map(tuple, sales_changes(bronze).collect()), key=str) == sorted(expected, key=str)


def test_restatements_equal_daily_rebuilds(spark):
    day = lambda n: START + timedelta(days=n)
    sale = lambda key, amount, date, region, n: (key, "7", "p", "1", amount, date, region, f"file-{n}", day(n), "x")
    rows = [
        sale(1, 5.0, "d1", "North", 0), sale(2, 2.5, "d1", "North", 0), sale(3, 1.0, "d1", None, 0),
        sale(4, 4.0, "d1", " North ", 1), sale(1, 6.25, "d1", "North", 1),  # late and corrected
        sale(2, 2.5, "d2", "North", 2), sale(3, None, "d1", None, 2),  # moved, withdrawn
        sale(1, 4.0, "d1", "North", 3), sale(4, 6.25, "d1", "North", 3),  # the total stays
        sale(3, 9.0, "d1", None, 4), sale(None, 3.0, "d2", "North", 4), sale(None, 3.0, "d2", "North", 5),
    ]
    bronze = spark.createDataFrame(rows, SALES)
    expected, before = set(), {}
    for n in range(6):
        now = {key: (row[5], row[4], row[3]) for key, row in silver_rows(bronze.filter(utc_day("landed_at") <= day(n).date())).items()}
        for group in {row[:2] for row in before.values()}:
            old = {key: row[2] for key, row in before.items() if row[:2] == group}
            new = {key: row[2] for key, row in now.items() if row[:2] == group}
            if (sum(old.values()), len(old)) != (sum(new.values()), len(new)):
                added, removed = (sum(a[key] for key in a.keys() - b.keys()) for a, b in ((new, old), (old, new)))
                corrected = sum(new[key] - old[key] for key in new.keys() & old.keys())
                expected.add((day(n).date(), *group, sum(old.values()), sum(new.values()), len(old), len(new), added, removed, corrected))
        before = now
    found = [tuple(row) for row in sales_restatements(bronze).collect()]
    assert len(expected) == 4 and set(found) == expected and len(found) == len(expected)


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_restatements_lead_from_total_to_total(spark, request, table):
    root = request.getfixturevalue(table)
    groups, totals = defaultdict(list), defaultdict(Decimal)
    for row in gold_sales_restatements_query(spark, root).collect():
        assert row.new_amount == row.old_amount + row.added_amount - row.removed_amount + row.corrected_amount
        groups[row.region, row.sale_date].append(row)
    for row in silver_rows(spark.read.parquet(f"{root}/raw_sales.parquet")).values():
        totals[row[5], row[4]] += row[3]
    assert groups
    for group, rows in groups.items():
        rows.sort(key=lambda row: row.restated_on)
        # A group without rows can start anew, which is no restatement.
        assert all(a.new_sales == 0 or (a.new_amount, a.new_sales) == (b.old_amount, b.old_sales) for a, b in zip(rows, rows[1:]))
        assert rows[-1].new_sales == 0 or rows[-1].new_amount == totals[group]


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_customer_periods_have_no_gaps(spark, request, table):
    root = request.getfixturevalue(table)
    periods = defaultdict(list)
    for row in customers_history_query(spark, root).collect():
        periods[row.customer_id].append(row)
    for rows in periods.values():
        rows.sort(key=lambda row: row.valid_from)
        assert [row.valid_to for row in rows] == [row.valid_from for row in rows[1:]] + [None]
        assert [row.is_current for row in rows] == [False] * (len(rows) - 1) + [True]
        assert all(tuple(a)[1:6] != tuple(b)[1:6] for a, b in zip(rows, rows[1:]))
    current = customers_current_full(spark.read.parquet(f"{root}/raw_customers.parquet")).drop("landed_at").collect()
    assert sorted((tuple(rows[-1])[:6] for rows in periods.values()), key=str) == sorted(map(tuple, current), key=str)


def test_details_that_change_back_give_three_periods(spark):
    at = lambda n: START + timedelta(days=n)
    version = lambda email, n: (" 7", "Ann", email, None, "no", None, f"file-{n}", at(n))
    landed = spark.createDataFrame(
        [version("a@x", 0), version("a@x", 1), version("b@x", 2), version("A@X", 3), version("A@X", 3)],
        "customer_id string, name string, email string, phone string, country string, created_date string, src_file string, landed_at timestamp",
    )
    found = sorted((row.valid_from.astimezone(timezone.utc), row.email, row.is_current) for row in customer_periods(landed).collect())
    assert found == [(at(0), "a@x", False), (at(2), "b@x", False), (at(3), "a@x", True)]
