"""The monthly executive table, against sums over the rows of silver."""

import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from lakewarden.plans.executive import gold_executive_monthly_job
from lakewarden.plans.merges import customers_current_full
from lakewarden.plans.refine import silver_sales, silver_transactions


def month_of(text, *formats):
    for shape, form in formats:
        if text is not None and re.fullmatch(shape, text):
            try:
                return datetime.strptime(text, form).date().replace(day=1)
            except ValueError:
                pass


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_executive_table_adds_up_silver(spark, request, name):
    root = request.getfixturevalue(name)
    raw = lambda table: spark.read.parquet(f"{root}/raw_{table}.parquet")
    country = {row.customer_id: row.country for row in customers_current_full(raw("customers")).collect()}
    iso, us = (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%m/%d/%Y")
    cells = defaultdict(lambda: [Decimal(0), 0, Decimal(0), 0, set()])
    sales = silver_sales(raw("sales")).collect()
    for row in sales:
        cell = cells[month_of(row.sale_date, iso, us), country.get(row.customer_id)]
        cell[0] += row.amount
        cell[1] += 1
        cell[4].add(row.customer_id)
    for row in silver_transactions(raw("transactions")).filter("status = 'COMPLETED'").collect():
        cell = cells[month_of((row.transaction_date or "")[:10], iso), country.get(row.customer_id)]
        cell[2] += row.amount
        cell[3] += 1
        cell[4].add(row.customer_id)
    found = gold_executive_monthly_job(spark, root).collect()
    assert {tuple(row)[:2]: tuple(row)[2:] for row in found} == {key: (*cell[:4], len(cell[4])) for key, cell in cells.items()}
    assert len(found) == len(cells) and sum(row.num_sales for row in found) == len(sales)
