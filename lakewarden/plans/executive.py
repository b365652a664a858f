"""The gold table behind the executive dashboard: sales, payments and active customers by month and country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.plans.merges import customers_current_full
from lakewarden.plans.quality import business_date
from lakewarden.plans.refine import silver_sales, silver_transactions, transaction_day
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.sinks import write_table

MEASURES = ["sales_amount", "num_sales", "completed_amount", "num_completed"]


def _by_customer(rows: DataFrame, day: Column, amount: str, count: str) -> DataFrame:
    """Amount and number of rows for each month and customer; the other side's measures are 0."""
    found = {amount: F.sum("amount"), count: F.count("*")}
    money = lambda name: "decimal(20,2)" if name.endswith("amount") else "bigint"
    return rows.groupBy(F.trunc(day, "month").alias("month"), "customer_id").agg(
        *[found.get(name, F.lit(0)).cast(money(name)).alias(name) for name in MEASURES]
    )


def executive_monthly(sales: DataFrame, transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales and completed silver transactions by month and by country of the customer.

    Months and countries that can't be told are NULL. Rows are added up for each
    customer before countries are looked up, so a large account is one row a
    month in the join, and active customers are simply counted after it.
    """
    completed = transactions.filter("status = 'COMPLETED'")
    both = _by_customer(sales, business_date("sale_date"), "sales_amount", "num_sales").unionByName(
        _by_customer(completed, transaction_day("transaction_date"), "completed_amount", "num_completed")
    )
    of_customer = both.groupBy("month", "customer_id").agg(*[F.sum(name).alias(name) for name in MEASURES])
    placed = of_customer.join(customers.select("customer_id", "country"), "customer_id", "left")
    total = lambda name: F.sum(name).cast("decimal(20,2)" if name.endswith("amount") else "bigint").alias(name)
    return placed.groupBy("month", "country").agg(*[total(name) for name in MEASURES], F.count("customer_id").alias("active_customers"))


def gold_executive_monthly_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the monthly executive table and return it."""
    found = executive_monthly(
        silver_sales(read_table(spark, root, "raw_sales")),
        silver_transactions(read_table(spark, root, "raw_transactions")),
        customers_current_full(read_table(spark, root, "raw_customers")),
    )
    target = table or new_run_dir(spark, "gold_executive_monthly")
    write_table(found, target)
    return spark.read.parquet(target)
