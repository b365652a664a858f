"""How silver tables came to be what they are: changes of sales, the figures they moved, and versions of customers.

None of these rebuilds silver for every past day. The newest landing of a key wins,
so the row that held after a day is the best row of the last day on which the
key landed. One survivor per key and landing is chosen before the shuffle;
what remains of a key, even of the NULL id, is one row for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewarden.functions import utc_day
from lakewarden.operators.dedup import latest, survivors
from lakewarden.plans.merges import CUSTOMER_TIE_BREAK, SALES_TIE_BREAK, clean_customer_batch
from lakewarden.plans.refine import SALES_COLUMNS, clean_sales_values, sales_kept
from lakewarden.session import read_table

TRACKED_SALES_COLUMNS = ["customer_id", "product_id", "quantity", "amount", "sale_date", "region"]
CUSTOMER_DETAILS = ["name", "email", "phone", "country", "created_date"]


def _changed_sales(bronze: DataFrame) -> DataFrame:
    """Per UTC landing day and sales_id, the silver row before (``old``) and after it (``new``) where they differ."""
    landed = bronze.select(*SALES_COLUMNS, utc_day("landed_at").alias("change_day"))
    of_day = survivors(landed, ["sales_id", "change_day"], [latest("landed_at")], SALES_TIE_BREAK)
    # The silver row after the day, or NULL where cleaning drops the survivor.
    row = F.when(sales_kept(), F.struct(*TRACKED_SALES_COLUMNS))
    days = clean_sales_values(of_day).select("sales_id", "change_day", row.alias("new"))
    old = F.lag("new").over(Window.partitionBy("sales_id").orderBy("change_day"))
    return days.withColumn("old", old).filter(~F.col("new").eqNullSafe(F.col("old")))


def sales_changes(bronze: DataFrame) -> DataFrame:
    """Which silver sales appeared, changed or vanished on each UTC landing day.

    Returns a row per day and sales_id that differs from the day before:
    change_day, sales_id, change_type (``insert``, ``update``, ``delete``), the
    tracked columns with their new values (the last ones for a delete) and
    previous_amount. The NULL id is one id. Applied in order of days, the
    changes give silver sales.
    """
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return _changed_sales(bronze).select(
        "change_day", "sales_id", change.alias("change_type"),
        *[F.coalesce("new", "old")[c].alias(c) for c in TRACKED_SALES_COLUMNS],
        F.col("old.amount").alias("previous_amount"),
    )


def sales_restatements(bronze: DataFrame) -> DataFrame:
    """Which totals of a region and sale date moved after they were published, and why.

    Returns a row per UTC landing day (restated_on), region and sale_date whose
    amount or number of sales differs from the day before, unless there were no
    sales before. The difference is made up of added_amount (sales new to the
    group), removed_amount (sales that left it) and corrected_amount (sales
    that stayed with another amount). A sale that moves to another region or
    date is removed from one group and added to the other.
    """
    new, old, none = F.col("new"), F.col("old"), F.lit(0).cast("decimal(20,2)")
    stayed = new["region"].eqNullSafe(old["region"]) & new["sale_date"].eqNullSafe(old["sale_date"]) & new.isNotNull() & old.isNotNull()

    def move(row: Column, sales: int, added: Column = none, removed: Column = none, corrected: Column = none) -> Column:
        causes = {"added_amount": added, "removed_amount": removed, "corrected_amount": corrected}
        amounts = [amount.cast("decimal(20,2)").alias(name) for name, amount in causes.items()]
        return F.struct(row["region"].alias("region"), row["sale_date"].alias("sale_date"), F.lit(sales).alias("sales"), *amounts)

    moves = F.when(stayed, F.array(move(new, 0, corrected=new["amount"] - old["amount"]))).otherwise(
        F.array_compact(F.array(
            F.when(new.isNotNull(), move(new, 1, added=new["amount"])), F.when(old.isNotNull(), move(old, -1, removed=old["amount"]))
        ))
    )
    group, causes = ["region", "sale_date"], ["added_amount", "removed_amount", "corrected_amount"]
    days = _changed_sales(bronze).select(F.col("change_day").alias("restated_on"), F.inline(moves)).groupBy("restated_on", *group).agg(
        F.sum("sales").alias("sales"), *[F.sum(c).cast("decimal(20,2)").alias(c) for c in causes]
    )
    # A group has one row for each day by now.
    days = days.withColumn("amount", F.col("added_amount") - F.col("removed_amount") + F.col("corrected_amount"))
    before = Window.partitionBy(*group).orderBy("restated_on").rowsBetween(Window.unboundedPreceding, -1)
    published = days.withColumns({"old_amount": F.sum("amount").over(before), "old_sales": F.sum("sales").over(before)})
    restated = published.filter("old_sales > 0 AND (amount <> 0 OR sales <> 0)")
    return restated.select(
        "restated_on", *group, F.col("old_amount").cast("decimal(20,2)").alias("old_amount"),
        (F.col("old_amount") + F.col("amount")).cast("decimal(20,2)").alias("new_amount"),
        "old_sales", (F.col("old_sales") + F.col("sales")).alias("new_sales"), *causes,
    )


def customer_periods(landed: DataFrame) -> DataFrame:
    """Every version of every customer with the period in which it held.

    Rows are cleaned as for the current customer table, and a customer has one
    row per landing. Neighbouring landings with the same details are one
    period, from valid_from up to valid_to, which is NULL for the current one.
    """
    versions = survivors(clean_customer_batch(landed), ["customer_id", "landed_at"], [], CUSTOMER_TIE_BREAK)
    in_order = Window.partitionBy("customer_id").orderBy("landed_at")
    details = F.struct(*CUSTOMER_DETAILS)
    starts = versions.withColumn("_before", F.lag(details).over(in_order)).filter(~details.eqNullSafe(F.col("_before")))
    until = F.lead("landed_at").over(in_order)
    return starts.withColumn("valid_to", until).select(
        "customer_id", *CUSTOMER_DETAILS, F.col("landed_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


# ----------------------------------------------------------------- jobs


def silver_sales_changes_query(spark: SparkSession, root: str) -> DataFrame:
    """The change feed of silver sales."""
    return sales_changes(read_table(spark, root, "raw_sales"))


def gold_sales_restatements_query(spark: SparkSession, root: str) -> DataFrame:
    """Why published sales figures moved."""
    return sales_restatements(read_table(spark, root, "raw_sales"))


def customers_history_query(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's versions with their periods."""
    return customer_periods(read_table(spark, root, "raw_customers"))
