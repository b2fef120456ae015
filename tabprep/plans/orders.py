"""The keyed order store: deliveries replace earlier items of the same key.

``order_records`` arrive in load order; about a tenth are re-sent with a new
amount and a later ``loaded_at``, sometimes weeks late, and a few repeat
exactly.  The store keeps, per (customer_id, order_id), the delivery with
the latest ``loaded_at`` and then the highest ``load_id``.  One customer
places about 8% of the orders: the merge is a ``max_by`` aggregate combined
map-side, so that key is reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.session import scratch_dir
from tabprep.sources.layouts import (read_clustered, upsert_by_key, version_history, write_clustered,
                                      write_keyed)
from tabprep.sources.tables import load_table

TABLE = "order_records"
KEYS = ["customer_id", "order_id"]
ORDER = ["loaded_at", "load_id"]
ITEM_COLUMNS = ["customer_id", "order_id", "order_date", "total_amount", "product_category",
                "quantity"]
STORED_COLUMNS = ITEM_COLUMNS + ORDER


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE).select(*STORED_COLUMNS)


def store_state(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The store after loading ``rows`` on top of ``existing``."""
    return upsert_by_key(existing, rows.select(*STORED_COLUMNS), KEYS, ORDER)


def load_orders(spark: SparkSession, rows: DataFrame, store_path: str, clustered_path: str,
                existing: DataFrame | None = None) -> DataFrame:
    """Write the keyed store and the category/date copy for ``rows`` loaded on
    top of ``existing``; returns the stored state read back."""
    state = store_state(rows, existing)
    write_keyed(state, store_path, KEYS)
    stored = spark.read.parquet(store_path)
    write_clustered(stored, clustered_path, "product_category", ["order_date"])
    return stored


def order_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries, then load them again: the second load leaves
    both copies unchanged.  Returns one row per key."""
    work = scratch_dir(spark, "order_store")
    rows = deliveries(spark, data_dir)
    first = load_orders(spark, rows, f"{work}/store_1", f"{work}/by_category_1")
    again = load_orders(spark, rows, f"{work}/store_2", f"{work}/by_category_2", existing=first)
    return again.select(*ITEM_COLUMNS)


STORE_STATE_QUERY = """
SELECT customer_id, order_id, order_date, total_amount, product_category, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, order_id
                               ORDER BY loaded_at DESC, load_id DESC) AS rn
  FROM order_records) WHERE rn = 1
"""
ORDER_STORE_LOAD_SQL = STORE_STATE_QUERY


def query_by_key(store: DataFrame, customer_id: str) -> DataFrame:
    """All items of one customer in order-id order."""
    return store.where(F.col("customer_id") == F.lit(customer_id)).orderBy("order_id")


def query_key_range(spark: SparkSession, clustered_path: str, category: str, start: str, end: str) -> DataFrame:
    """Items of one category with order_date in [start, end], in date order, from the clustered copy."""
    rows = read_clustered(spark, clustered_path, "product_category", category, "order_date", start, end)
    return rows.orderBy("order_date", "customer_id", "order_id")


def orders_by_customer(spark: SparkSession, data_dir: str, customer_id: str = "C00000001") -> DataFrame:
    """Stored orders of one customer.  The customer filter is on the store key,
    so Catalyst pushes it below the merge and into the Parquet scan."""
    state = store_state(deliveries(spark, data_dir))
    return query_by_key(state, customer_id).select(*ITEM_COLUMNS[1:])


ORDERS_BY_CUSTOMER_SQL = f"""
SELECT order_id, order_date, total_amount, product_category, quantity FROM ({STORE_STATE_QUERY})
WHERE customer_id = 'C00000001' ORDER BY order_id
"""


def orders_by_category_range(spark: SparkSession, data_dir: str, category: str = "Electronics",
                             start: str = "2023-03-01", end: str = "2023-05-31") -> DataFrame:
    """Stored orders of one category in an inclusive date range, date order.  The copy
    clustered by category and date is written once; a lookup reads only its matching files."""
    path = f"{scratch_dir(spark, 'orders')}/by_category"
    write_clustered(store_state(deliveries(spark, data_dir)), path, "product_category", ["order_date"])
    return query_key_range(spark, path, category, start, end).select(*ITEM_COLUMNS)


ORDERS_BY_CATEGORY_RANGE_SQL = f"""
SELECT * FROM ({STORE_STATE_QUERY})
WHERE product_category = 'Electronics' AND order_date BETWEEN DATE '2023-03-01' AND DATE '2023-05-31'
ORDER BY order_date, customer_id, order_id
"""


def order_revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue of the current store per product category (trimmed
    and lower-cased, so 'Electronics ' and 'electronics' are one) and month."""
    state = store_state(deliveries(spark, data_dir))
    cat = F.lower(F.trim(F.col("product_category")))
    month = F.trunc(F.col("order_date"), "month")
    return state.groupBy(cat.alias("category"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("total_amount").alias("priced_orders"),
        F.sum("total_amount").alias("revenue"))


ORDER_REVENUE_BY_CATEGORY_MONTH_SQL = f"""
SELECT lower(trim(product_category)) AS category, date_trunc('month', order_date)::DATE AS month,
       count(*) AS orders, count(total_amount) AS priced_orders, sum(total_amount) AS revenue
FROM ({STORE_STATE_QUERY}) GROUP BY 1, 2
"""


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that an order had in the store and when it was current
    (``layouts.state_at`` reads the store as of any time)."""
    return version_history(deliveries(spark, data_dir), KEYS, ORDER, ITEM_COLUMNS[len(KEYS):])


ORDER_VERSION_HISTORY_SQL = """
WITH last AS (
  SELECT * FROM order_records
  QUALIFY row_number() OVER (PARTITION BY customer_id, order_id, loaded_at ORDER BY load_id DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w AS n,
         row(order_date, total_amount, product_category, quantity)
           IS NOT DISTINCT FROM lag(row(order_date, total_amount, product_category, quantity)) OVER w AS same
  FROM last WINDOW w AS (PARTITION BY customer_id, order_id ORDER BY loaded_at))
SELECT customer_id, order_id, row_number() OVER w AS version, order_date, total_amount, product_category, quantity,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM marked WHERE n = 1 OR NOT same WINDOW w AS (PARTITION BY customer_id, order_id ORDER BY loaded_at)
"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each month as the store knew it when the month closed and as it knows it now; the
    difference comes from orders that arrived late and from corrections.

    Each version of an order counts for the month of its own date.  All windows share the
    history's partitioning by order."""
    history = order_version_history(spark, data_dir)
    history = history.withColumn("first", F.min("valid_from").over(Window.partitionBy(*KEYS)))
    month = F.trunc("order_date", "month")
    close = F.add_months(month, 1).cast("timestamp")
    closed = (F.col("valid_from") < close) & (F.col("valid_to").isNull() | (F.col("valid_to") >= close))
    current = F.col("valid_to").isNull()
    amount = F.coalesce("total_amount", F.lit(0).cast("decimal(12,2)"))
    total = lambda chosen: F.coalesce(F.sum(F.when(chosen, amount)), F.lit(0)).cast("decimal(22,2)")
    sums = history.where(closed | current).groupBy(month.alias("month")).agg(
        total(closed).alias("closed_revenue"), total(current & (F.col("first") >= close)).alias("late_revenue"),
        total(current).alias("current_revenue"))
    corrections = F.col("current_revenue") - F.col("closed_revenue") - F.col("late_revenue")
    return sums.select("month", "closed_revenue", "late_revenue", corrections.cast("decimal(22,2)").alias("corrections"),
                       "current_revenue")


REVENUE_RESTATEMENT_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM order_records),
r AS (SELECT *, date_trunc('month', order_date)::DATE AS m, min(loaded_at) OVER (PARTITION BY customer_id, order_id) AS first
      FROM order_records),
closed AS (SELECT month, m, total_amount FROM r JOIN months ON loaded_at < month + INTERVAL 1 MONTH
           QUALIFY row_number() OVER (PARTITION BY month, customer_id, order_id ORDER BY loaded_at DESC, load_id DESC) = 1),
now AS (SELECT m, total_amount, first >= m + INTERVAL 1 MONTH AS late FROM r
        QUALIFY row_number() OVER (PARTITION BY customer_id, order_id ORDER BY loaded_at DESC, load_id DESC) = 1),
s AS (SELECT m AS month, coalesce(total_amount, 0) AS closed, 0 AS late, 0 AS current FROM closed WHERE m = month
      UNION ALL SELECT m, 0, CASE WHEN late THEN coalesce(total_amount, 0) ELSE 0 END, coalesce(total_amount, 0) FROM now)
SELECT month, sum(closed)::DECIMAL(22,2) AS closed_revenue, sum(late)::DECIMAL(22,2) AS late_revenue,
       (sum(current) - sum(closed) - sum(late))::DECIMAL(22,2) AS corrections, sum(current)::DECIMAL(22,2) AS current_revenue
FROM s GROUP BY month
"""
