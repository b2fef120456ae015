"""Physical plans: Python only where it is needed, filters pushed into scans,
partition pruning on the clustered copy."""

import tempfile

from pyspark.sql import functions as F

from tabprep.operators import profile, ranking
from tabprep.plans import flights, orders
from tabprep.sources.layouts import write_clustered


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(orders.orders_by_customer(spark, data_dir))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,C00000001)]" in plan


def test_clustered_copy_prunes_partitions(spark, data_dir):
    state = orders.store_state(orders.deliveries(spark, data_dir))
    path = tempfile.mkdtemp(prefix="tabprep-clustered-") + "/by_category"
    write_clustered(state, path, "product_category", ["order_date"])
    query = orders.query_key_range(spark, path, "Electronics", "2023-03-01", "2023-05-31")
    plan = _plan(query)
    assert "PartitionFilters: [isnotnull(product_category" in plan
    expected = orders.orders_by_category_range(spark, data_dir).count()
    assert query.count() == expected
    # Besides the category, the months of the range choose the folders that are read.
    pruned = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "order_date_month" in pruned


def test_quantiles_sort_counted_values_only(spark):
    rows = spark.range(100_000).selectExpr("if(id % 10 = 0, id % 50, 7) AS v")
    counted = profile.exact_quantiles(rows, ["v"], [0.5])
    assert counted.first()["value"] == 7
    ranked = ranking.positional_rank(rows.groupBy("v").count(), ["v"], weight="count", size_col="n")
    got = {r["v"]: (r["rank"], r["n"]) for r in ranked.collect()}
    assert got == {0: (0, 100_000), 7: (2_000, 100_000), 10: (92_000, 100_000), 20: (94_000, 100_000),
                   30: (96_000, 100_000), 40: (98_000, 100_000)}


def test_row_ids_broadcast_only_partition_offsets(spark, data_dir):
    plan = _plan(flights.dense_row_ids(spark, data_dir))
    assert "SortMergeJoin" not in plan
    assert "Window" not in plan.split("BroadcastExchange")[0]
