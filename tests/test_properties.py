"""Laws of the sampling, scaling and evaluation jobs on the given tables."""

import math

import pytest
from pyspark.sql import functions as F

from tabprep.plans import clinical, flights


def _binomial_ok(k, n, p):
    return abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_sample_fraction_and_split_bounds(spark, data_dir):
    n = clinical.records(spark, data_dir).count()
    kept = clinical.sample_fraction(spark, data_dir).count()
    assert _binomial_ok(kept, n, 0.1)
    split = clinical.split_weighted(spark, data_dir)
    assert split.count() == n and _binomial_ok(split.where("split = 'test'").count(), n, 0.1)
    again = clinical.sample_fraction(spark, data_dir).collect()
    assert len(again) == kept


def test_stratified_split_exact_size(spark, data_dir):
    df = clinical.stratified_split(spark, data_dir)
    n = df.count()
    assert df.where("split = 'test'").count() == math.ceil(0.1 * n)
    assert df.select("record_no").distinct().count() == n


def test_folds_balanced(spark, data_dir):
    sizes = clinical.assign_folds(spark, data_dir).groupBy("target", "fold").count().collect()
    by_class = {}
    for r in sizes:
        by_class.setdefault(r["target"], []).append(r["count"])
    for counts in by_class.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_robustness_bounds(spark, data_dir):
    rows = {r["trial"]: r["accuracy"] for r in clinical.robustness_eval(spark, data_dir).collect()}
    assert sorted(rows) == list(range(51))
    df = clinical.records(spark, data_dir).select("oldpeak", "target").toPandas()
    exact = ((df["oldpeak"].fillna(-1) >= 1).astype(int) == df["target"]).mean()
    assert rows[0] == pytest.approx(exact)
    assert all(0.0 <= v <= 1.0 for v in rows.values())


def test_sample_exact_count(spark, data_dir):
    n = flights.flights(spark, data_dir).count()
    assert flights.sample_exact(spark, data_dir, n=1000).count() == min(1000, n)


def test_approx_quantile_rank_bounds(spark, data_dir):
    df = flights.flights(spark, data_dir).where("dep_delay is not null")
    med = flights.approx_median_delay(spark, data_dir)
    joined = df.join(med, "origin").groupBy("origin", "n", "median_dep_delay").agg(
        F.count_if(F.col("dep_delay") < F.col("median_dep_delay")).alias("below"),
        F.count_if(F.col("dep_delay") <= F.col("median_dep_delay")).alias("not_above"))
    for r in joined.collect():
        half = r["n"] / 2
        assert r["below"] - 0.01 * r["n"] <= half <= r["not_above"] + 0.01 * r["n"]


def _rank_ok(values, v, p, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    not_above = sum(1 for x in values if x <= v)
    return v in values and below - tol * n <= p * n <= not_above + tol * n


def test_approx_box_stats_bounds(spark, data_dir):
    from collections import defaultdict
    rows = flights.flights(spark, data_dir).where("arr_delay is not null").select("origin", "arr_delay").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["origin"]].append(r["arr_delay"])
    for r in flights.approx_box_stats(spark, data_dir).collect():
        vals = groups[r["origin"]]
        assert r["n"] == len(vals)
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert _rank_ok(vals, v, p)
        iqr = r["q3"] - r["q1"]
        out = sum(1 for x in vals if x < r["q1"] - 1.5 * iqr or x > r["q3"] + 1.5 * iqr)
        assert r["outliers"] == out


def test_approx_distinct_tails_within_five_percent(spark, data_dir):
    exact = {r[0]: r[1] for r in flights.flights(spark, data_dir).where("tail_number is not null")
             .groupBy("reporting_airline").agg(F.countDistinct("tail_number")).collect()}
    for r in flights.approx_distinct_tails(spark, data_dir).collect():
        if r["reporting_airline"] in exact:
            assert abs(r["tails"] - exact[r["reporting_airline"]]) <= 0.05 * exact[r["reporting_airline"]]


def test_approx_skew_fill_leaves_no_nulls_and_keeps_clipped_values(spark, data_dir):
    out = clinical.approx_skew_fill(spark, data_dir)
    assert out.where("trestbps is null or oldpeak is null").count() == 0
    raw = clinical.records(spark, data_dir).select("record_no", "trestbps", "oldpeak")
    joined = out.alias("o").join(raw.alias("r"), "record_no")
    bad = joined.where("r.trestbps is not null and o.trestbps != greatest(r.trestbps, 100.0)").count()
    bad += joined.where("r.oldpeak is not null and o.oldpeak != least(greatest(r.oldpeak, 0.0), 4.0)").count()
    assert bad == 0


def test_order_store_copies_and_reload(spark, data_dir, tmp_path):
    import os
    from tabprep.plans import orders
    rows = orders.deliveries(spark, data_dir)
    root = str(tmp_path)
    first = orders.load_orders(spark, rows, f"{root}/store_1", f"{root}/by_category_1")
    again = orders.load_orders(spark, rows, f"{root}/store_2", f"{root}/by_category_2", existing=first)
    a = sorted(map(tuple, first.select(*orders.ITEM_COLUMNS).collect()), key=repr)
    b = sorted(map(tuple, again.select(*orders.ITEM_COLUMNS).collect()), key=repr)
    assert a == b
    folders = [d for d in os.listdir(f"{root}/by_category_2") if d.startswith("product_category=")]
    categories = {r[0] for r in rows.select("product_category").distinct().collect()}
    assert len(folders) == len({r[0] for r in first.select("product_category").distinct().collect()})
    assert len(folders) <= len(categories)
    clustered = spark.read.parquet(f"{root}/by_category_2")
    assert clustered.count() == first.count()
