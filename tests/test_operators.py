"""Operators on small invented rows, checked against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabprep.operators import clean, profile, ranking, select


def test_positional_rank_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None, "hot", "hot", "hot"]), rng.randint(0, 20), i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(5)
    out = ranking.positional_rank(df, ["v", "id"], by=["g"], rank_col="r").collect()
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(members):
            expected[r[2]] = pos
    assert len(out) == len(rows)
    assert {r["id"]: r["r"] for r in out} == expected


def test_row_ids_dense_with_ties(spark):
    rows = [(1, "2024-01-01")] * 3 + [(2, "2023-12-31"), (0, "2024-01-01")]
    df = spark.createDataFrame(rows, "k int, d string").repartition(3)
    out = select.with_row_id(df, ["d", "k"]).orderBy("row_id").collect()
    assert [r["row_id"] for r in out] == [0, 1, 2, 3, 4]
    assert [(r["k"], r["d"]) for r in out] == [(2, "2023-12-31"), (0, "2024-01-01")] + [(1, "2024-01-01")] * 3


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(-50, 50)) if rng.random() > 0.1 else None)
            for g in ("x", "y") for _ in range(101 if g == "x" else 6)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = profile.exact_quantiles(df, ["v"], [0.25, 0.5, 0.75], by=["g"]).collect()
    for r in got:
        values = [v for g, v in rows if g == r["g"] and v is not None]
        assert r["value"] == pytest.approx(float(np.quantile(values, r["p"])))
        assert r["n"] == len(values)


def test_histogram_counts_sum_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (11.0, 5.0), (None, 5.0)], "a double, b double")
    h = profile.histogram(df, ["a", "b"], bins=10).collect()
    a = sorted((r for r in h if r["column_name"] == "a"), key=lambda r: r["bin"])
    assert sum(r["count"] for r in a) == 3 and [r["count"] for r in a] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    b = [r for r in h if r["column_name"] == "b"]
    assert len(b) == 10 and sum(r["count"] for r in b) == 4
    assert [r["count"] for r in sorted(b, key=lambda r: r["bin"])][0] == 4


def test_skewness_forms(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(v, 4.0) for v in vals], "x double, c double")
    got = {r["column_name"]: r for r in profile.skewness(df, ["x", "c"]).collect()}
    n = len(vals)
    m = sum(vals) / n
    m2 = sum((v - m) ** 2 for v in vals) / n
    m3 = sum((v - m) ** 3 for v in vals) / n
    pop = m3 / m2 ** 1.5
    assert got["x"]["skew_population"] == pytest.approx(pop)
    assert got["x"]["skew_adjusted"] == pytest.approx(pop * math.sqrt(n * (n - 1)) / (n - 2))
    assert got["c"]["skew_population"] == 0.0 and got["c"]["skew_adjusted"] == 0.0


def test_mode_lowest_on_tie_and_ignores_null(spark):
    df = spark.createDataFrame([(2,), (1,), (2,), (1,), (None,), (None,), (None,)], "f int")
    assert clean.mode_values(df, ["f"]) == {"f": 1.0}


def test_clip_keeps_null_and_sentinel_filter_keeps_null(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (None,), (150.0,)], "bp double")
    out = [r["bp"] for r in clean.clip(df, {"bp": (100.0, None)}).collect()]
    assert out == [100.0, 100.0, None, 150.0]
    kept = [r["bp"] for r in select.drop_sentinels(df, ["bp"]).collect()]
    assert kept == [50.0, None, 150.0]


def test_keep_first_and_latest_are_whole_rows(spark):
    rows = [("k", 3, "c", None), ("k", 1, "a", 10), ("k", 2, "b", 20), ("j", 1, None, 5)]
    df = spark.createDataFrame(rows, "key string, o int, v string, q int").repartition(3)
    first = {r["key"]: (r["o"], r["v"], r["q"]) for r in clean.dedupe_keep_first(df, ["key"], ["o"]).collect()}
    last = {r["key"]: (r["o"], r["v"], r["q"]) for r in clean.keep_latest(df, ["key"], ["o"]).collect()}
    assert first == {"k": (1, "a", 10), "j": (1, None, 5)}
    assert last == {"k": (3, "c", None), "j": (1, None, 5)}


def test_zscore_filter_is_sequential_and_skips_constant(spark):
    rows = [(i, float(i % 5), 1.0) for i in range(60)] + [(99, 1000.0, 1.0)]
    df = spark.createDataFrame(rows, "id int, x double, c double")
    kept = {r["id"] for r in clean.filter_zscore(df, ["c", "x"]).collect()}
    assert 99 not in kept and len(kept) == 60


def test_word_count_keeps_empty_tokens(spark):
    lines = ["a  b", "", " a", "A a", "b\tc "]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = {r["word"]: r["count"] for r in profile.word_count(df, "line", 1).collect()}
    expected = {}
    for l in lines:
        for t in l.split(" "):
            expected[t] = expected.get(t, 0) + 1
    assert got == expected


def test_missing_counts_nan_and_empty_text(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, None), (1.0, "x")], "d double, s string")
    got = {r["column_name"]: r["nulls"] for r in profile.missing_counts(df).collect()}
    assert got == {"d": 2, "s": 1}


def test_union_all_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, s string")
    b = spark.createDataFrame([(2,), (2,)], "k int")
    out = select.union_all([a, b]).orderBy("k").collect()
    assert [(r["k"], r["s"]) for r in out] == [(1, "x"), (2, None), (2, None)]


def test_apply_function_equals_band_expression(spark):
    import pandas as pd
    from tabprep.operators.udf import apply_function
    from tabprep.plans.clinical import SMOKING_BY_AGE
    df = spark.createDataFrame([(a,) for a in (10, 15, 17, 18, 44, 75, 90)], "age int")

    def rate(age: pd.Series) -> pd.Series:
        def one(a):
            for lo, hi, r in SMOKING_BY_AGE:
                if a >= lo and (hi is None or a <= hi):
                    return r
            return None
        return age.map(one).astype("float64")

    out = apply_function(df, rate, ["age"], "r_udf", "double").withColumn(
        "r_expr", clean.band_rate(F.col("age"), SMOKING_BY_AGE)).collect()
    for r in out:
        assert (r["r_udf"] is None or math.isnan(r["r_udf"])) == (r["r_expr"] is None)
        if r["r_expr"] is not None:
            assert r["r_udf"] == pytest.approx(r["r_expr"])


def test_approx_quantiles_are_values(spark):
    df = spark.createDataFrame([(float(i),) for i in range(101)], "v double")
    got = {r["p"]: r["value"] for r in profile.approx_quantiles(df, ["v"], [0.25, 0.5]).collect()}
    assert abs(got[0.5] - 50) <= 1 and abs(got[0.25] - 25) <= 1


def test_table_stage_chain_drops_only_its_own_tables(spark):
    from tabprep.sources.catalog import table_stage
    spark.createDataFrame([(1, 2.0), (2, None)], "k int, v double").write.saveAsTable("stage_src")
    first = table_stage(spark, ["stage_src"], lambda src: {"stage_raw": src})
    assert first["stage_raw"].count() == 2
    out = table_stage(spark, ["stage_raw"], lambda raw: {"stage_clean": select.drop_missing(raw)},
                      drop=["stage_raw", "stage_src"])
    assert [r["k"] for r in out["stage_clean"].collect()] == [1]
    assert not spark.catalog.tableExists("stage_raw")
    assert spark.catalog.tableExists("stage_src")


def test_failed_stage_leaves_the_old_table(spark):
    from tabprep.sources.catalog import table_stage
    table_stage(spark, [], lambda: {"stage_kept": spark.range(3).toDF("k")})
    tables = {t.name for t in spark.catalog.listTables()}
    broken = spark.range(2).select(F.raise_error(F.lit("made to fail")).alias("k"))
    with pytest.raises(Exception, match="made to fail"):
        table_stage(spark, ["stage_kept"], lambda old: {"stage_kept": old.where("k > 0"), "stage_other": broken})
    assert spark.table("stage_kept").count() == 3
    assert {t.name for t in spark.catalog.listTables()} == tables
    # A stage may read the table that it replaces.
    table_stage(spark, ["stage_kept"], lambda old: {"stage_kept": old.where("k > 0")})
    assert spark.table("stage_kept").count() == 2
    assert len(spark.catalog.listTables()) == len(tables)
    # A table that no stage made stays as it is.
    spark.range(1).write.saveAsTable("stage_foreign")
    with pytest.raises(Exception):
        table_stage(spark, [], lambda: {"stage_foreign": spark.range(9)})
    assert spark.table("stage_foreign").count() == 1


def test_pairs_print_like_python_tuples(spark):
    from tabprep.sources.files import format_pairs
    words = ["plain", "it's", 'say "hi"', "both ' \"", "back\\slash", "tab\there", "", "ünï"]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, count long")
    got = [r["value"] for r in format_pairs(df).collect()]
    assert got == [str((w, i)) for i, w in enumerate(words)]


def test_csv_round_trip_keeps_nulls_quotes_and_doubles(spark):
    import tempfile
    from tabprep.sources.files import read_csv, write_csv
    df = spark.createDataFrame([(1, " lead", None, 1.015), (2, "a,\"b\"", "x", None), (3, "", "", 0.0), (4, None, "", None)],
                               "k int, s string, t string, d double")
    path = write_csv(df, tempfile.mkdtemp(prefix="tabprep-csv-") + "/out")
    back = read_csv(spark, path, schema=df.schema).orderBy("k").collect()
    assert [tuple(r) for r in back] == [(1, " lead", None, 1.015), (2, "a,\"b\"", "x", None), (3, "", "", 0.0),
                                        (4, None, "", None)]
