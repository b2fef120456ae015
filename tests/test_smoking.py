"""Smoking rates taken from pages and put into the clinical records."""

import datetime
import re

import duckdb
import pandas as pd
import pytest

from tabprep.operators.bands import band_lookup
from tabprep.plans import smoking


def test_first_band_holding_a_value_decides():
    bands = [(15, 17, 1.0), (10, 20, 2.0), (None, None, 9.0), (18, None, 3.0), (30, 40, None), (-5, -1, 4.0)]
    look_up = band_lookup(bands)

    def plain(x):
        return next((r for low, high, r in bands if low is not None and low <= x and (high is None or x <= high)), None)

    ages = pd.Series([*range(-8, 60), 17.5, 20.5, None])
    expected = [None if pd.isna(a) else plain(a) for a in ages]
    assert [None if pd.isna(x) else x for x in look_up(ages)] == expected
    assert band_lookup([(30, 40, None), (0, 99, 1.0)])(pd.Series([35.0, 50.0])).isna().tolist() == [True, False]
    assert band_lookup([])(pd.Series([1.0])).isna().all()


def test_users_function_takes_the_place_of_the_rate(spark, data_dir):
    def older_men_smoke_more(age: pd.Series, sex: pd.Series) -> pd.Series:
        return age / 1000 + sex / 10

    filled = smoking.smoking_rates_fill(spark, data_dir, older_men_smoke_more, ["age", "sex"])
    records = {r["record_no"]: r for r in spark.read.parquet(f"{data_dir}/heart_records.parquet").collect()}
    for r in filled.where("smoke is null").collect():
        record = records[r["record_no"]]
        assert r["smoking_rate"] == pytest.approx(record["age"] / 1000 + record["sex"] / 10)


def test_pages_without_the_table(spark):
    day = datetime.datetime(2024, 1, 1)
    caption = "<table><caption>Daily smokers aged 15 and over</caption></table>"
    pages = spark.createDataFrame([(1, day, "<p>none"), (2, day, None), (3, day, caption)],
                                  "page_id long, fetched_at timestamp, html string")
    assert smoking.newest_table(pages.where("page_id < 3")).count() == 0
    # A table without rows is the newest all the same, and knows no rates.
    newest = smoking.newest_table(pages)
    assert newest.first()["page_id"] == 3 and smoking.age_rates(newest).count() == 0
