"""Smoking rates from fetched statistics pages, put to use in the clinical records.

Most records lack the smoking flag.  The newest page that holds the table of
daily smokers tells the rate of every age group, which stands in for it; users
can put a function of their own in place of that rate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.bands import band_lookup
from tabprep.operators.markup import extract_tables
from tabprep.operators.udf import apply_function
from tabprep.plans.pages import CAPTION, pages
from tabprep.session import scratch_dir
from tabprep.sources.files import read_parquet, write_parquet
from tabprep.sources.tables import load_table

RATE_CELL = 11


def newest_table(pages: DataFrame, phrase: str = CAPTION) -> DataFrame:
    """``page_id`` and table ``rows`` of the last fetched page (then the highest id) that has
    a table captioned with ``phrase``; no row if none has."""
    tables = extract_tables(pages.select("page_id", "fetched_at", "html"), phrase)
    newest = tables.agg(F.max_by(F.struct("page_id", "rows"), F.struct("fetched_at", "page_id")).alias("t"))
    return newest.where(F.col("t").isNotNull()).select("t.*")


def age_rates(table: DataFrame) -> DataFrame:
    """The age groups of a table of rates, in its order: ``low`` and ``high`` age (null: no
    limit) and the ``rate`` in percent, null where the cell does not begin with a number."""
    rows = table.select("page_id", F.posexplode("rows").alias("group_no", "cells")).where("group_no > 0")
    name, rate = (F.try_element_at("cells", F.lit(i)) for i in (1, RATE_CELL))
    ages = F.regexp_extract_all(name, F.lit(r"(\d+)"), F.lit(1))
    return rows.select("page_id", "group_no", name.alias("age_group"),
                       *(F.try_element_at(ages, F.lit(i)).try_cast("int").alias(c) for i, c in ((1, "low"), (2, "high"))),
                       F.regexp_extract(rate, "^[\\s ]*([0-9]+(?:[.][0-9]+)?)", 1).try_cast("double").alias("rate"))


def fill_smoking(records: DataFrame, estimate: Callable[..., pd.Series], columns: Sequence[str]) -> DataFrame:
    """``records`` with ``smoking_rate``: the flag ``smoke`` where it is 0 or 1, else what ``estimate``
    makes of the given columns.  It takes and returns pandas Series."""
    filled = apply_function(records, estimate, columns, "smoking_rate", "double")
    return filled.withColumn("smoking_rate", F.when(F.col("smoke").isin(0, 1), F.col("smoke").cast("double"))
                             .otherwise(F.col("smoking_rate")))


def smoking_rates_fill(spark: SparkSession, data_dir: str, estimate: Callable[..., pd.Series] | None = None,
                       columns: Sequence[str] = ("age",), rates_path: str | None = None) -> DataFrame:
    """Smoking status of every clinical record, missing ones filled by the rate of the age
    group on the newest statistics page, or by ``estimate`` of ``columns``.  The age groups are
    written to the new folder ``rates_path``."""
    path = rates_path or f"{scratch_dir(spark, 'smoking')}/age_rates"
    newest = newest_table(pages(spark, data_dir)).persist()
    page = newest.first()
    rates = read_parquet(spark, write_parquet(age_rates(newest), path))
    newest.unpersist()
    if estimate is None:
        # One page's table, whatever the size of the data.
        groups = rates.orderBy("group_no").collect()
        estimate = band_lookup((g["low"], g["high"], None if g["rate"] is None else g["rate"] / 100) for g in groups)
    records = fill_smoking(load_table(spark, data_dir, "heart_records"), estimate, columns)
    return records.select("record_no", "age", "smoke", "smoking_rate",
                          F.lit(page["page_id"] if page else None).cast("long").alias("source_page_id"))
