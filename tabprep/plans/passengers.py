"""Passenger list: frequency indexes and survival rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.features import index_by_frequency
from tabprep.operators.profile import group_rate
from tabprep.sources.tables import load_table

TABLE = "passenger_list"
KEY = "passenger_id"
INDEXED = ["sex", "embarked", "cabin"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE)


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of the text columns, nulls mapped to the modal index."""
    df = index_by_frequency(passengers(spark, data_dir).select(KEY, *INDEXED), INDEXED)
    return df.select(KEY, *[f"{c}_index" for c in INDEXED])


FREQUENCY_INDEX_SQL = """
WITH s AS (SELECT sex AS v, (row_number() OVER (ORDER BY count(*) DESC, sex) - 1)::DOUBLE AS i
           FROM passenger_list WHERE sex IS NOT NULL GROUP BY sex),
e AS (SELECT embarked AS v, (row_number() OVER (ORDER BY count(*) DESC, embarked) - 1)::DOUBLE AS i
      FROM passenger_list WHERE embarked IS NOT NULL GROUP BY embarked),
c AS (SELECT cabin AS v, (row_number() OVER (ORDER BY count(*) DESC, cabin) - 1)::DOUBLE AS i
      FROM passenger_list WHERE cabin IS NOT NULL GROUP BY cabin)
SELECT p.passenger_id, coalesce(s.i, 0.0) AS sex_index, coalesce(e.i, 0.0) AS embarked_index,
       coalesce(c.i, 0.0) AS cabin_index
FROM passenger_list p LEFT JOIN s ON p.sex = s.v LEFT JOIN e ON p.embarked = e.v
LEFT JOIN c ON p.cabin = c.v
"""


def survival_rate_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and survival percentage per class and sex."""
    return group_rate(passengers(spark, data_dir), ["pclass", "sex"], F.col("survived") == 1,
                      "passengers", "survivors", "pct_survived")


SURVIVAL_RATE_BY_CLASS_SEX_SQL = """
SELECT pclass, sex, count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors,
       100.0 * count(*) FILTER (WHERE survived = 1) / count(*) AS pct_survived
FROM passenger_list GROUP BY pclass, sex
"""


# Titles kept as their own group; French forms folded into their English ones.
COMMON_TITLES = ["Mr", "Mrs", "Miss", "Master"]
TITLE_ALIASES = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}


def title_of(name) -> F.Column:
    """Title from 'Surname, Title. Given ...': common titles, their aliases,
    'Rare' for any other title and null when the name has no title."""
    raw = F.trim(F.regexp_extract(name, r",\s*([^.]+)\.", 1))
    folded = raw
    for alias, title in TITLE_ALIASES.items():
        folded = F.when(raw == alias, F.lit(title)).otherwise(folded)
    return F.when(raw == "", F.lit(None)).when(folded.isin(COMMON_TITLES), folded).otherwise(F.lit("Rare"))


def passenger_title_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and survival percentage per name title."""
    df = passengers(spark, data_dir).withColumn("title", title_of(F.col("name")))
    return group_rate(df, ["title"], F.col("survived") == 1, "passengers", "survivors", "pct_survived")


PASSENGER_TITLE_SURVIVAL_SQL = """
WITH t AS (SELECT survived, trim(regexp_extract(name, ',\\s*([^.]+)\\.', 1)) AS raw FROM passenger_list),
f AS (SELECT survived, CASE WHEN raw = '' THEN NULL
                            WHEN raw IN ('Mlle', 'Ms') THEN 'Miss' WHEN raw = 'Mme' THEN 'Mrs'
                            WHEN raw IN ('Mr', 'Mrs', 'Miss', 'Master') THEN raw ELSE 'Rare' END AS title FROM t)
SELECT title, count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors,
       100.0 * count(*) FILTER (WHERE survived = 1) / count(*) AS pct_survived
FROM f GROUP BY title
"""
