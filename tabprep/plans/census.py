"""Census rows: typing, trimming, completeness, pairwise products and the
marital-status lookup.

Strings arrive with a leading space (split from a comma-and-space file),
``?`` marks unknowns, and about 1% of every column is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.operators.features import pairwise_products
from tabprep.operators.joins import enrich_outer
from tabprep.operators.profile import group_mean, missing_counts
from tabprep.operators.select import cast_columns, drop_missing, trim_strings
from tabprep.session import scratch_dir, stored, working_folder
from tabprep.sources.files import read_csv, read_csv_typed, write_csv
from tabprep.sources.tables import load_table

PEOPLE = "census_people"
RATES = "marital_rates"
KEY = "row_id"

# The fifteen census columns in file order, with their declared types.
CENSUS_SCHEMA = T.StructType([
    T.StructField("age", T.IntegerType()), T.StructField("workclass", T.StringType()),
    T.StructField("fnlwgt", T.FloatType()), T.StructField("education", T.StringType()),
    T.StructField("education_num", T.FloatType()), T.StructField("marital_status", T.StringType()),
    T.StructField("occupation", T.StringType()), T.StructField("relationship", T.StringType()),
    T.StructField("race", T.StringType()), T.StructField("sex", T.StringType()),
    T.StructField("capital_gain", T.FloatType()), T.StructField("capital_loss", T.FloatType()),
    T.StructField("hours_per_week", T.FloatType()), T.StructField("native_country", T.StringType()),
    T.StructField("income", T.StringType())])
KEYED_SCHEMA = T.StructType([T.StructField(KEY, T.LongType()), *CENSUS_SCHEMA.fields])
INTEGER_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
                   "hours_per_week"]


def typed_complete(df: DataFrame) -> DataFrame:
    """Floats truncated to int, strings trimmed, incomplete rows dropped."""
    return drop_missing(trim_strings(cast_columns(df, T.FloatType, T.IntegerType())))


def capital_gain_by_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and mean truncated capital gain per trimmed marital status."""
    df = typed_complete(load_table(spark, data_dir, PEOPLE))
    return group_mean(df, ["marital_status"], "capital_gain", alias="average_capital_gain",
                      count_alias="people")


CAPITAL_GAIN_BY_MARITAL_SQL = """
WITH t AS (
  SELECT trim(marital_status) AS marital_status, trunc(capital_gain)::INT AS capital_gain
  FROM census_people
  WHERE row_id IS NOT NULL AND age IS NOT NULL AND workclass IS NOT NULL AND fnlwgt IS NOT NULL
    AND education IS NOT NULL AND education_num IS NOT NULL AND marital_status IS NOT NULL
    AND occupation IS NOT NULL AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
    AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL
    AND native_country IS NOT NULL AND income IS NOT NULL
    AND NOT isnan(fnlwgt) AND NOT isnan(education_num) AND NOT isnan(capital_gain)
    AND NOT isnan(capital_loss) AND NOT isnan(hours_per_week))
SELECT marital_status, count(*) AS people, avg(capital_gain) AS average_capital_gain
FROM t GROUP BY marital_status
"""


def prepare_census(spark: SparkSession, census_csv: str, rates: DataFrame,
                   out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Read the headerless census CSV (key + the declared 15 columns), type,
    trim, report nulls, drop incomplete rows, report mean capital gain per
    status, add the 21 pairwise products and attach the lookup by full outer
    join; writes the reports and the result as CSV under ``out_path``
    (``mode="overwrite"`` replaces earlier output there)."""
    with working_folder(spark, "census") as work:
        # The text is parsed once; all steps read the typed rows.
        raw = read_csv_typed(spark, census_csv, KEYED_SCHEMA)
        typed = stored(trim_strings(cast_columns(raw, T.FloatType, T.IntegerType())), f"{work}/typed")
        write_csv(missing_counts(typed), f"{out_path}/null_counts", single_file=True, mode=mode)
        complete = drop_missing(typed)
        write_csv(group_mean(complete, ["marital_status"], "capital_gain",
                             alias="average_capital_gain", count_alias="people"),
                  f"{out_path}/capital_gain_by_marital", single_file=True, mode=mode)
        wide = pairwise_products(complete, INTEGER_COLUMNS, squares=True)
        joined = enrich_outer(wide, rates, "marital_status", "marital_status_statistics")
        path = write_csv(joined, f"{out_path}/census_enriched", mode=mode)
    return read_csv(spark, path, schema=joined.schema)


def census_prep_frame(spark: SparkSession, census_csv: str, data_dir: str) -> DataFrame:
    rates = load_table(spark, data_dir, RATES)
    return prepare_census(spark, census_csv, rates, scratch_dir(spark, "census_prep"),
                          mode="overwrite")


_PAIRS = [(a, b) for i, a in enumerate(INTEGER_COLUMNS) for b in INTEGER_COLUMNS[i:]]
CENSUS_PREP_SQL = """
WITH t AS (
  SELECT row_id, trunc(age)::INT AS age, trim(workclass) AS workclass, trunc(fnlwgt)::INT AS fnlwgt,
    trim(education) AS education, trunc(education_num)::INT AS education_num,
    trim(marital_status) AS marital_status, trim(occupation) AS occupation,
    trim(relationship) AS relationship, trim(race) AS race, trim(sex) AS sex,
    trunc(capital_gain)::INT AS capital_gain, trunc(capital_loss)::INT AS capital_loss,
    trunc(hours_per_week)::INT AS hours_per_week, trim(native_country) AS native_country,
    trim(income) AS income
  FROM census_people),
c AS (SELECT * FROM t WHERE COLUMNS(*) IS NOT NULL)
SELECT c.*, """ + ",\n  ".join(f"c.{a}::BIGINT * c.{b}::BIGINT AS {a}_x_{b}" for a, b in _PAIRS) + """,
  m.marital_status_statistics, m.male, m.female
FROM c FULL OUTER JOIN marital_rates m ON c.marital_status = m.marital_status_statistics
"""


GROUPS = ["sex", "race", "marital_status"]
BACKGROUND = ["education", "occupation"]


def income_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people with a high income in each group by sex, race and marital status, beside
    the share that people of the same education and occupation have.

    People are counted per combination of these columns first; all that follows
    works on the counts."""
    people = trim_strings(load_table(spark, data_dir, PEOPLE).select(*GROUPS, *BACKGROUND, "income")).dropna()
    cells = people.groupBy(*GROUPS, *BACKGROUND).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("income").isin(">50K", ">50K.")).alias("high"))
    alike = Window.partitionBy(*BACKGROUND)
    cells = cells.withColumn("expected", F.col("n") * F.sum("high").over(alike) / F.sum("n").over(alike))
    groups = F.explode(F.array(*[F.struct(F.lit(g).alias("attribute"), F.col(g).alias("group_value")) for g in GROUPS]))
    total = F.sum("n")
    return cells.select(groups.alias("g"), "n", "high", "expected").groupBy("g.attribute", "g.group_value").agg(
        total.alias("people"), (F.sum("high") / total).alias("high_share"), (F.sum("expected") / total).alias("expected_share"))


INCOME_GAP_SQL = """
WITH t AS (SELECT trim(sex) AS sex, trim(race) AS race, trim(marital_status) AS marital_status,
                  trim(education) AS education, trim(occupation) AS occupation, trim(income) AS income FROM census_people),
k AS (SELECT *, (income IN ('>50K', '>50K.'))::INT AS high FROM t WHERE COLUMNS(*) IS NOT NULL),
e AS (SELECT *, avg(high) OVER (PARTITION BY education, occupation) AS expected FROM k)
""" + "\nUNION ALL\n".join(f"SELECT '{g}' AS attribute, {g} AS group_value, count(*) AS people, avg(high) AS high_share, "
                           f"avg(expected) AS expected_share FROM e GROUP BY {g}" for g in GROUPS)
