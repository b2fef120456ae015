"""Flight reports: row ids, rates, histograms, skewness, box-plot figures,
distinct counts, samples and a CSV sample export.

``flight_records`` is the largest table and is skewed: one origin airport
holds about a tenth of the rows, and re-sent copies share a flight_id.
Every statistic here is an aggregate combined map-side; exact quantiles use
distributed ranks, so the hot origin is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.operators.joins import concat_columns
from tabprep.operators.profile import (bivariate_summary, box_stats as box_figures,
                                       count_distinct, exact_quantiles, group_rate, histogram,
                                       shape, skewness, value_counts as frequencies)
from tabprep.operators.sample import sample_exact as exact_sample
from tabprep.operators.sample import sample_fraction
from tabprep.operators.select import with_row_id
from tabprep.session import scratch_dir, stored
from tabprep.sources.files import read_csv, write_csv
from tabprep.sources.tables import load_table

TABLE = "flight_records"
SKEW_COLUMNS = ["dep_delay", "arr_delay", "taxi_out", "air_time"]
DISTINCT_COLUMNS = ["origin", "dest", "tail_number", "reporting_airline"]
SAMPLE_COLUMNS = ["flight_id", "fl_date", "origin", "dest", "reporting_airline", "cancelled",
                  "arr_delay", "distance"]


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE)


def dense_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids 0..n-1 in (fl_date, flight_id) order, copies included."""
    df = flights(spark, data_dir).select("flight_id", "fl_date")
    return with_row_id(df, ["fl_date", "flight_id"]).select("row_id", "flight_id", "fl_date")


DENSE_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY fl_date, flight_id) - 1 AS row_id, flight_id, fl_date
FROM flight_records
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts."""
    return shape(flights(spark, data_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS rows, 31 AS columns FROM flight_records"


def distinct_flights(df: DataFrame) -> DataFrame:
    """One row per flight_id: copies of a report count once."""
    return df.dropDuplicates(["flight_id"])


def cancellation_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct flights cancelled per ISO day of week."""
    df = distinct_flights(flights(spark, data_dir).select("flight_id", "day_of_week", "cancelled"))
    return group_rate(df, ["day_of_week"], F.col("cancelled") == 1, "flights",
                      "cancelled_flights", "pct_cancelled")


CANCELLATION_RATE_BY_WEEKDAY_SQL = """
WITH d AS (SELECT DISTINCT ON (flight_id) flight_id, day_of_week, cancelled FROM flight_records)
SELECT day_of_week, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       100.0 * count(*) FILTER (WHERE cancelled = 1) / count(*) AS pct_cancelled
FROM d GROUP BY day_of_week
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-of-week frequencies among cancelled rows, most frequent first."""
    return frequencies(flights(spark, data_dir), "day_of_week", where=F.col("cancelled") == 1)


VALUE_COUNTS_SQL = """
SELECT day_of_week, count(*) AS n FROM flight_records
WHERE cancelled = 1 AND day_of_week IS NOT NULL GROUP BY day_of_week ORDER BY n DESC, day_of_week
"""


def column_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and sample-adjusted skewness of delay and time columns."""
    return skewness(flights(spark, data_dir), SKEW_COLUMNS)


COLUMN_SKEWNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n,
  CASE WHEN count({c}) = 0 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0.0
       ELSE (sum(power({c} - (SELECT avg({c}) FROM flight_records), 3)) / count({c}))
            / power(sum(power({c} - (SELECT avg({c}) FROM flight_records), 2)) / count({c}), 1.5) END
    AS skew_population,
  CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0.0
       ELSE (sum(power({c} - (SELECT avg({c}) FROM flight_records), 3)) / count({c}))
            / power(sum(power({c} - (SELECT avg({c}) FROM flight_records), 2)) / count({c}), 1.5)
            * sqrt(count({c}) * (count({c}) - 1.0)) / (count({c}) - 2.0) END AS skew_adjusted
FROM flight_records""" for c in SKEW_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of several columns."""
    return count_distinct(flights(spark, data_dir), DISTINCT_COLUMNS)


DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM flight_records"
    for c in DISTINCT_COLUMNS)


def flight_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin equal-width histograms of air time and distance."""
    h = histogram(flights(spark, data_dir), ["air_time", "distance"], bins=10)
    return h.select("column_name", "bin", "lower", "upper", "count")


FLIGHT_HISTOGRAMS_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
WITH v AS (SELECT {c} AS x FROM flight_records WHERE {c} IS NOT NULL AND NOT isnan({c})),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM v),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((v.x - s.lo) / s.w), 9) END::INT AS bin FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT '{c}' AS column_name, g.bin, s.lo + g.bin * s.w AS lower, s.lo + g.bin * s.w + s.w AS upper,
       coalesce(c.n, 0) AS count
FROM s, (SELECT range::INT AS bin FROM range(10)) g LEFT JOIN c ON c.bin = g.bin)"""
                                     for c in ["air_time", "distance"])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot figures of arrival delay per airline."""
    return box_figures(flights(spark, data_dir), "arr_delay", ["reporting_airline"])


BOX_STATS_SQL = """
WITH v AS (SELECT reporting_airline, arr_delay AS x FROM flight_records WHERE arr_delay IS NOT NULL),
q AS (SELECT reporting_airline, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY reporting_airline),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.reporting_airline, f.n, f.q1, f.median, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lf) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= f.uf) AS upper_whisker,
       count(*) FILTER (WHERE v.x < f.lf OR v.x > f.uf) AS outliers
FROM f JOIN v ON v.reporting_airline IS NOT DISTINCT FROM f.reporting_airline
GROUP BY f.reporting_airline, f.n, f.q1, f.median, f.q3
"""


def air_time_distance_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 x 10 cell counts of air time against distance, with correlation."""
    return bivariate_summary(flights(spark, data_dir), "air_time", "distance", bins=10)


AIR_TIME_DISTANCE_CELLS_SQL = """
WITH v AS (SELECT air_time AS x, distance AS y FROM flight_records
           WHERE air_time IS NOT NULL AND distance IS NOT NULL),
s AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi, corr(x, y) AS r FROM v)
SELECT CASE WHEN xhi = xlo THEN 0 ELSE least(floor((x - xlo) / ((xhi - xlo) / 10.0)), 9) END::INT AS air_time_bin,
       CASE WHEN yhi = ylo THEN 0 ELSE least(floor((y - ylo) / ((yhi - ylo) / 10.0)), 9) END::INT AS distance_bin,
       count(*) AS count, any_value(r) AS correlation
FROM v, s GROUP BY 1, 2
"""


def approx_median_delay(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median departure delay per origin (rank error <= n/accuracy)."""
    df = flights(spark, data_dir).where(F.col("dep_delay").isNotNull())
    return df.groupBy("origin").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("dep_delay", 0.5, accuracy).alias("median_dep_delay"))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and exact outlier counts of arrival delay per origin."""
    out = box_figures(flights(spark, data_dir), "arr_delay", ["origin"], approx=True)
    return out.select("origin", "n", "q1", "median", "q3", "outliers")


def approx_distinct_tails(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tail numbers per airline."""
    return flights(spark, data_dir).groupBy("reporting_airline").agg(
        F.approx_count_distinct("tail_number", rsd).alias("tails"))


def sample_exact(spark: SparkSession, data_dir: str, n: int = 100000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) flight rows, uniform without replacement, copies drawn independently."""
    df = flights(spark, data_dir).select(*SAMPLE_COLUMNS)
    return exact_sample(df, n, seed, by_content=False)


def export_sample(spark: SparkSession, csv_path: str, out_path: str, fraction: float = 0.01,
                  seed: int = 42, mode: str = "errorifexists") -> DataFrame:
    """Read a header CSV with every column as text, keep a Bernoulli sample
    decided by each row's content, and write it back as header CSV
    (``mode="overwrite"`` replaces the folder).  Returns the sample as
    written."""
    header = spark.read.option("header", True).csv(csv_path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    text = read_csv(spark, csv_path, schema=schema)
    sample = sample_fraction(text, fraction, seed)
    write_csv(sample, out_path, mode=mode)
    return read_csv(spark, out_path, schema=schema)


DELAY_CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay",
                "late_aircraft_delay"]


def delay_causes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of delay by cause per airline over distinct flights, with each
    cause's share of the airline's attributed delay minutes (causes are only
    reported for delays of 15 minutes or more)."""
    df = distinct_flights(flights(spark, data_dir).select("flight_id", "reporting_airline",
                                                          *DELAY_CAUSES))
    cells = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(c).alias("minutes")) for c in DELAY_CAUSES])
    long = df.select("reporting_airline", F.explode(cells).alias("_c")).select("reporting_airline", "_c.*")
    per = long.groupBy("reporting_airline", "cause").agg(
        F.count("minutes").alias("flights_with_cause"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("minutes"))
    total = per.groupBy("reporting_airline").agg(F.sum("minutes").alias("_total"))
    out = per.join(total, "reporting_airline")
    return out.select("reporting_airline", "cause", "flights_with_cause", "minutes",
                      F.when(F.col("_total") > 0, F.col("minutes") / F.col("_total")).alias("share"))


DELAY_CAUSES_BY_AIRLINE_SQL = """
WITH d AS (SELECT DISTINCT ON (flight_id) * FROM flight_records),
l AS (""" + "\n  UNION ALL ".join(
    f"SELECT reporting_airline, '{c}' AS cause, {c} AS minutes FROM d" for c in DELAY_CAUSES) + """),
p AS (SELECT reporting_airline, cause, count(minutes) AS flights_with_cause,
             coalesce(sum(minutes), 0.0) AS minutes FROM l GROUP BY reporting_airline, cause),
t AS (SELECT reporting_airline, sum(minutes) AS total FROM p GROUP BY reporting_airline)
SELECT p.reporting_airline, cause, flights_with_cause, minutes,
       CASE WHEN total > 0 THEN minutes / total END AS share
FROM p JOIN t ON p.reporting_airline IS NOT DISTINCT FROM t.reporting_airline
"""


def flight_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median departure delay per scheduled departure hour
    (local clock; 24:00 counts as hour 0) over distinct flights that were not
    cancelled and have a delay."""
    df = distinct_flights(flights(spark, data_dir).select(
        "flight_id", "crs_dep_time", "cancelled", "dep_delay"))
    df = df.where((F.col("cancelled") != 1) & F.col("dep_delay").isNotNull()).withColumn(
        "dep_hour", (F.floor(F.col("crs_dep_time") / 100) % 24).cast("int"))
    stats = df.groupBy("dep_hour").agg(F.count(F.lit(1)).alias("flights"),
                                       F.avg("dep_delay").alias("mean_dep_delay"))
    med = exact_quantiles(df, ["dep_delay"], [0.5], by=["dep_hour"]).select(
        "dep_hour", F.col("value").alias("median_dep_delay"))
    return stats.join(med, "dep_hour").select("dep_hour", "flights", "mean_dep_delay",
                                              "median_dep_delay")


FLIGHT_DELAY_BY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT ON (flight_id) * FROM flight_records),
f AS (SELECT (floor(crs_dep_time / 100) % 24)::INT AS dep_hour, dep_delay FROM d
      WHERE cancelled <> 1 AND dep_delay IS NOT NULL)
SELECT dep_hour, count(*) AS flights, avg(dep_delay) AS mean_dep_delay,
       quantile_cont(dep_delay, 0.5) AS median_dep_delay FROM f GROUP BY dep_hour
"""


def flight_route_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights of every route with the shares that were cancelled or
    diverted and the mean arrival delay of those that have one."""
    df = distinct_flights(flights(spark, data_dir).select("flight_id", "origin", "dest", "cancelled", "diverted", "arr_delay"))
    share = lambda c: F.count_if(F.col(c) == 1) / F.count(F.lit(1))
    return df.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"), share("cancelled").alias("cancelled_share"),
        share("diverted").alias("diverted_share"), F.avg("arr_delay").alias("mean_arr_delay"))


FLIGHT_ROUTE_RELIABILITY_SQL = """
WITH d AS (SELECT DISTINCT ON (flight_id) * FROM flight_records)
SELECT origin, dest, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_share,
       count(*) FILTER (WHERE diverted = 1) / count(*) AS diverted_share, avg(arr_delay) AS mean_arr_delay
FROM d GROUP BY origin, dest
"""


HISTORY_DAYS = 28
#: Each figure with the columns that past flights share and the delay that it averages.
HISTORY_FIGURES = {"airline_delay": (["reporting_airline"], "arr_delay"), "route_delay": (["origin", "dest"], "arr_delay"),
                   "aircraft_delay": (["tail_number"], "arr_delay"), "origin_delay": (["origin"], "dep_delay")}


def past_mean(df: DataFrame, keys: list[str], value: str, name: str, days: int = HISTORY_DAYS) -> DataFrame:
    """Mean ``value`` of the rows with the same ``keys`` in the ``days`` before each ``fl_date`` that they
    occur on.  Rows are summed per day first, so a window holds days, not flights."""
    df = df.where(" and ".join(f"{k} is not null" for k in keys))
    daily = df.groupBy(*keys, "fl_date").agg(F.sum(value).alias("total"), F.count(value).alias("n"))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("fl_date")).rangeBetween(-days, -1)
    return daily.select(*keys, "fl_date", F.try_divide(F.sum("total").over(before), F.sum("n").over(before)).alias(name))


def flight_history_features(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Every distinct flight beside what the 28 days before its date tell about its airline, route,
    aircraft and origin.  Each figure is written as a feature table below the new folder ``tables``."""
    path = tables or f"{scratch_dir(spark, 'flight_features')}/tables"
    rows = distinct_flights(flights(spark, data_dir).select(
        "flight_id", "fl_date", "arr_delay", "dep_delay", "reporting_airline", "origin", "dest", "tail_number"))
    wide = rows
    for name, (keys, value) in HISTORY_FIGURES.items():
        figures = stored(past_mean(rows, keys, value, name), f"{path}/{name}")
        wide = concat_columns(wide, figures, [*keys, "fl_date"], keep_extra=False)
    return wide.select("flight_id", "fl_date", "arr_delay", *HISTORY_FIGURES)


FLIGHT_HISTORY_FEATURES_SQL = "WITH d AS (SELECT DISTINCT ON (flight_id) * FROM flight_records)" + "".join(f"""
, {name} AS (
  SELECT {", ".join(keys)}, fl_date, sum(sum({value})) OVER w / nullif(sum(count({value})) OVER w, 0) AS {name}
  FROM d GROUP BY {", ".join(keys)}, fl_date
  WINDOW w AS (PARTITION BY {", ".join(keys)} ORDER BY fl_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))"""
    for name, (keys, value) in HISTORY_FIGURES.items()) + """
SELECT flight_id, fl_date, arr_delay, airline_delay, route_delay, aircraft_delay, origin_delay FROM d
""" + "\n".join(f"LEFT JOIN {name} USING ({', '.join(keys)}, fl_date)" for name, (keys, _) in HISTORY_FIGURES.items())
