"""Shifts of clinical measurements against earlier years.

A model learned from past records goes stale when new ones are measured or
mixed differently.  For every site, year and measurement the distance is the
greatest gap between the distributions of that year's values and of all
earlier ones (the two-sample Kolmogorov-Smirnov statistic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.ranking import positional_rank
from tabprep.plans.clinical import records

MEASUREMENTS = ["trestbps", "chol", "thaldur", "thalach", "oldpeak"]
ZERO_IS_MISSING = ["trestbps", "chol"]


def distribution_gaps(values: DataFrame, by: list[str]) -> DataFrame:
    """Greatest gap between the distributions of two samples per group.

    ``values`` has a ``value`` in each row and how often it occurs in either sample, ``own`` and
    ``other``.  Both are summed up to each value; no group has to fit in one task."""
    for sample in ("own", "other"):
        values = positional_rank(values, ["value"], by=by, rank_col=f"{sample}_below", size_col=f"{sample}_n", weight=sample)
    share = lambda sample: (F.col(f"{sample}_below") + F.col(sample)) / F.col(f"{sample}_n")
    gap = F.when((F.col("own_n") > 0) & (F.col("other_n") > 0), F.abs(share("own") - share("other")))
    return values.groupBy(*by).agg(F.max("own_n").alias("own_n"), F.max("other_n").alias("other_n"), F.max(gap).alias("distance"))


def clinical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the measurements of each site and year lie from those of the site's earlier years."""
    value = lambda c: F.when(F.col(c) != 0, F.col(c)) if c in ZERO_IS_MISSING else F.col(c)
    cells = F.array(*[F.struct(F.lit(c).alias("measurement"), value(c).alias("value")) for c in MEASUREMENTS])
    rows = records(spark, data_dir).select("site", F.year("recorded_at").alias("year"), F.explode(cells).alias("m"))
    counted = rows.groupBy("site", "year", "m.measurement", "m.value").agg(F.count(F.lit(1)).alias("n"))
    years = counted.groupBy("site", "year", "measurement").agg(F.sum("n").alias("records"))
    # A value counts as its own year's, and as an earlier one's for every later year of the site.
    later = years.select("site", "measurement", F.col("year").alias("for_year"))
    both = counted.where("value is not null").join(later, ["site", "measurement"]).where("year <= for_year")
    own = F.col("year") == F.col("for_year")
    values = both.groupBy("site", F.col("for_year").alias("year"), "measurement", "value").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("own"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("other"))
    gaps = distribution_gaps(values, ["site", "year", "measurement"])
    none = F.lit(0).cast("long")
    return years.join(gaps, ["site", "year", "measurement"], "left").select(
        "site", "year", "measurement", "records", F.coalesce("own_n", none).alias("measured"),
        F.coalesce("other_n", none).alias("earlier_measured"), "distance")


CLINICAL_DRIFT_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT site, year(recorded_at) AS year, '{c}' AS measurement, "
    + (f"nullif({c}, 0)" if c in ZERO_IS_MISSING else c) + " AS value FROM heart_records" for c in MEASUREMENTS) + """),
y AS (SELECT site, year, measurement, count(*) AS records, count(value) AS measured FROM v GROUP BY ALL),
p AS (SELECT y.site, y.year, y.measurement, v.value, count(*) FILTER (WHERE v.year = y.year) AS own,
             count(*) FILTER (WHERE v.year < y.year) AS earlier
      FROM y JOIN v ON v.site = y.site AND v.measurement = y.measurement AND v.year <= y.year AND v.value IS NOT NULL GROUP BY ALL),
c AS (SELECT site, year, measurement, sum(own) OVER w AS own, sum(earlier) OVER w AS earlier,
             sum(own) OVER a AS all_own, sum(earlier) OVER a AS all_earlier
      FROM p WINDOW w AS (PARTITION BY site, year, measurement ORDER BY value), a AS (PARTITION BY site, year, measurement)),
g AS (SELECT site, year, measurement, max(all_earlier) AS earlier_measured,
             max(CASE WHEN all_own > 0 AND all_earlier > 0 THEN abs(own / all_own - earlier / all_earlier) END) AS distance
      FROM c GROUP BY ALL)
SELECT site, year, measurement, records, measured, coalesce(earlier_measured, 0)::BIGINT AS earlier_measured, distance
FROM y LEFT JOIN g USING (site, year, measurement)
"""
