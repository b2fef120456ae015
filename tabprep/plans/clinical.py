"""Clinical records: profiling, cleaning, sampling and splits.

The records (``heart_records``) carry nulls in every measurement, 0 as a
"not measured" sentinel in ``trestbps`` and ``chol``, out-of-range flag
codes, and ages outside the smoking-rate bands.  The cleaning job fills,
clips and repairs them and replaces the smoking flag by two age-band
estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.clean import (clip, fill_values, impute_from_bands,
                                     impute_from_group_bands, mode_values, round_value,
                                     scale_bands, skew_fill_values)
from tabprep.operators.evaluate import robustness_eval as noisy_accuracy
from tabprep.operators.evaluate import roc_auc as auc_of
from tabprep.operators.profile import column_stats, group_mean, group_rate, histogram, missing_counts
from tabprep.operators.sample import assign_folds as deal_folds
from tabprep.operators.sample import sample_fraction as bernoulli
from tabprep.operators.sample import split_exact, split_weighted as weighted_split
from tabprep.operators.select import drop_sentinels, head
from tabprep.session import scratch_dir
from tabprep.sources.files import read_csv, write_csv
from tabprep.sources.sql import embedded_derby_url, read_jdbc, write_jdbc
from tabprep.sources.tables import load_table

TABLE = "heart_records"
KEY = "record_no"

# Inclusive age bands (lo, hi, daily-smoker rate); hi None means "and over".
SMOKING_BY_AGE = [(15, 17, .016), (18, 24, .073), (25, 34, .109), (35, 44, .109),
                  (45, 54, .138), (55, 64, .149), (65, 74, .087), (75, None, .029)]
# Female rates by inclusive age band; male rates are these times 0.131 / 0.101.
SMOKING_FEMALE = [(18, 24, .053), (25, 44, .126), (45, 64, .149), (65, None, .083)]
MALE_TO_FEMALE = .131 / .101

MODE_FILLED = ["painloc", "painexer", "exang", "slope"]
FLAGS = ["fbs", "prop", "nitr", "pro", "diuretic"]
MEAN_FILLED = ["thaldur", "thalach"]
SKEW_FILLED = ["trestbps", "oldpeak"]
CLIP_BOUNDS = {"trestbps": (100.0, None), "oldpeak": (0.0, 4.0)}
CLEAN_COLUMNS = ["record_no", "age", "sex", "painloc", "painexer", "cp", "trestbps", "fbs",
                 "prop", "nitr", "pro", "diuretic", "thaldur", "thalach", "exang", "oldpeak",
                 "slope", "target", "smoking_src1", "smoking_src2"]
EXERCISE = ["thaldur", "thalach", "oldpeak"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE)


def clean_records(df: DataFrame, approx_median: bool = False) -> DataFrame:
    """Fill, clip and repair the clinical measurements and derive the two
    smoking estimates (one row per record, columns ``CLEAN_COLUMNS``).

    Statistics are fitted on the given rows in three small aggregates
    (modes, means/skewness, medians) and applied in one projection.
    """
    modes = mode_values(df, MODE_FILLED + FLAGS)
    clipped = clip(df, CLIP_BOUNDS)
    # Clipping touches only the skew-filled columns, so one aggregate over the
    # clipped rows gives the means and the skewness statistics together.
    stats = column_stats(clipped, MEAN_FILLED + SKEW_FILLED)
    means = {c: stats[c] for c in MEAN_FILLED}
    skew_fills = skew_fill_values(clipped, SKEW_FILLED, approx=approx_median,
                                  stats={c: stats[c] for c in SKEW_FILLED})
    out = fill_values(clipped, {c: modes[c] for c in MODE_FILLED})
    out = out.withColumns({
        c: F.when(F.col(c).isNull() | (F.col(c) > 1), F.lit(modes[c]).cast("int")).otherwise(F.col(c))
        for c in FLAGS if modes[c] is not None})
    out = fill_values(out, {c: round_value(means[c]["mean"], 1) for c in MEAN_FILLED})
    out = fill_values(out, skew_fills)
    smoke = F.col("smoke")
    male = scale_bands(SMOKING_FEMALE, MALE_TO_FEMALE, 3)
    out = out.withColumns({
        "smoking_src1": impute_from_bands(smoke, F.col("age"), SMOKING_BY_AGE),
        "smoking_src2": impute_from_group_bands(smoke, F.col("age"), F.col("sex"),
                                                {0: SMOKING_FEMALE, 1: male}),
    })
    return out.select(*CLEAN_COLUMNS)


def bp_by_smoking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean resting blood pressure per smoking status after dropping the 0
    sentinel, flooring at 100 and filling nulls by skewness."""
    df = drop_sentinels(records(spark, data_dir).select("smoke", "trestbps"), ["trestbps"])
    df = clip(df, {"trestbps": (100.0, None)})
    df = fill_values(df, skew_fill_values(df, ["trestbps"]))
    return group_mean(df, ["smoke"], "trestbps", alias="mean_trestbps", count_alias="records")


BP_BY_SMOKING_SQL = """
WITH base AS (
  SELECT smoke, CASE WHEN trestbps < 100 THEN 100.0 ELSE trestbps END AS bp
  FROM heart_records WHERE trestbps IS NULL OR trestbps <> 0),
st AS (
  SELECT count(bp) AS n, avg(bp) AS m, stddev_pop(bp) AS sd, skewness(bp) AS sk,
         quantile_cont(bp, 0.5) AS med FROM base),
f AS (
  SELECT CASE WHEN n >= 3 AND abs(CASE WHEN sd = 0 THEN 0 ELSE sk END) < 0.5
              THEN round_even(m * 10, 0) / 10 ELSE med END AS fill FROM st)
SELECT smoke, count(*) AS records, avg(coalesce(bp, fill)) AS mean_trestbps
FROM base, f GROUP BY smoke
"""


def drop_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without the 0 sentinel in chol or trestbps (nulls stay)."""
    return drop_sentinels(records(spark, data_dir), ["chol", "trestbps"])


DROP_SENTINEL_ROWS_SQL = """
SELECT * FROM heart_records
WHERE (chol IS NULL OR chol <> 0) AND (trestbps IS NULL OR trestbps <> 0)
"""


def impute_column_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise measurements with nulls replaced by the column maximum."""
    df = records(spark, data_dir).select(KEY, *EXERCISE)
    stats = column_stats(df, EXERCISE)
    return fill_values(df, {c: stats[c]["max"] for c in EXERCISE})


IMPUTE_COLUMN_MAX_SQL = """
SELECT record_no,
  coalesce(thaldur, (SELECT max(thaldur) FROM heart_records)) AS thaldur,
  coalesce(thalach, (SELECT max(thalach) FROM heart_records)) AS thalach,
  coalesce(oldpeak, (SELECT max(oldpeak) FROM heart_records)) AS oldpeak
FROM heart_records
"""


def first_rows(spark: SparkSession, data_dir: str, n: int = 899) -> DataFrame:
    """The first ``n`` records in record order (the cut used for modelling)."""
    return head(records(spark, data_dir), n, [KEY])


FIRST_ROWS_SQL = "SELECT * FROM heart_records ORDER BY record_no LIMIT 899"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (and NaN) count of every column, in one aggregate."""
    return missing_counts(records(spark, data_dir))


_HEART_COLUMNS = ["record_no", "site", "recorded_at", "age", "sex", "painloc", "painexer", "cp",
                  "trestbps", "chol", "smoke", "fbs", "prop", "nitr", "pro", "diuretic",
                  "thaldur", "thalach", "exang", "oldpeak", "slope", "note", "target"]
_FLOATING = {"trestbps", "chol", "thaldur", "thalach", "oldpeak"}
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _FLOATING else "") + ") AS nulls FROM heart_records"
    for c in _HEART_COLUMNS)


def approx_skew_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip blood pressure and ST depression, then fill nulls by skewness
    with an approximate median (for tables too large for exact ranks)."""
    df = clip(records(spark, data_dir).select(KEY, *SKEW_FILLED), CLIP_BOUNDS)
    return fill_values(df, skew_fill_values(df, SKEW_FILLED, approx=True))


def clean_clinical(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the clinical records and write them as CSV; returns the written
    table read back with its declared schema, so the cleaning plan is not
    evaluated a second time."""
    cleaned = clean_records(records(spark, data_dir))
    target = output_dir or scratch_dir(spark, "clean_clinical")
    path = write_csv(cleaned, f"{target}/clinical_clean")
    return read_csv(spark, path, schema=cleaned.schema)


CLEAN_CLINICAL_SQL = """
WITH r AS (SELECT * FROM heart_records),
modes AS (
  SELECT
    (SELECT painloc FROM r WHERE painloc IS NOT NULL GROUP BY painloc ORDER BY count(*) DESC, painloc LIMIT 1) AS painloc,
    (SELECT painexer FROM r WHERE painexer IS NOT NULL GROUP BY painexer ORDER BY count(*) DESC, painexer LIMIT 1) AS painexer,
    (SELECT exang FROM r WHERE exang IS NOT NULL GROUP BY exang ORDER BY count(*) DESC, exang LIMIT 1) AS exang,
    (SELECT slope FROM r WHERE slope IS NOT NULL GROUP BY slope ORDER BY count(*) DESC, slope LIMIT 1) AS slope,
    (SELECT fbs FROM r WHERE fbs IS NOT NULL GROUP BY fbs ORDER BY count(*) DESC, fbs LIMIT 1) AS fbs,
    (SELECT prop FROM r WHERE prop IS NOT NULL GROUP BY prop ORDER BY count(*) DESC, prop LIMIT 1) AS prop,
    (SELECT nitr FROM r WHERE nitr IS NOT NULL GROUP BY nitr ORDER BY count(*) DESC, nitr LIMIT 1) AS nitr,
    (SELECT pro FROM r WHERE pro IS NOT NULL GROUP BY pro ORDER BY count(*) DESC, pro LIMIT 1) AS pro,
    (SELECT diuretic FROM r WHERE diuretic IS NOT NULL GROUP BY diuretic ORDER BY count(*) DESC, diuretic LIMIT 1) AS diuretic),
c AS (
  SELECT *, CASE WHEN trestbps < 100 THEN 100.0 ELSE trestbps END AS bp,
         CASE WHEN oldpeak < 0 THEN 0.0 WHEN oldpeak > 4 THEN 4.0 ELSE oldpeak END AS op FROM r),
st AS (
  SELECT round_even(avg(thaldur) * 10, 0) / 10 AS thaldur_fill,
         round_even(avg(thalach) * 10, 0) / 10 AS thalach_fill,
         CASE WHEN count(bp) >= 3 AND abs(CASE WHEN stddev_pop(bp) = 0 THEN 0 ELSE skewness(bp) END) < 0.5
              THEN round_even(avg(bp) * 10, 0) / 10 ELSE quantile_cont(bp, 0.5) END AS bp_fill,
         CASE WHEN count(op) >= 3 AND abs(CASE WHEN stddev_pop(op) = 0 THEN 0 ELSE skewness(op) END) < 0.5
              THEN round_even(avg(op) * 10, 0) / 10 ELSE quantile_cont(op, 0.5) END AS op_fill
  FROM c)
SELECT c.record_no, c.age, c.sex,
  coalesce(c.painloc, modes.painloc) AS painloc,
  coalesce(c.painexer, modes.painexer) AS painexer,
  c.cp,
  coalesce(c.bp, st.bp_fill) AS trestbps,
  CASE WHEN c.fbs IS NULL OR c.fbs > 1 THEN modes.fbs ELSE c.fbs END AS fbs,
  CASE WHEN c.prop IS NULL OR c.prop > 1 THEN modes.prop ELSE c.prop END AS prop,
  CASE WHEN c.nitr IS NULL OR c.nitr > 1 THEN modes.nitr ELSE c.nitr END AS nitr,
  CASE WHEN c.pro IS NULL OR c.pro > 1 THEN modes.pro ELSE c.pro END AS pro,
  CASE WHEN c.diuretic IS NULL OR c.diuretic > 1 THEN modes.diuretic ELSE c.diuretic END AS diuretic,
  coalesce(c.thaldur, st.thaldur_fill) AS thaldur,
  coalesce(c.thalach, st.thalach_fill) AS thalach,
  coalesce(c.exang, modes.exang) AS exang,
  coalesce(c.op, st.op_fill) AS oldpeak,
  coalesce(c.slope, modes.slope) AS slope,
  c.target,
  CASE WHEN c.smoke > 0 AND c.smoke < 1 THEN c.smoke::DOUBLE
       WHEN c.age BETWEEN 15 AND 17 THEN 0.016 WHEN c.age BETWEEN 18 AND 24 THEN 0.073
       WHEN c.age BETWEEN 25 AND 34 THEN 0.109 WHEN c.age BETWEEN 35 AND 44 THEN 0.109
       WHEN c.age BETWEEN 45 AND 54 THEN 0.138 WHEN c.age BETWEEN 55 AND 64 THEN 0.149
       WHEN c.age BETWEEN 65 AND 74 THEN 0.087 WHEN c.age >= 75 THEN 0.029 END AS smoking_src1,
  CASE WHEN c.smoke > 0 AND c.smoke < 1 THEN c.smoke::DOUBLE
       WHEN c.sex = 0 THEN CASE WHEN c.age BETWEEN 18 AND 24 THEN 0.053 WHEN c.age BETWEEN 25 AND 44 THEN 0.126
                                WHEN c.age BETWEEN 45 AND 64 THEN 0.149 WHEN c.age >= 65 THEN 0.083 END
       WHEN c.sex = 1 THEN CASE WHEN c.age BETWEEN 18 AND 24 THEN 0.069 WHEN c.age BETWEEN 25 AND 44 THEN 0.163
                                WHEN c.age BETWEEN 45 AND 64 THEN 0.193 WHEN c.age >= 65 THEN 0.108 END
  END AS smoking_src2
FROM c, modes, st
"""


def chol_histogram_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin cholesterol histogram and mean per sex, without unmeasured
    (0 or null) values."""
    df = records(spark, data_dir).select("sex", "chol").where(F.col("chol") != 0)
    h = histogram(df, ["chol"], bins=10, by=["sex"])
    return h.select("sex", "bin", "lower", "upper", "count", F.col("mean").alias("group_mean"))


CHOL_HISTOGRAM_BY_SEX_SQL = """
WITH v AS (SELECT sex, chol FROM heart_records WHERE chol IS NOT NULL AND chol <> 0),
s AS (SELECT sex, min(chol) AS lo, max(chol) AS hi, avg(chol) AS m, (max(chol) - min(chol)) / 10.0 AS w
      FROM v GROUP BY sex),
b AS (SELECT v.sex, CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((v.chol - s.lo) / s.w), 9) END::INT AS bin
      FROM v JOIN s USING (sex)),
c AS (SELECT sex, bin, count(*) AS n FROM b GROUP BY sex, bin),
k AS (SELECT s.*, g.bin FROM s, (SELECT range::INT AS bin FROM range(10)) g)
SELECT k.sex, k.bin, k.lo + k.bin * k.w AS lower, k.lo + k.bin * k.w + k.w AS upper,
       coalesce(c.n, 0) AS count, k.m AS group_mean
FROM k LEFT JOIN c ON k.sex = c.sex AND k.bin = c.bin
"""


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                    seed: int = 42) -> DataFrame:
    """Bernoulli sample of record numbers, seeded on record_no."""
    return bernoulli(records(spark, data_dir).select(KEY), fraction, seed, key=[KEY])


def split_weighted(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each record to 'train' (90%) or 'test' (10%) independently."""
    return weighted_split(records(spark, data_dir).select(KEY), {"train": 0.9, "test": 0.1},
                          seed, key=[KEY])


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exactly ceil(n / 10) test records with the label's class shares."""
    df = records(spark, data_dir).select(KEY, "target")
    return split_exact(df, 0.1, seed, key=[KEY], stratify="target")


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five folds stratified by the label."""
    df = records(spark, data_dir).select(KEY, "target")
    return deal_folds(df, k, seed, key=[KEY], stratify="target")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of ST depression (null read as 0) as a score of the label."""
    df = records(spark, data_dir).select(F.col("target").alias("label"),
                                         F.coalesce("oldpeak", F.lit(0.0)).alias("score"))
    return auc_of(df, "label", "score")


ROC_AUC_SQL = """
WITH s AS (SELECT target AS label, coalesce(oldpeak, 0.0) AS score FROM heart_records),
r AS (SELECT label, rank() OVER (ORDER BY score) AS lo, count(*) OVER (PARTITION BY score) AS t FROM s),
agg AS (SELECT sum(CASE WHEN label = 1 THEN lo + (t - 1) / 2.0 ELSE 0 END) AS rp,
               count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1 OR label IS NULL) AS n FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN (rp - p * (p + 1) / 2.0) / (p * n) END AS auc,
       p AS positives, n AS negatives FROM agg
"""


def oldpeak_rule(features: dict) -> F.Column:
    """Predict 1 when ST depression is at least 1 (null predicts 0)."""
    return F.coalesce((features["oldpeak"] >= 1).cast("int"), F.lit(0))


def robustness_eval(spark: SparkSession, data_dir: str, std: float = 1.2, trials: int = 50,
                    seed: int = 42) -> DataFrame:
    """Accuracy of the ST-depression rule on clean inputs and under Gaussian
    noise added to its input, one row per trial."""
    df = records(spark, data_dir).select(KEY, "oldpeak", "target")
    return noisy_accuracy(df, oldpeak_rule, ["oldpeak"], "target", [KEY],
                          std=std, trials=trials, seed=seed)


def clinical_sql_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None,
                           table: str = "HEART_RECORDS", partitions: int = 8,
                           table_mode: str = "errorifexists") -> DataFrame:
    """Replace a SQL table with the records and read it back in parallel
    ranges of record_no.

    Without ``url`` the table goes to an embedded Derby database in a new
    scratch folder (visible to this Spark process only), where it is
    replaced; a given database's table is replaced only with
    ``table_mode="overwrite"``.
    """
    df = records(spark, data_dir)
    if url is None:
        url = embedded_derby_url(spark, scratch_dir(spark, "clinical_sql"))
        table_mode = "overwrite"
    write_jdbc(df, url, table, mode=table_mode)
    back = read_jdbc(spark, url, table, partition_column=KEY, num_partitions=partitions)
    back = back.toDF(*[c.lower() for c in back.columns])
    return back.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])


CLINICAL_SQL_ROUNDTRIP_SQL = "SELECT * FROM heart_records"


# Measurements whose 0 means "not measured" rather than a value.
SENTINEL_ZERO = ["trestbps", "chol"]
COVERED = ["trestbps", "chol", "smoke", "fbs", "prop", "nitr", "pro", "diuretic", "thaldur",
           "thalach", "exang", "oldpeak", "slope", "painloc", "painexer"]


def site_measurement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and measurement: records, measured records (not null, and
    not the 0 sentinel where 0 means unmeasured) and their percentage."""
    df = records(spark, data_dir)
    cells = F.array(*[F.struct(F.lit(c).alias("measurement"),
                               (F.col(c).isNotNull() & (F.col(c) != 0) if c in SENTINEL_ZERO
                                else F.col(c).isNotNull()).alias("ok")) for c in COVERED])
    long = df.select("site", F.explode(cells).alias("_c")).select("site", "_c.*")
    return group_rate(long, ["site", "measurement"], F.col("ok"), "records", "measured",
                      "pct_measured")


SITE_MEASUREMENT_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT site, '{c}' AS measurement, count(*) AS records,
  count(*) FILTER (WHERE {c} IS NOT NULL{f" AND {c} <> 0" if c in SENTINEL_ZERO else ""}) AS measured,
  100.0 * count(*) FILTER (WHERE {c} IS NOT NULL{f" AND {c} <> 0" if c in SENTINEL_ZERO else ""}) / count(*)
    AS pct_measured
FROM heart_records GROUP BY site""" for c in COVERED)
