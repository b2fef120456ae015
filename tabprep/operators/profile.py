"""Aggregations and profiles: shapes, null counts, group statistics,
skewness, exact and approximate quantiles, histograms, box-plot figures,
bivariate cells and token counts.

Statistics are computed as aggregates in the plan.  Exact quantiles rank the
counted distinct values with ``positional_rank``, so that neither a group nor a
frequent value has to fit in one task; the approximate variants use ``percentile_approx``, whose sketches are combined map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.operators.ranking import positional_rank
from tabprep.operators.select import FLOATING_TYPES, quote

NAME = "column_name"
VALUE = "value"


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str],
            how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null keys match each other; the key
    columns are kept once, from the left."""
    cols = list(cols)
    renamed = right.select(*[F.col(quote(c)).alias(f"_j_{c}") for c in cols],
                           *[F.col(quote(c)) for c in right.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[quote(c)].eqNullSafe(renamed[f"_j_{c}"])
    out = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "outer", "full_outer"):
        out = out.withColumns({c: F.coalesce(left[quote(c)], F.col(f"_j_{c}")) for c in cols})
    return out.drop(*[f"_j_{c}" for c in cols])


#: Rows of statistics that may pass through the driver.
SMALL_ROWS = 100_000


def settled(stats: DataFrame) -> DataFrame:
    """A table of statistics, computed once: up to ``SMALL_ROWS`` rows become part of the plan, so
    that Spark knows their size and joins them without moving the other side.  More rows
    stay as they are."""
    few = stats.limit(SMALL_ROWS + 1).toArrow()
    if few.num_rows > SMALL_ROWS:
        return stats
    return stats.sparkSession.createDataFrame(few, stats.schema) if few.num_rows else stats.limit(0)


def long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                drop_null: bool = True) -> DataFrame:
    """Unpivot numeric ``cols`` to ``(by..., column_name, value double)``;
    NaN is read as null and nulls are dropped unless asked otherwise."""
    cells = [F.struct(F.lit(c).alias(NAME), F.col(quote(c)).cast("double").alias(VALUE))
             for c in cols]
    out = df.select(*[F.col(quote(b)) for b in by], F.explode(F.array(*cells)).alias("_cell"))
    out = out.select(*[F.col(quote(b)) for b in by], "_cell.*")
    out = out.withColumn(VALUE, F.when(~F.isnan(VALUE), F.col(VALUE)))
    return out.where(F.col(VALUE).isNotNull()) if drop_null else out


def shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``columns``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("int"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column the number of nulls (NaN too in floating columns), in one
    aggregate, returned as ``(column_name, nulls)`` rows in table order."""
    exprs = []
    for f in df.schema.fields:
        cell = F.col(quote(f.name))
        missing = cell.isNull()
        if isinstance(f.dataType, FLOATING_TYPES):
            missing = missing | F.isnan(cell)
        exprs.append(F.count_if(missing).alias(f.name))
    one = df.agg(*exprs)
    entries = [F.struct(F.lit(i).alias("_pos"), F.lit(f.name).alias(NAME),
                        F.col(quote(f.name)).cast("long").alias("nulls"))
               for i, f in enumerate(df.schema.fields)]
    return one.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*") \
        .orderBy("_pos").drop("_pos")


def group_mean(df: DataFrame, by: Sequence[str], col: str, alias: str | None = None,
               count_alias: str | None = None) -> DataFrame:
    """Mean of ``col`` per group (null keys form their own group)."""
    aggs = [F.avg(quote(col)).alias(alias or f"mean_{col}")]
    if count_alias:
        aggs.insert(0, F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*by).agg(*aggs)


def value_counts(df: DataFrame, col: str, where=None, count_alias: str = "n",
                 order: str = "count") -> DataFrame:
    """Frequencies of non-null values, most frequent first (ties by value),
    or in value order with ``order="value"``."""
    if where is not None:
        df = df.where(where)
    counts = (df.where(F.col(quote(col)).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias(count_alias)))
    if order == "value":
        return counts.orderBy(F.asc(col))
    return counts.orderBy(F.desc(count_alias), F.asc(col))


def group_rate(df: DataFrame, by: Sequence[str], condition, total_alias: str,
               match_alias: str, pct_alias: str) -> DataFrame:
    """Per group the row count, the matching count and their percentage;
    a group without matches gets 0.0."""
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias(total_alias),
                 F.count_if(condition).alias(match_alias))
            .withColumn(pct_alias, F.lit(100.0) * F.col(match_alias) / F.col(total_alias)))


def skewness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population and sample-adjusted skewness per column.

    ``skew_adjusted = skew_population * sqrt(n(n-1)) / (n-2)``; a constant
    column has 0 for both and fewer than three values leave the adjusted form
    null.
    """
    long = long_values(df, cols)
    stats = long.groupBy(NAME).agg(F.count(F.lit(1)).alias("n"),
                                   F.skewness(VALUE).alias("_sk"),
                                   F.stddev_pop(VALUE).alias("_sd"))
    pop = F.when(F.col("n") == 0, F.lit(None).cast("double")) \
        .when(F.col("_sd") == 0, F.lit(0.0)).otherwise(F.col("_sk"))
    n = F.col("n").cast("double")
    adj = F.when(F.col("n") < 3, F.lit(None).cast("double")) \
        .otherwise(F.col("skew_population") * F.sqrt(n * (n - 1)) / (n - 2))
    return (stats.withColumn("skew_population", pop).withColumn("skew_adjusted", adj)
            .select(NAME, "n", "skew_population", "skew_adjusted"))


def count_distinct(df: DataFrame, cols: Sequence[str], alias: str = "distinct_values") -> DataFrame:
    """Exact non-null cardinality per column, as ``(column_name, alias)``."""
    cells = [F.struct(F.lit(c).alias(NAME), F.col(quote(c)).cast("string").alias(VALUE))
             for c in cols]
    long = df.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*") \
        .where(F.col(VALUE).isNotNull())
    # Two-level aggregation: distinct (name, value) pairs first, then a count.
    return long.distinct().groupBy(NAME).agg(F.count(F.lit(1)).alias(alias))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks.

    The quantile at p is the value at 0-based position p(n-1) of the sorted
    non-null values.  Returns ``(by..., column_name, p, value, n)``.
    """
    groups = [*by, NAME]
    counted = long_values(df, cols, by).groupBy(*groups, VALUE).agg(F.count(F.lit(1)).alias("_n"))
    ranked = positional_rank(counted, [VALUE], by=groups, rank_col="_first", size_col="n", weight="_n")
    # A value takes the ranks from its first one on; only those at the closest ranks of some p stay.
    wanted = F.array(*[F.struct(F.lit(float(p)).alias("p"), (F.lit(float(p)) * (F.col("n") - 1)).alias("pos"))
                       for p in probs])
    holds = lambda rank: (rank >= F.col("_first")) & (rank < F.col("_first") + F.col("_n"))
    near = F.filter(wanted, lambda w: holds(F.floor(w["pos"])) | holds(F.ceil(w["pos"])))
    picked = ranked.select(*groups, "n", "_first", "_n", VALUE, F.explode(near).alias("_w")).select("*", "_w.*")
    out = picked.groupBy(*groups, "p").agg(
        F.first("pos").alias("pos"), F.first("n").alias("n"),
        F.max(F.when(holds(F.floor("pos")), F.col(VALUE))).alias("_vlo"),
        F.max(F.when(holds(F.ceil("pos")), F.col(VALUE))).alias("_vhi"))
    frac = F.col("pos") - F.floor("pos")
    value = F.when(frac == 0, F.col("_vlo")).otherwise(
        F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    return out.select(*groups, "p", value.alias(VALUE), "n")


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles from mergeable sketches (rank error at most
    n/accuracy); ``(by..., column_name, p, value)`` like ``exact_quantiles``."""
    long = long_values(df, cols, by)
    q = long.groupBy(*by, NAME).agg(
        F.percentile_approx(VALUE, [float(p) for p in probs], accuracy).alias("_q"))
    return q.select(*by, NAME, F.posexplode("_q").alias("_i", VALUE)).withColumn(
        "p", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)) \
        .select(*by, NAME, "p", VALUE)


def pivot_quantiles(q: DataFrame, names: dict[float, str], by: Sequence[str]) -> DataFrame:
    """Turn ``exact_quantiles`` rows into one column per probability."""
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col(VALUE))).alias(alias)
            for p, alias in names.items()]
    return q.groupBy(*by).agg(*aggs)


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column.

    With ``approx`` the quartiles come from ``percentile_approx`` (rank error
    at most n/accuracy) in the same aggregate; otherwise they are exact.
    """
    long = long_values(df, cols)
    moments = [F.count(F.lit(1)).alias("count"), F.avg(VALUE).alias("mean"),
               F.stddev_samp(VALUE).alias("std"), F.min(VALUE).alias("min"),
               F.max(VALUE).alias("max")]
    if approx:
        stats = long.groupBy(NAME).agg(
            *moments, F.percentile_approx(VALUE, [0.25, 0.5, 0.75], accuracy).alias("_q"))
        stats = stats.withColumns({"q25": F.col("_q")[0], "q50": F.col("_q")[1],
                                   "q75": F.col("_q")[2]}).drop("_q")
    else:
        stats = long.groupBy(NAME).agg(*moments)
        q = pivot_quantiles(exact_quantiles(df, cols, [0.25, 0.5, 0.75]),
                            {0.25: "q25", 0.5: "q50", 0.75: "q75"}, [NAME])
        stats = join_on(stats, q, [NAME], "left")
    skeleton = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(cols)], f"_pos int, {NAME} string")
    out = join_on(skeleton, stats, [NAME], "left")
    return out.select(NAME, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "q25", "q50", "q75", "max", "_pos") \
        .orderBy("_pos").drop("_pos")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10,
              by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histograms over [min, max] of each column (and group).

    ``bin = floor((x - min) / width)`` with the maximum in the last bin, all
    values in bin 0 when min = max; empty bins are listed with count 0.
    Returns ``(by..., column_name, bin, lower, upper, count, mean)``.
    """
    by = list(by)
    groups = [*by, NAME]
    long = long_values(df, cols, by)
    stats = long.groupBy(*groups).agg(F.min(VALUE).alias("_min"), F.max(VALUE).alias("_max"),
                                      F.avg(VALUE).alias("mean"))
    stats = settled(stats.withColumn("_width", (F.col("_max") - F.col("_min")) / F.lit(float(bins))))
    binned = join_on(long, stats, groups).withColumn(
        "bin", F.when(F.col("_max") == F.col("_min"), F.lit(0)).otherwise(
            F.least(F.floor((F.col(VALUE) - F.col("_min")) / F.col("_width")),
                    F.lit(bins - 1))).cast("int"))
    counts = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count"))
    skeleton = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = join_on(skeleton, counts, [*groups, "bin"], "left")
    lower = F.col("_min") + F.col("bin") * F.col("_width")
    return out.select(*groups, "bin", lower.alias("lower"), (lower + F.col("_width")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean")


def box_stats(df: DataFrame, col: str, by: Sequence[str], approx: bool = False,
              accuracy: int = 10000) -> DataFrame:
    """Box-plot figures per group: n, quartiles, whiskers and outlier count.

    Whiskers are the most extreme values within 1.5 IQR of the quartiles.
    Exact quartiles use ranks; ``approx`` uses ``percentile_approx``.
    """
    by = list(by)
    vals = long_values(df, [col], by)
    if approx:
        quart = vals.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(VALUE, [0.25, 0.5, 0.75], accuracy).alias("_q")) \
            .select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))
    else:
        q = exact_quantiles(df, [col], [0.25, 0.5, 0.75], by)
        quart = q.groupBy(*by).agg(
            F.max("n").alias("n"),
            *[F.max(F.when(F.col("p") == p, F.col(VALUE))).alias(a)
              for p, a in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    iqr = F.col("q3") - F.col("q1")
    quart = settled(quart.withColumn("_lf", F.col("q1") - 1.5 * iqr).withColumn("_uf", F.col("q3") + 1.5 * iqr))
    joined = join_on(vals, quart.select(*by, "_lf", "_uf"), by)
    v = F.col(VALUE)
    fig = joined.groupBy(*by).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).alias("outliers"))
    out = join_on(quart, fig, by, "left")
    return out.select(*by, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker",
                      F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))


def bivariate_summary(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Two-dimensional equal-width cell counts and the Pearson correlation
    over rows where both values are present."""
    both = df.select(F.col(quote(x)).cast("double").alias("_x"),
                     F.col(quote(y)).cast("double").alias("_y")) \
        .where(F.col("_x").isNotNull() & F.col("_y").isNotNull()
               & ~F.isnan("_x") & ~F.isnan("_y"))
    stats = both.agg(F.min("_x").alias("_xmin"), F.max("_x").alias("_xmax"),
                     F.min("_y").alias("_ymin"), F.max("_y").alias("_ymax"),
                     F.corr("_x", "_y").alias("correlation"))
    row = stats.first()

    def bin_of(c, lo, hi):
        if lo is None or hi is None or lo == hi:
            return F.lit(0)
        width = (hi - lo) / float(bins)
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")

    cells = both.select(bin_of("_x", row["_xmin"], row["_xmax"]).alias(f"{x}_bin"),
                        bin_of("_y", row["_ymin"], row["_ymax"]).alias(f"{y}_bin"))
    return (cells.groupBy(f"{x}_bin", f"{y}_bin").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("correlation", F.lit(row["correlation"]).cast("double")))


def split_tokens(df: DataFrame, col: str, word_col: str = "word") -> DataFrame:
    """One row per token of ``col`` split on the single space character;
    doubled, leading and trailing spaces give empty tokens."""
    return df.select(F.explode(F.split(F.col(quote(col)), " ", -1)).alias(word_col))


def word_count(df: DataFrame, col: str, min_count: int = 3) -> DataFrame:
    """Token counts of at least ``min_count``; counts are combined map-side,
    so a very frequent token does not overload one task."""
    return (split_tokens(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") >= min_count))


def mode_values(df: DataFrame, cols: Iterable[str]) -> dict[str, object]:
    """Most frequent non-null value of each numeric column, the lowest on a
    tie.  Values are counted with a distributed ``groupBy`` and reduced by
    ``min_by``, so high-cardinality columns never gather in one task.  The
    result (one value per column) is returned to the driver."""
    cols = list(cols)
    long = long_values(df, cols)
    counted = long.groupBy(NAME, VALUE).agg(F.count(F.lit(1)).alias("_n"))
    best = counted.groupBy(NAME).agg(
        F.min_by(VALUE, F.struct((-F.col("_n")).alias("a"), F.col(VALUE).alias("b"))).alias("mode"))
    found = {r[NAME]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    """Global count, mean, min, max, sample std and skewness per column, in
    one aggregate; returned to the driver (bounded by the column count)."""
    long = long_values(df, cols)
    rows = long.groupBy(NAME).agg(
        F.count(F.lit(1)).alias("n"), F.avg(VALUE).alias("mean"), F.min(VALUE).alias("min"),
        F.max(VALUE).alias("max"), F.stddev_samp(VALUE).alias("std"),
        F.stddev_pop(VALUE).alias("std_pop"), F.skewness(VALUE).alias("skew_pop")).collect()
    found = {r[NAME]: r.asDict() for r in rows}
    empty = {"n": 0, "mean": None, "min": None, "max": None, "std": None,
             "std_pop": None, "skew_pop": None}
    return {c: found.get(c, dict(empty, **{NAME: c})) for c in cols}


def adjusted_skew(stats: dict) -> float | None:
    """Sample-adjusted skewness from ``column_stats`` output."""
    n = stats["n"]
    if n is None or n < 3:
        return None
    if not stats["std_pop"]:
        return 0.0
    return stats["skew_pop"] * (n * (n - 1)) ** 0.5 / (n - 2)


def median_values(df: DataFrame, cols: Sequence[str], approx: bool = False,
                  accuracy: int = 10000) -> dict[str, float | None]:
    """Exact (rank-based) or approximate median of each column."""
    if approx:
        long = long_values(df, cols)
        rows = long.groupBy(NAME).agg(
            F.percentile_approx(VALUE, 0.5, accuracy).alias("m")).collect()
        found = {r[NAME]: r["m"] for r in rows}
    else:
        rows = exact_quantiles(df, cols, [0.5]).collect()
        found = {r[NAME]: r[VALUE] for r in rows}
    return {c: found.get(c) for c in cols}
