"""Cleaning and imputation.

Fit and apply are separate: the ``*_values`` / ``column_stats`` helpers fit
statistics (one small result per column, returned to the driver) and the
operators here apply them as literal expressions in a single projection, so
the data is scanned once per fit and once per apply.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.operators.profile import (adjusted_skew, column_stats, median_values,
                                       mode_values)
from tabprep.operators.select import quote


def _lit_like(df: DataFrame, col: str, value) -> Column:
    return F.lit(value).cast(df.schema[col].dataType)


def round_value(x: float | None, digits: int | None) -> float | None:
    """Round half to even on the scaled double, as ``rint(x * 10^d) / 10^d``."""
    if x is None or digits is None:
        return x
    scale = 10.0 ** digits
    return float(np.rint(x * scale) / scale)


def clip(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Floor and/or cap columns; a null stays null.  ``bounds`` maps a column
    to ``(lower, upper)`` where either side may be None."""
    out = {}
    for c, (lo, hi) in bounds.items():
        cell = F.col(quote(c))
        expr = cell
        if lo is not None:
            expr = F.when(cell < F.lit(lo), _lit_like(df, c, lo)).otherwise(expr)
        if hi is not None:
            expr = F.when(cell > F.lit(hi), _lit_like(df, c, hi)).otherwise(expr)
        out[c] = expr
    return df.withColumns(out)


def fill_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls by a per-column value (cast to the column type)."""
    return df.withColumns({c: F.coalesce(F.col(quote(c)), _lit_like(df, c, v))
                           for c, v in values.items() if v is not None})


def impute_mode(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill nulls with each column's most frequent value (lowest on a tie)."""
    return fill_values(df, mode_values(df, list(cols)))


def impute_mean(df: DataFrame, cols: Iterable[str], digits: int | None = None) -> DataFrame:
    """Fill nulls with the column mean, optionally rounded to ``digits``."""
    stats = column_stats(df, list(cols))
    return fill_values(df, {c: round_value(s["mean"], digits) for c, s in stats.items()})


def impute_value(df: DataFrame, cols: Iterable[str], value: object = "max") -> DataFrame:
    """Fill nulls with the column maximum (``value='max'``) or a constant."""
    cols = list(cols)
    if value == "max":
        stats = column_stats(df, cols)
        values = {c: s["max"] for c, s in stats.items()}
    else:
        values = {c: value for c in cols}
    return fill_values(df, values)


def repair_out_of_range(df: DataFrame, cols: Iterable[str], upper=1) -> DataFrame:
    """Replace nulls and values above ``upper`` by the column's mode, taken
    over the raw non-null values before the repair."""
    cols = list(cols)
    modes = mode_values(df, cols)
    out = {}
    for c in cols:
        cell = F.col(quote(c))
        mode = _lit_like(df, c, modes[c])
        out[c] = F.when(cell.isNull() | (cell > F.lit(upper)), mode).otherwise(cell)
    return df.withColumns(out)


def skew_fill_values(df: DataFrame, cols: Sequence[str], threshold: float = 0.5,
                     digits: int = 1, approx: bool = False,
                     stats: dict[str, dict] | None = None) -> dict[str, float | None]:
    """Fill value per column: the mean rounded to ``digits`` when
    |sample-adjusted skewness| < threshold, else the median (exact by ranks,
    or approximate).  ``stats`` may pass ``column_stats`` already computed
    for these columns on ``df``."""
    stats = stats if stats is not None else column_stats(df, cols)
    fills: dict[str, float | None] = {}
    need_median = []
    for c in cols:
        skew = adjusted_skew(stats[c])
        if skew is not None and abs(skew) < threshold:
            fills[c] = round_value(stats[c]["mean"], digits)
        else:
            need_median.append(c)
    if need_median:
        fills.update(median_values(df, need_median, approx=approx))
    return fills


def impute_by_skew(df: DataFrame, cols: Sequence[str], threshold: float = 0.5,
                   digits: int = 1, approx: bool = False) -> DataFrame:
    """Fill nulls by skewness: rounded mean for near-symmetric columns, the
    median otherwise."""
    return fill_values(df, skew_fill_values(df, list(cols), threshold, digits, approx))


def band_rate(age: Column, bands: Sequence[tuple]) -> Column:
    """Rate of the inclusive band ``(lo, hi, rate)`` holding ``age``; ``hi``
    None means open-ended.  Null when no band fits.  Bands are a short
    literal list, so this is a CASE expression rather than a join."""
    expr = None
    for lo, hi, rate in bands:
        cond = age >= F.lit(lo)
        if hi is not None:
            cond = cond & (age <= F.lit(hi))
        expr = F.when(cond, F.lit(float(rate))) if expr is None else expr.when(cond, F.lit(float(rate)))
    return expr.otherwise(F.lit(None).cast("double"))


def impute_from_bands(value: Column, age: Column, bands: Sequence[tuple],
                      valid_low: float = 0.0, valid_high: float = 1.0) -> Column:
    """Keep a value strictly inside (valid_low, valid_high); otherwise the
    rate of the age band."""
    keep = (value > F.lit(valid_low)) & (value < F.lit(valid_high))
    return F.when(F.coalesce(keep, F.lit(False)), value.cast("double")).otherwise(
        band_rate(age, bands))


def impute_from_group_bands(value: Column, age: Column, group: Column,
                            bands_by_group: Mapping[object, Sequence[tuple]],
                            valid_low: float = 0.0, valid_high: float = 1.0) -> Column:
    """Like ``impute_from_bands`` with a band table per group value."""
    keep = (value > F.lit(valid_low)) & (value < F.lit(valid_high))
    rate = None
    for g, bands in bands_by_group.items():
        cond = group == F.lit(g)
        rate = F.when(cond, band_rate(age, bands)) if rate is None else rate.when(cond, band_rate(age, bands))
    return F.when(F.coalesce(keep, F.lit(False)), value.cast("double")).otherwise(rate)


def scale_bands(bands: Sequence[tuple], ratio: float, digits: int = 3) -> list[tuple]:
    """Band rates multiplied by ``ratio``, rounded to ``digits`` places."""
    return [(lo, hi, round(rate * ratio, digits)) for lo, hi, rate in bands]


def filter_zscore(df: DataFrame, cols: Sequence[str], factor: float = 3.0,
                  tolerance: float = 0.01) -> DataFrame:
    """Column by column keep rows with |x - mean| / std < factor + tolerance,
    the mean and sample std computed over the rows kept so far; a column
    with std 0 (or undefined) is skipped.

    Each column needs the survivors of the previous ones, so k columns take
    k aggregation passes; the thresholds enter the plan as literals, so the
    plan grows by one filter per column and no self-join is built.
    """
    limit = factor + tolerance
    kept = df
    for c in cols:
        row = kept.agg(F.avg(quote(c)).alias("m"), F.stddev_samp(quote(c)).alias("s")).first()
        m, s = row["m"], row["s"]
        if m is None or s is None or s == 0 or np.isnan(s):
            continue
        kept = kept.where(F.abs(F.col(quote(c)) - F.lit(m)) / F.lit(s) < F.lit(limit))
    return kept


def pick_by_order(df: DataFrame, keys: Sequence[str], order: Sequence, latest: bool) -> DataFrame:
    """One whole row per key: the first (or latest) by ``order``.

    ``min_by``/``max_by`` over a struct of all columns are combined
    map-side, so a key holding a large share of the rows is reduced in every
    task before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o if isinstance(o, Column) else F.col(quote(o)) for o in order])
    payload = F.struct(*[F.col(quote(c)) for c in rest])
    pick = F.max_by if latest else F.min_by
    out = df.groupBy(*[F.col(quote(k)) for k in keys]).agg(pick(payload, ordering).alias("_row"))
    return out.select(*[F.col(quote(k)) for k in keys], "_row.*").select(*df.columns)


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """The first row of each key in ``order_by`` order."""
    return pick_by_order(df, keys, order_by, latest=False)


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """The last row of each key in ``order_by`` order."""
    return pick_by_order(df, keys, order_by, latest=True)
