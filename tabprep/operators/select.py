"""Projections, filters, casts, row ids, heads and pages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.operators.ranking import positional_rank

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def quote(name: str) -> str:
    """Backtick-quote a column name so that names such as ``a*b`` resolve."""
    return "`" + name.replace("`", "``") + "`"


def project(df: DataFrame, keep: Sequence[str] | None = None,
            drop: Iterable[str] = ()) -> DataFrame:
    """Keep the listed columns in that order, or drop the listed ones."""
    if keep is not None:
        df = df.select(*[F.col(quote(c)) for c in keep])
    drop = list(drop)
    return df.drop(*drop) if drop else df


def select_by_type(df: DataFrame, kind: str = "numeric",
                   exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric or string columns, minus ``exclude``."""
    exclude = set(exclude)
    wanted = {"numeric": NUMERIC_TYPES, "integral": INTEGRAL_TYPES,
              "floating": FLOATING_TYPES, "string": (T.StringType,)}[kind]
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, wanted) and f.name not in exclude]


def filter_rows(df: DataFrame, equals: dict | None = None,
                between: dict | None = None) -> DataFrame:
    """Conjunction of equality tests and inclusive ranges."""
    cond = F.lit(True)
    for name, value in (equals or {}).items():
        cond = cond & (F.col(quote(name)) == F.lit(value))
    for name, (lo, hi) in (between or {}).items():
        cond = cond & F.col(quote(name)).between(F.lit(lo), F.lit(hi))
    return df.where(cond)


def drop_sentinels(df: DataFrame, cols: Iterable[str], value=0) -> DataFrame:
    """Drop rows holding ``value`` in any of ``cols``; nulls are kept."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.coalesce(F.col(quote(c)) == F.lit(value), F.lit(False))
    return df.where(cond)


def drop_missing(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN in a floating column) in ``cols``."""
    cols = list(cols) if cols is not None else df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in cols:
        cell = F.col(quote(c))
        missing = cell.isNull()
        if isinstance(types[c], FLOATING_TYPES):
            missing = missing | F.isnan(cell)
        cond = cond & ~missing
    return df.where(cond)


def cast_columns(df: DataFrame, from_type: type = T.FloatType,
                 to_type: T.DataType = T.IntegerType()) -> DataFrame:
    """Cast every column of ``from_type`` to ``to_type``, in one projection.

    Float to integer truncates toward zero; values out of range or NaN
    become null instead of failing (``try_cast``).
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, from_type)]
    return df.withColumns({n: F.col(quote(n)).try_cast(to_type) for n in names})


def with_row_id(df: DataFrame, order_by: Sequence, id_col: str = "row_id") -> DataFrame:
    """Dense 0-based row ids in a stable order, exact at any scale."""
    return positional_rank(df, order_by, rank_col=id_col)


def head(df: DataFrame, n: int, order_by: Sequence) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n report)."""
    return df.orderBy(*order_by).limit(n)


def page(df: DataFrame, skip: int, n: int, order_by: Sequence) -> DataFrame:
    """Rows ``skip`` .. ``skip + n - 1`` in ``order_by`` order."""
    return df.orderBy(*order_by).offset(skip).limit(n)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; a column missing
    from a table is filled with nulls."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces of every string column."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: F.trim(F.col(quote(n))) for n in names})
