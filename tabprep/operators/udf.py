"""User functions over columns, vectorised with Arrow.

A user's scalar function runs as a ``pandas_udf``: whole Arrow batches are
handed to it as pandas Series, and the return type must be declared (an
undeclared type would silently become text).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_function(df: DataFrame, fn: Callable[..., pd.Series], cols: Sequence[str], out: str,
                   return_type: T.DataType | str) -> DataFrame:
    """Add ``out = fn(*cols)`` computed batch-wise; ``fn`` takes and returns
    pandas Series of equal length."""
    if return_type is None:
        raise ValueError("a return type is required")
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))
