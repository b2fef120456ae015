"""Looking values up in a table of ranges, such as rates by age group."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd

from tabprep.functions.shipping import ship_with_tasks


def band_lookup(bands: Iterable[tuple]) -> Callable[[pd.Series], pd.Series]:
    """A function that gives each value what the first band holding it says.

    A band is ``(low, high, result)`` with both ends inside; ``high`` None has no upper limit,
    ``low`` None holds nothing.  Values in no band, and missing ones, give None.  The
    bands may overlap and stand in any order: they are cut into pieces with
    one owner each, so a lookup is a binary search.
    """
    bands = [(float(low), np.inf if high is None else float(high), np.nan if result is None else float(result))
             for low, high, result in bands if low is not None]
    low, high, result = (np.array(x) for x in zip(*bands)) if bands else (np.zeros(0),) * 3
    # A piece begins where a band begins or just after one ends.
    starts = np.unique(np.concatenate([low, np.nextafter(high, np.inf), [-np.inf]]))
    found = np.full(len(starts), np.nan)
    for at, end, value in zip(low[::-1], high[::-1], result[::-1]):
        found[(starts >= at) & (starts <= end)] = value

    def look_up(values: pd.Series) -> pd.Series:
        x = values.to_numpy(dtype=float, na_value=np.nan)
        piece = found[np.searchsorted(starts, x, "right") - 1]
        return pd.Series(np.where(np.isnan(x), np.nan, piece), index=values.index)

    return look_up


ship_with_tasks(__name__)
