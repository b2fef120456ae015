"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["flight_records", "heart_records", "census_people", "marital_rates",
          "passenger_list", "wine_samples", "order_records", "car_files", "text_lines",
          "game_feed", "smoking_pages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except Exception:
        pass
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(x) for x in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        vals = []
        for x in r:
            if isinstance(x, int) and not isinstance(x, bool):
                vals.append(x)
            else:
                vals.append(_norm(x))
        out.append(tuple(vals))
    return cols, out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "replace") and hasattr(b, "replace") and not isinstance(a, str):
        return a == b
    return a == b


def assert_same(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    for i, (a, b) in enumerate(zip(srows, drows)):
        for j, (x, y) in enumerate(zip(a, b)):
            assert same_value(x, y, rel), f"row {i} col {scols[j]}: spark={x!r} duckdb={y!r}\n{a}\n{b}"
