"""Compare a Spark result with the expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "forecast_values", "station_coords", "german_stations", "landing_placemarks", "landing_steps",
    "market_generation", "market_wind_solar", "market_prices", "installed_capacity",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim > 0):
        return tuple(_norm(x) for x in list(v))
    if pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except Exception:
        pass
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (1, round(v, 6) if isinstance(v, float) else v)
    return tuple(k(v) for v in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=_key)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(same_value(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> tuple[bool, str]:
    """(equal, message) for the multiset of rows of both results, columns by name."""
    got = spark_df.toPandas()
    want = duck(data_dir).sql(sql).df()
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return False, f"columns differ: {cols} vs {list(want.columns)}"
    a, b = rows_of(got, cols), rows_of(want, cols)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        if not all(same_value(x, y, rel) for x, y in zip(ra, rb)):
            return False, f"first difference: spark {ra} vs sql {rb}"
    return True, f"{len(a)} rows equal"
