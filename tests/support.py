"""Helpers shared by the tests: DuckDB views over a data folder and result comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("ride_samples", "activity_files", "riders"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__ == "float" and round(v, 6) or v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9, label: str = "") -> None:
    """Equal multisets of rows; floats within ``tol`` (relative) of each other."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"{label}: row widths differ {ra} {re_}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=tol, abs_tol=tol), (
                    f"{label}: {ra} != {re_}"
                )
            else:
                assert x == y, f"{label}: {ra} != {re_}"
