"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from starmart.sources.tables import RAW_TABLES


def datasets() -> list[str]:
    """The small table folders: the smallest scale and, when present, the odd copy."""
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, n) for n in ("sf0.001", "odd") if n == "sf0.001" or os.path.isdir(os.path.join(root, n))]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of a folder bound as views under their names."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def _key(row):
    return tuple((x is not None, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, so two engines can be compared."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, expected_rows, label: str = "") -> None:
    got, exp = normalised(spark_rows), normalised(expected_rows)
    if got != exp:
        only_got = [r for r in got if r not in exp][:5]
        only_exp = [r for r in exp if r not in got][:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(exp)} expected; only in result {only_got}; only expected {only_exp}"
        )
