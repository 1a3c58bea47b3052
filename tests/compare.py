"""Run a SQL statement in DuckDB over a folder of tables and compare rows with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duck(folder: str, sql: str):
    """Rows (list of dicts) of ``sql`` over the folder's Parquet tables, registered by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).to_arrow_table().to_pylist()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if f == int(f) and abs(f) < 2**53:
            return int(f)
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, bytes):
        return v.decode("utf-8", "replace")
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _coarse(row: tuple) -> tuple:
    """Sort key that ignores float noise beyond six significant digits."""
    return tuple((x is None, str(_norm(x, 6) if isinstance(x, (float, tuple)) else x)) for x in row)


def _rows(records, columns: list[str], digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=_coarse)


def assert_same_rows(spark_df, expected, digits: int = 12, rel: float = 1e-9) -> None:
    """Same rows in any order; floats equal to a relative tolerance."""
    got = spark_df.toArrow().to_pylist()
    cols = spark_df.columns
    if expected:
        assert sorted(cols) == sorted(expected[0].keys()), (cols, list(expected[0].keys()))
    a, b = _rows(got, cols, digits), _rows(expected, cols, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} of {len(a)} rows differ, first: {bad[0]}"
