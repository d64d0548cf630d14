"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (1, float(f"{value:.{digits}g}"))
    if isinstance(value, int):
        return (1, float(value)) if abs(value) < 2 ** 53 else (1, value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, value.isoformat())
    if isinstance(value, (dt.date, dt.time)):
        return (3, value.isoformat())
    if hasattr(value, "__float__") and not isinstance(value, str):
        return (1, float(f"{float(value):.{digits}g}"))
    return (4, str(value))


def _close(row, other, digits: int) -> bool:
    """Equal but for numbers that lie on both sides of a rounding boundary."""
    return all(x == y or (x[0] == y[0] == 1 and math.isclose(x[1], y[1], rel_tol=2 * 10.0 ** (
        1 - digits))) for x, y in zip(row, other))


def normalized(rows, digits: int = 9):
    return sorted(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 9) -> None:
    """Same columns, same row count and the same multiset of values."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalized(actual, digits), normalized(expected, digits)
    if a != e:
        diff = [(x, y) for x, y in zip(a, e) if not _close(x, y, digits)][:5]
    else:
        diff = []
    if diff:
        raise AssertionError(f"rows differ, first differences: {diff}")
