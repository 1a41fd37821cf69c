"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from autoledger.sources.tables import SCHEMAS, table_path


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(base, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return round(f, max(0, digits - 1 - int(math.floor(math.log10(abs(f))))))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.UTC).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sort_key(row: tuple) -> tuple:
    """Non-float values first, then floats, so rows line up despite tiny float differences."""
    exact = tuple((x is None, str(type(x)), x if x is not None else 0)
                  for x in row if not isinstance(x, float))
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def normalize(rows, digits: int = 12) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def compare(df, sql: str, base: str, columns: list[str] | None = None) -> None:
    """Assert that ``df`` equals the reference query as a multiset of rows.

    Floats agree when within a relative 1e-9: sums of doubles depend on the order of
    addition, which differs between engines.
    """
    cols, expected = duckdb_rows(sql, base)
    columns = columns or cols
    got = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    if columns != cols:
        idx = [cols.index(c) for c in columns]
        expected = [tuple(r[i] for i in idx) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != reference {len(expected)}"
    for a, b in zip(normalize(got), normalize(expected)):
        assert _close(a, b), f"first difference: {a} != {b}"
