"""Where the sample feeds lie, and comparisons of Spark results with DuckDB's."""

from __future__ import annotations

import datetime
import math
import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows_of(records, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def duckdb_rows(sql: str, data_dir: str, tables: tuple[str, ...] = ("match_feed", "deliveries", "team_colours", "web_requests")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return [dict(zip(columns, row)) for row in cur.fetchall()], columns


def assert_same_rows(df, sql: str, data_dir: str):
    """The Spark result and the DuckDB statement hold the same multiset of rows."""
    expected, columns = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    got = [r.asDict() for r in df.collect()]
    got_rows = rows_of(got, df.columns)
    want_rows = rows_of([{c2: r[c1] for c1, c2 in zip(columns, df.columns)} for r in expected], df.columns)
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows
