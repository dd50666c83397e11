"""Helpers to compare a DataFrame with expected rows or with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLE_NAMES = ["incident_counts", "incident_uploads", "area_census", "count_revisions", "month_lookup"]


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, expected_rows, ordered: bool = False) -> None:
    got = [tuple(r) for r in df.collect()]
    if ordered:
        got_c = [tuple(_norm(v) for v in r) for r in got]
        exp_c = [tuple(_norm(v) for v in r) for r in expected_rows]
    else:
        got_c, exp_c = canonical(got), canonical(expected_rows)
    assert len(got_c) == len(exp_c), f"{len(got_c)} rows, expected {len(exp_c)}"
    for g, e in zip(got_c, exp_c):
        assert g == e, f"{g} != {e}"


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    """The DataFrame holds the same rows (any order) as ``sql`` run by DuckDB on the tables."""
    assert_same_rows(df, duckdb_rows(sql, tables_dir))
