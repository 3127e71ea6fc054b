"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = (
    "grocery_products country_population country_gdp country_indices country_status country_affiliation "
    "households consumer_profiles household_donations encounters encounter_meds patients game_rounds"
).split()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_sort_key)


def _sort_key(r):
    return tuple((x is None, str(type(x)), f"{x:.4g}" if isinstance(x, float) else str(x)) for x in r)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a, b) -> bool:
    return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        if not os.path.exists(f"{base_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, base_dir: str, sql: str) -> None:
    cols, expected = duck_rows(base_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = normalised(tuple(r) for r in df.collect())
    want = normalised(expected)
    assert len(got) == len(want)
    assert same_rows(got, want)
