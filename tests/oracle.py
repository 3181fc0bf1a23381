"""Compare a Spark DataFrame with the rows a DuckDB query returns."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = ("weather_records", "snapshot_files", "city_zones")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _cell(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.9g}") + 0.0)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        items = value.tolist() if hasattr(value, "tolist") else value
        return ("list", tuple(_cell(v) for v in items))
    if value is pd.NaT:
        return ("null",)
    try:
        if pd.isna(value):
            return ("null",)
    except (TypeError, ValueError):
        pass
    return ("str", str(value))


def rows_of(records, columns) -> list[tuple]:
    return sorted(tuple(_cell(r[c]) for c in columns) for r in records)


def spark_rows(df, columns) -> list[tuple]:
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duckdb_rows(con, sql: str, columns) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    records = [dict(zip(names, row)) for row in cur.fetchall()]
    return rows_of(records, columns)


def assert_same_rows(df, con, sql: str, ignore=()):
    columns = [c for c in df.columns if c not in ignore]
    got = spark_rows(df, columns)
    want = duckdb_rows(con, sql, columns)
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = [r for r in got if r not in want_set][:5]
        missing = [r for r in want if r not in got_set][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from the SQL\n"
            f"only in Spark: {extra}\nonly in SQL: {missing}"
        )
