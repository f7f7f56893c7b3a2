"""Comparing a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("sensor_files", "aircraftutilization", "maintenanceevents", "sensordata_archive",
          "sensor_delivery_1", "sensor_delivery_2", "sensor_delivery_3")


def duckdb_rows(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Plain Python values: NaN/NA -> None, midnight timestamps of dates -> date."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes, datetime.date)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, f"{float(v):+.9e}"))
        elif isinstance(v, datetime.datetime):
            out.append((3, v.isoformat() if v.time() != datetime.time(0) else v.date().isoformat()))
        else:
            out.append((3, str(v)))
    return tuple(out)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    if isinstance(df, pd.DataFrame):
        cols = list(df.columns)
        rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    else:
        cols = df.columns
        rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return cols, rows


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        da = a if not isinstance(a, datetime.datetime) else a
        db = b if not isinstance(b, datetime.datetime) else b
        if isinstance(da, datetime.datetime):
            return da.time() == datetime.time(0) and da.date() == db
        return db.time() == datetime.time(0) and db.date() == da
    return a == b


def diff(spark_df, ref: pd.DataFrame, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between the two results as a multiset of rows, columns by name."""
    scols, srows = rows_of(spark_df)
    rcols, rrows = rows_of(ref)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in rcols]:
        problems.append(f"columns differ: {scols} vs {rcols}")
        return problems
    if len(srows) != len(rrows):
        problems.append(f"row counts differ: spark {len(srows)} vs duckdb {len(rrows)}")
    srows = sorted(srows, key=_key)
    rrows = sorted(rrows, key=_key)
    for a, b in zip(srows, rrows):
        if len(a) != len(b) or not all(_same(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) >= limit:
                break
    return problems
