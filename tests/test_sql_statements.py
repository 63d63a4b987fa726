"""Every job that has a SQL statement of its result returns the same rows as DuckDB.

The statements live beside the jobs (``amity/plans/sql``); DuckDB runs them over
the same Parquet tables registered as views. Floats are compared to 9
significant digits; row order is ignored.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pytest

from amity.plans import find_job

SQL_DIR = Path(__file__).resolve().parents[1] / "amity" / "plans" / "sql"
# Streaming jobs end in the state their batch statement describes.
SHARED = {
    "stream_current_reviews": "current_reviews",
    "stream_review_shares": "review_shares",
    "stream_category_stats": "category_reviewer_stats",
    "stream_late_review_alerts": "late_reviews",
    "stream_landing_ingest": "ingest_review_lines",
    "stream_dedupe_review_rows": "distinct_review_rows",
    # One micro-batch carries the whole table, so no row is late.
    "stream_daily_business_counts": "daily_business_counts",
}
CASES = sorted({p.stem for p in SQL_DIR.glob("*.sql")} - set(SHARED.values()) | set(SHARED))


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return sorted((_norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, data_root, name):
    tables_dir = str(data_root / "sf0.01")
    sql = (SQL_DIR / f"{SHARED.get(name, name)}.sql").read_text()
    expected = duckdb_rows(tables_dir, sql)
    got = sorted((_norm(tuple(r)) for r in find_job(name)(spark, tables_dir).collect()), key=_key)
    assert len(got) == len(expected)
    assert got == expected
