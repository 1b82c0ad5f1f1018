"""Compare a Spark result with DuckDB running the same question in SQL over the same stored tables."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "general_payments",
    "research_payments",
    "ownership_interests",
    "payment_file_lines",
    "scoring_requests",
    "model_scores",
    "experiment_params",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False, rel: float = 1e-9) -> int:
    """Assert equal columns and rows (as multisets unless ``ordered``); return the row count."""
    cols, expected = duck_rows(folder, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got_rows, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
    return len(got_rows)
