"""Test tables, the same tables in DuckDB, and comparison of row lists."""

import math
import os

TABLES = [
    "telemetry",
    "scoring_requests",
    "prediction_log",
    "outlier_forest",
    "model_params",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck_rows(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, tuple):
        return list(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{float(v):.6e}") for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9):
    """Compare two row lists as multisets, floats within tolerance."""
    a = sorted([[_norm(v) for v in r] for r in actual], key=_key)
    e = sorted([[_norm(v) for v in r] for r in expected], key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_), (ra, re_)
            elif isinstance(va, list) or isinstance(ve, list):
                assert list(va) == list(ve), (ra, re_)
            else:
                assert va == ve, (ra, re_)
