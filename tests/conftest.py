"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pytest

from bazaarlens.session import build_session, checkpoint_root

TABLES = ("listings", "knn_probes", "category_labels", "events", "embeddings")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bazaarlens-test-")
    session = build_session(
        "bazaarlens-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def newest_table(spark, name: str):
    """The table that a job wrote last under ``name``."""
    found = glob.glob(os.path.join(checkpoint_root(spark), "bazaarlens", f"{name}-*"))
    return spark.read.parquet(max(found, key=os.path.getmtime))


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _sortable(x):
    if isinstance(x, float):
        return float(f"{x:.12g}")
    if isinstance(x, (list, tuple)):
        return tuple(x)
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in row)


def assert_same_rows(df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Spark and SQL agree: same columns, same multiset of rows, floats within ``rel``."""
    cols, expected = rows_of_sql(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(v for v in r) for r in df.collect()]
    _, raw_expected = cols, duck(data_dir).execute(sql).fetchall()
    assert len(got) == len(raw_expected), (len(got), len(raw_expected))
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(raw_expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                else:
                    assert math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9), (g, e)
            elif isinstance(a, list) or isinstance(b, list):
                assert list(a) == list(b), (g, e)
            else:
                assert a == b, (g, e)
