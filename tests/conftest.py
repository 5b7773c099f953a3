"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from tidepool.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "tidepool-tests", {"spark.sql.shuffle.partitions": "4",
                                                      "spark.default.parallelism": "4"})
    s.sparkContext.setLogLevel("FATAL")
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-ck-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd() -> str:
    root = data_root()
    odd_dir = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if not os.path.isdir(odd_dir):
        odd_dir = os.path.join(root, "odd")
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd table set beside TEST_DATA_DIR")
    return odd_dir


def _norm(v):
    import datetime as dt

    import numpy as np
    import pandas as pd
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        v = float(v)
    if v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(t):
    return tuple((x is None, str(type(x)), (round(x, 5) if isinstance(x, float) else x) if x is not None else 0)
                 for x in t)


def normalize_rows(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, columns, rel=1e-6):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = normalize_rows(actual, columns)
    e = normalize_rows(expected, columns)
    for x, y in zip(a, e):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (c, x, y)
            elif isinstance(u, tuple) and u and all(isinstance(n, float) for n in u + v):
                assert len(u) == len(v) and all(math.isclose(n, m, rel_tol=rel, abs_tol=1e-6) for n, m in zip(u, v)), (c, x, y)
            else:
                assert u == v, (c, x, y)
