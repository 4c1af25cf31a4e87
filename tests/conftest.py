"""Shared fixtures: one local session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from basketry.session import local_session

INPUT_TABLES = ["invoice_lines", "export_lines", "scoring_requests", "campaigns"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app_name="basketry-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def frames_match(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> list[str]:
    """Order-insensitive comparison; floats compared with a relative tolerance."""
    if len(got) != len(expected):
        return [f"row count {len(got)} != {len(expected)}"]
    cols = list(got.columns)
    missing = set(cols) - set(expected.columns)
    if missing:
        return [f"missing columns {missing}"]
    expected = expected[cols]
    exact = [c for c in cols if got[c].dtype.kind not in "fc" and expected[c].dtype.kind not in "fc"]
    floats = [c for c in cols if c not in exact]

    def norm(df):
        df = df.copy()
        for c in exact:
            df[c] = df[c].astype(str)
        for c in floats:
            df[c] = df[c].astype(float)
        return df.sort_values(exact + floats, kind="mergesort").reset_index(drop=True)

    a, b = norm(got), norm(expected)
    problems = []
    for c in exact:
        if (a[c].values != b[c].values).any():
            problems.append(f"{c} differs")
    for c in floats:
        if not np.allclose(a[c].values, b[c].values, rtol=rtol, atol=1e-9, equal_nan=True):
            problems.append(f"{c} differs")
    return problems
