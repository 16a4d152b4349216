"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pytest

from ashfall.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # a fresh scratch folder for checkpoints and staged results, unique to this test run
    scratch = tempfile.mkdtemp(prefix="ashfall-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="ashfall-case-")


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "isoformat"):
        text = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
        return text[:-9] if text.endswith(" 00:00:00") else text
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _normal(v)) for k, v in value.items()))
    if hasattr(value, "item"):
        return _normal(value.item())
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Order-insensitive equality of two frames with the same columns; floats compare with tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual), key=_key)
    b = sorted(rows_of(expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    cols = list(actual.columns)
    for ra, rb in zip(a, b):
        for col, va, vb in zip(cols, ra, rb):
            where = f"column {col}: {va!r} vs expected {vb!r} in row {ra}"
            if isinstance(va, float) and isinstance(vb, (float, int)) and not isinstance(vb, bool):
                assert math.isclose(va, float(vb), rel_tol=rel, abs_tol=1e-9), where
            elif isinstance(vb, float) and isinstance(va, int) and not isinstance(va, bool):
                assert math.isclose(float(va), vb, rel_tol=rel, abs_tol=1e-9), where
            else:
                assert va == vb, where
