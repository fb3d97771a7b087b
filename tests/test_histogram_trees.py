"""Tests for training on tables too large for MLlib. The lots and their signal are synthetic."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from hearthline.operators.distribution import create_small_df
from hearthline.operators.splitting import filter_by_split, with_folds
from hearthline.session import get_available_cores, materialize, run_concurrently
from tests import toy


@pytest.fixture(scope="module")
def lots(spark):
    """Generate lots with a higher defect rate when ``a`` and ``b`` are both high.

    ``c`` is noise, and ``b`` is missing in 10% of rows.
    """
    rng, ids = np.random.default_rng(7), range(18_000)
    a, b, c = rng.random((3, len(ids)))
    rates = 1e-4 * (2 + 5 * (a > 0.4) * (b > 0.6) + rng.normal(0, 0.5, len(ids)))
    b[::10] = np.nan
    splits = (["train"] * 4 + ["validation", "test"]) * 3_000
    rows = zip(ids, map(str, ids), splits, rates, a, b, c)
    return materialize(create_small_df(spark, rows, toy.LOTS_SCHEMA))


@pytest.fixture
def no_mllib(monkeypatch):
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("MLlib was given many rows")
    )


def test_concurrent_jobs_split_available_cores(spark):
    get_cores = partial(get_available_cores, spark)
    assert run_concurrently(spark, [get_cores] * 2) == [2, 2]
    assert (
        run_concurrently(spark, [partial(run_concurrently, spark, [get_cores] * 3)] * 2)
        == [[1] * 3] * 2
    )
    assert get_cores() == 4
