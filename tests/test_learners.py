"""The two NumPy learners that run inside tasks."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wickline.models import newton
from wickline.models.bundles import rebatch_by_group


def make_interaction_dataset(rows, seed):
    """Noise features, with a label that needs the first two together."""
    x = np.random.default_rng(seed).normal(size=(rows, 6))
    return x, ((x[:, 0] > 0.3) != (x[:, 1] > -0.4)).astype(float)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(2, 200),
    st.sampled_from([0.005, 0.5, 500]),
    st.sampled_from([None, 30.0]),
)
def test_newton_ends_where_the_gradient_vanishes(seed, rows, c_value, start):
    x = np.random.default_rng(seed).standard_t(2, size=(rows, 5))
    y = (x[:, 0] > np.median(x[:, 0])).astype(float)
    weight = newton.compute_balanced_weights(y)
    search = newton.minimise(x, y, weight, c_value, start and np.full(6, start))
    residual = (
        c_value * weight * (newton.sigmoid(x @ search.point[:5] + search.point[5]) - y)
    )
    assert search.converged
    np.testing.assert_allclose(
        [*(search.point[:5] + x.T @ residual), residual.sum()], 0, atol=1e-5
    )


def test_newton_gives_up_on_numbers_that_overflowed():
    search = newton.take_newton_step(
        newton.NewtonState(np.zeros(1), np.zeros(1)), np.full(3, np.nan), 0.5
    )
    assert search.finished and not search.converged


@given(st.lists(st.booleans(), max_size=30), st.integers(1, 8))
@settings(deadline=None, database=None)
def test_batches_are_regrouped_without_cutting_a_group(later_starts, batch_rows):
    table = pa.table(
        {"_first": [True, *later_starts], "row": range(len(later_starts) + 1)}
    )
    regrouped = list(rebatch_by_group(iter(table.to_batches(batch_rows))))
    assert all(part["_first"][0].as_py() for part in regrouped)
    assert pa.concat_tables(regrouped).equals(table)


def test_small_batches_are_gathered_into_bundles_of_the_wanted_size():
    table = pa.table({"_first": np.arange(1000) % 7 == 0, "row": range(1000)})
    bundles = list(rebatch_by_group(iter(table.to_batches(10)), least_rows=200))
    assert (
        all(200 <= len(bundle) <= 217 for bundle in bundles[:-1]) and len(bundles) == 5
    )
    assert all(bundle["_first"][0].as_py() for bundle in bundles)
    assert pa.concat_tables(bundles).equals(table)
