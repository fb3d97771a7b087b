"""Test whitening against a direct decomposition of the full matrix."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthline.llm import queries, whitening
from hearthline.operators.distribution import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_pandas, collect_records


def make_vectors_df(spark, vectors, element_type="double"):
    rows = enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
    return create_small_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def make_rows_with_stddevs(stddevs, n_rows=400):
    """Return centred rows and the principal axes along which they have exactly ``stddevs``."""
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(n_rows, len(stddevs)))
    basis = np.linalg.qr(rows - rows.mean(axis=0))[0] * math.sqrt(n_rows)
    axes = np.linalg.qr(rng.normal(size=(len(stddevs), len(stddevs))))[0]
    return basis * stddevs @ axes, axes


def test_whitens_low_variance_components_lost_to_covariance_rounding(spark):
    stddevs = np.logspace(0, -10, 6)
    matrix, axes = make_rows_with_stddevs(stddevs)
    min_eigenvalue = np.linalg.eigvalsh(matrix.T @ matrix / len(matrix))[0]
    assert min_eigenvalue != pytest.approx(stddevs[-1] ** 2, rel=0.5, abs=0)

    vectors_df = make_vectors_df(spark, matrix)
    model = whitening.fit_whitening(vectors_df)
    assert model.n_passes == 3
    np.testing.assert_allclose(np.sqrt(model.variances), stddevs, rtol=1e-5)
    np.testing.assert_allclose(np.abs(model.components @ axes.T), np.eye(6), atol=1e-6)
    assert whitening.identity_error(whitening.whiten(vectors_df, model)) < 1e-4


@pytest.mark.parametrize(
    ("rows", "rank"),
    [
        ([[x, 7, 2 * x, x * x] for x in range(100_000, 100_050)], 2),
        ([[1, 5, 3, 0, 9], [2, 2, 8, 1, 1], [0, 4, 4, 4, 7]], 2),
        ([[1, 2]] * 3, 0),
        ([[1, 2]], 0),
        ([], 0),
    ],
)
def test_drops_zero_variance_components(spark, rows, rank):
    vectors_df = make_vectors_df(spark, rows, "long")
    model = whitening.fit_whitening(vectors_df)
    assert (model.n_rows, len(model.components)) == (len(rows), rank)
    assert model.sums == tuple(map(sum, zip(*rows)))
    whitened_df = whitening.whiten(vectors_df, model, n_components=8)
    assert [len(row.whitened) for row in whitened_df.collect()] == [rank] * len(rows)
    assert whitening.identity_error(whitened_df) < 1e-6


def test_invalid_vectors_are_excluded_from_fit_and_map_to_null(spark):
    valid = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]] * 2
    invalid = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, valid + invalid), "vector", "whitened", "pos", "col"
    )
    model = whitening.fit_whitening(vectors_df)
    assert model.n_rows == 8 and model.variances == pytest.approx([0.5, 0.5])
    whitened_df = whitening.whiten(vectors_df, model)
    assert whitened_df.columns == vectors_df.columns
    values = [value for _, value in collect_records(whitened_df, "vec_id", "whitened")]
    assert np.linalg.norm(values[:8], axis=1) == pytest.approx([math.sqrt(2)] * 8)
    assert values[8:] == [None] * len(invalid)


def test_identity_error_uses_centred_rows(spark):
    vectors_df = make_vectors_df(
        spark, [[12.0, 1.0], [8.0, 1.0], [12.0, -1.0], [8.0, -1.0]]
    )
    assert whitening.identity_error(vectors_df, "embedding") == pytest.approx(3)


def test_query_matches_eigendecomposition(spark, medium):
    table = pq.read_table(f"{medium}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(int) + 100_000
    )
    n = len(quantized)
    centred = quantized - quantized.mean(axis=0)
    variances, axes = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    expected = centred @ axes[:, :8] / np.sqrt(variances[:8])

    result = to_pandas(queries.whitened_embeddings(spark, medium))
    result = result.sort_values(["vec_id", "component"])
    whitened = result.whitened.to_numpy().reshape(n, 8)
    np.testing.assert_allclose(
        whitened, expected * np.sign(expected[0] * whitened[0]), atol=1e-9
    )
    np.testing.assert_allclose(
        result.explained[:8], variances[:8] / variances.sum(), rtol=1e-12
    )
    deviations = np.square(n * quantized - quantized.sum(axis=0)).sum(axis=1).repeat(8)
    assert result.deviation.tolist() == deviations.tolist()
    assert result.wide_deviation.tolist() == list(map(str, deviations))
    assert set(result.n) == {n} and result.component[:8].tolist() == list(range(1, 9))
    assert result.identity_error.nunique() == 1 and result.identity_error.max() < 1e-12


@pytest.mark.parametrize(
    ("vectors", "deviations"),
    [([], []), ([None, [math.nan]], []), ([[3e38], [-3e38], None], [None, None])],
)
def test_query_handles_empty_tables_and_extreme_values(
    spark, tmp_path, vectors, deviations
):
    columns = [
        pa.array(range(len(vectors)), pa.int64()),
        pa.array(vectors, pa.list_(pa.float32())),
    ]
    pq.write_table(
        pa.table(columns, ["vec_id", "embedding"]), tmp_path / "embeddings.parquet"
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert [row.deviation for row in result_df.collect()] == deviations
