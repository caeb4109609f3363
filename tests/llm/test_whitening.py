"""Tests comparing whitening and its eigensolver against a dense eigendecomposition."""

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm.feast import (
    EigenvalueCounter,
    Interval,
    compute_eigenpairs,
    slice_spectrum,
)
from leadloom.llm.plans import build_whitening_report
from leadloom.llm.whitening import (
    fit_whitening,
    identity_error,
    with_exact_deviation,
    with_whitened,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows

SPECTRA = {
    "crowded": np.linspace(58, 68, 64),
    "outliers": np.append([4000, 105], np.linspace(58, 68, 62)),
    "graded": 0.7 ** np.arange(64),
    "repeated": np.repeat([9.0, 5, 5 + 1e-12, 2, 0], [3, 20, 1, 30, 10]),
    "single": np.array([3.0]),
}


def with_spectrum(values):
    basis, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(values), len(values)))
    )
    matrix = basis * values @ basis.T
    return (matrix + matrix.T) / 2


def make_vectors_df(
    spark, vectors, element_type=pa.float64(), column="embedding", ids=None
):
    ids = pa.array(ids or range(len(vectors)), pa.int64())
    return spark.createDataFrame(
        pa.table({"vec_id": ids, column: pa.array(vectors, pa.list_(element_type))})
    )


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("turned", [with_spectrum, np.diag])
def test_spectrum_slices_contain_leading_eigenpairs(name, turned):
    matrix = turned(SPECTRA[name])
    expected = np.sort(SPECTRA[name])[::-1]
    eigenpairs = [
        compute_eigenpairs(matrix, interval) for interval in slice_spectrum(matrix, 32)
    ]
    eigenvalues = np.concatenate([pair[0] for pair in eigenpairs])
    basis = np.hstack([pair[1] for pair in eigenpairs])
    assert len(eigenvalues) >= min(32, len(expected))
    np.testing.assert_allclose(
        eigenvalues, expected[: len(eigenvalues)], atol=1e-12 * expected[0]
    )
    np.testing.assert_allclose(
        matrix @ basis, basis * eigenvalues, atol=1e-12 * expected[0]
    )
    np.testing.assert_allclose(basis.T @ basis, np.eye(len(eigenvalues)), atol=1e-8)


def test_subspace_size_is_bounded_and_missing_eigenvalue_raises():
    matrix = with_spectrum(SPECTRA["outliers"])
    assert max(interval.width for interval in slice_spectrum(matrix, 32)) <= 16
    assert EigenvalueCounter(matrix).above([0, 63, 70, 200, 5000]).tolist() == [
        64,
        33,
        2,
        1,
        0,
    ]
    with pytest.raises(ArithmeticError):
        compute_eigenpairs(matrix, Interval(63, 70, above=2, count=31, width=8))


def test_whitening_with_large_offset_matches_centred_reference(spark):
    rng = np.random.default_rng(1)
    points = (
        np.floor(
            rng.standard_normal((700, 40)) @ rng.standard_normal((40, 40)) * 8
        ).astype(int)
        + 10**6
    )
    report_df = build_whitening_report(
        make_vectors_df(spark, points.tolist(), pa.int64(), "vector").repartition(5)
    )
    table = report_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(700, 32) for name in table.column_names
    }

    centred = points - points.mean(axis=0)
    variances, basis = np.linalg.eigh(centred.T @ centred / 700)
    expected = (centred @ basis / np.sqrt(variances))[:, ::-1][:, :32]
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        atol=1e-8,
    )
    np.testing.assert_allclose(
        actual["explained"][0], variances[::-1][:32] / variances.sum()
    )
    assert (
        actual["deviation"][:, 0].tolist()
        == ((700 * points - points.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert (
        actual["component"][0].tolist() == list(range(1, 33))
        and (actual["n"] == 700).all()
    )
    assert actual["identity_error"].max() < 1e-10


def test_model_whitens_unseen_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((8000, 6)) @ rng.standard_normal((6, 6))
    model = fit_whitening(make_vectors_df(spark, points[:4000].tolist()), 4)
    test_df = make_vectors_df(spark, points[4000:].tolist())
    assert (
        identity_error(with_whitened(test_df, model))
        < 0.1
        < identity_error(test_df, "embedding")
    )


def test_handles_invalid_and_degenerate_vectors(spark):
    valid_vectors = [[1.0, 2, 3], [1.0, 2, 3], [2.0, 4, 6], []]
    invalid_vectors = [None, [1.0, None, 1], [float("nan"), 0, 0], [float("inf"), 0, 0]]
    vectors_df = with_conflicting_columns(
        make_vectors_df(
            spark, valid_vectors + invalid_vectors, ids=[1, 1, None, 2, 3, 4, 5, 6]
        ),
        "whitened",
        "vector",
        "entry",
    )
    result_df = with_whitened(vectors_df, fit_whitening(vectors_df, 3))
    assert [len(row.whitened) for row in result_df.collect()] == [
        1
    ] * 4 and identity_error(result_df) < 1e-12
    assert collect_sorted_rows(result_df, "vec_id", "vector") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
        (2, "mine"),
    ]
    for zero_variance_vectors in ([], [[]], [[0.1, 0.7]] * 3):
        assert (
            fit_whitening(
                make_vectors_df(spark, zero_variance_vectors), 2
            ).variances.size
            == 0
        )
    for too_few_vectors in ([], [[1, 2]]):
        assert build_whitening_report(
            make_vectors_df(spark, too_few_vectors, pa.int64(), "vector")
        ).isEmpty()
    overflow_df = make_vectors_df(spark, [[2**40], [-(2**40)]], pa.int64())
    assert collect_sorted_rows(
        with_exact_deviation(overflow_df, "embedding"), "deviation"
    ) == [(None,), (None,)]
