"""Tests for whitening against a full eigendecomposition, and for the eigensolver on numerically difficult spectra."""

import math

import numpy as np
import pytest

from tests.llm.corpus import table
from tests.llm.test_embeddings import VECTOR_SCHEMA
from wattledger.llm.subspace import SolverOptions, compute_top_eigenpairs
from wattledger.llm.whitening import fit_whitener

SPECTRA = {
    "nearly flat": np.linspace(65, 58, 200),
    "power law": 1 / np.arange(1, 201) ** 2,
    "one huge outlier": [1e10, *np.linspace(2, 1, 199)],
    "flat with constant dimensions": [*np.linspace(65, 58, 150), *[0] * 50],
    "a tie beyond the block": [*[1] * 60, *np.linspace(0.9, 0, 140)],
    "all equal": [3] * 200,
    "low rank": [5, 4, 1e-6, *[0] * 197],
    "rank just beyond the block": [*np.linspace(2, 1, 41), *[0] * 159],
    "zero": [0] * 200,
    "fewer dimensions than components": [3, 2, 1],
    "tiny": np.linspace(2e-40, 1e-40, 200),
}


def make_matrix_with_spectrum(spectrum):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=2 * (len(spectrum),))).Q
    return basis * spectrum @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_top_eigenpairs_are_accurate_to_double_precision(name):
    spectrum = np.array(SPECTRA[name], float)
    matrix = make_matrix_with_spectrum(spectrum)
    expected = spectrum[:16][spectrum[:16] > 0]
    eigenvalues, eigenvectors, _ = compute_top_eigenpairs(
        matrix.__matmul__, len(matrix), 16
    )
    assert eigenvalues == pytest.approx(expected, rel=1e-12, abs=1e-15 * spectrum[0])
    assert (
        abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max(initial=0)
        <= 1e-12 * spectrum[0]
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(expected)), abs=1e-12
    )


def test_polynomial_filter_reduces_passes_and_non_convergence_raises():
    matrix = make_matrix_with_spectrum(SPECTRA["nearly flat"])
    solver_options = SolverOptions(), SolverOptions(max_degree=1, max_cycles=5000)
    filtered_passes, shifted_passes = (
        compute_top_eigenpairs(matrix.__matmul__, 200, 16, options).passes
        for options in solver_options
    )
    unfiltered_passes = math.log(SolverOptions().tolerance) / math.log(
        SPECTRA["nearly flat"][40] / SPECTRA["nearly flat"][15]
    )
    assert filtered_passes < 70 < shifted_passes < unfiltered_passes / 10
    with pytest.raises(ArithmeticError, match="not certified"):
        compute_top_eigenpairs(matrix.__matmul__, 200, 16, SolverOptions(max_cycles=2))


@pytest.mark.parametrize("collected_bytes", [0, 1 << 20])
def test_fit_deduplicates_skips_invalid_vectors_and_keeps_precision_with_large_offset(
    spark, monkeypatch, collected_bytes
):
    monkeypatch.setattr("wattledger.llm.whitening._COLLECTED_BYTES", collected_bytes)
    base_vectors = np.rint(
        np.random.default_rng(0).normal(size=(300, 40)) * 1000 / np.arange(1, 41)
    )
    offset_vectors = (base_vectors + 1e12).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0] * 5000,
        *(
            [invalid_value] + [1.0] * 39
            for invalid_value in (None, math.nan, math.inf, 1e300)
        ),
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [
            *enumerate([*offset_vectors, *invalid_vectors]),
            *150 * [(None, offset_vectors[0])],
        ],
    )
    whitener = fit_whitener(vectors_df, components=4)

    centred = base_vectors - base_vectors.mean(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / 300)
    )
    principal_axes = eigenvectors[:, :4] * np.sign(
        eigenvectors[abs(eigenvectors).argmax(axis=0), range(40)][:4]
    )
    assert whitener.count == 300 and whitener.identity_error < 1e-12
    assert whitener.explained == pytest.approx(
        eigenvalues[:4] / eigenvalues.sum(), rel=1e-12
    )
    whitened = dict(vectors_df.select("vec_id", whitener.whiten("embedding")).collect())
    assert np.array([whitened[n] for n in range(300)]) == pytest.approx(
        centred @ principal_axes / np.sqrt(eigenvalues[:4]), abs=1e-10
    )
    assert whitened[None] == pytest.approx(whitened[0])
    assert [whitened[300 + n] for n in range(len(invalid_vectors))] == [None] * len(
        invalid_vectors
    )


@pytest.mark.parametrize(
    ("vectors", "whitened"),
    [
        ([], []),
        ([None], [None]),
        (2 * [[1.0, 2.0]], [[], []]),
        ([[0.0, 5.0], [4.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_component_count_is_capped_at_covariance_rank(spark, vectors, whitened):
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors))
    actual = sorted(
        vectors_df.select(
            "vec_id", fit_whitener(vectors_df).whiten("embedding")
        ).collect()
    )
    assert [vector for _, vector in actual] == [
        vector and pytest.approx(vector) for vector in whitened
    ]
