import numpy as np
import pytest

from footfall.llm.eigenvectors import eigenpairs
from footfall.llm.queries import whitened_components
from footfall.llm.vectors import filter_valid_vectors
from footfall.llm.whitening import fit_whitening, identity_error, with_whitened
from tests.llm.corpora import (
    EDGE_CASE_VECTORS,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import read_table, collect_sorted_rows

SPECTRA = {
    "apart": np.arange(1.0, 65),
    "all equal": np.ones(20),
    "clustered": np.r_[1 + 1e-9 * np.arange(5), 2, 2, 2, 3, 3 + 1e-6, 3 + 1e-12, 9],
    "fading": 10 ** -np.arange(0, 30, 0.5),
    "low rank": np.r_[np.zeros(60), 1, 2, 3],
    "beyond single precision": np.arange(1.0, 9) * 1e60,
    "dense": np.random.default_rng(0).random(512),
}


def make_matrix_with_spectrum(eigenvalues):
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


@pytest.mark.parametrize("name", SPECTRA)
def test_refined_eigenvectors_have_double_precision(name):
    expected = np.sort(SPECTRA[name])[::-1]
    matrix, _ = make_matrix_with_spectrum(expected)
    values, vectors = eigenpairs(matrix)
    assert abs(values - expected).max() < 1e-14 * expected[0]
    assert abs(matrix @ vectors - vectors * values).max() < 1e-14 * expected[0]
    assert abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_resolves_eigenvectors_when_eigenvalue_gaps_are_below_single_precision():
    matrix, basis = make_matrix_with_spectrum(np.array([5, 1 + 2e-9, 1 + 1e-9, 1, 0.5]))
    float32_vectors = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1]
    assert abs(abs(basis.T @ float32_vectors) - np.eye(5)).max() > 0.1
    assert abs(abs(basis.T @ eigenpairs(matrix)[1]) - np.eye(5)).max() < 1e-5


def test_components_match_numpy_eigendecomposition(spark, corpus_data, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table(corpus_data, "embeddings")
    ]
    rows += [(1000 + n, rows[0][1]) for n in range(300)]
    invalid_rows = [(2000, vector and vector * 8) for vector in EDGE_CASE_VECTORS]
    result = whitened_components(
        spark, write_corpus(tmp_path, embeddings=rows + invalid_rows)
    )
    actual = result.orderBy("vec_id", "component").toArrow().to_pydict()

    quantized = np.floor(256 * np.array([vector for _, vector in sorted(rows)])).astype(
        np.int64
    )
    distinct = np.unique(quantized, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (quantized - sums / n) @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    whitened = np.reshape(actual["whitened"], (-1, 4))
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-10
    )
    assert actual["component"] == [1, 2, 3, 4] * len(rows) and set(actual["n"]) == {n}
    assert (
        actual["deviation"][::4] == ((n * quantized - sums) ** 2).sum(axis=1).tolist()
    )
    assert actual["explained"][:4] == pytest.approx(
        variances[:-5:-1] / variances.sum(), rel=1e-12
    )
    assert 0 < min(actual["identity_error"]) == max(actual["identity_error"]) < 1e-12


def test_whitens_equal_variances_with_large_mean_and_nulls_invalid_vectors(spark):
    points = 2.0**20 + np.concatenate([np.eye(8), -np.eye(8)])
    vectors = [*points.tolist() * 2, *EDGE_CASE_VECTORS]
    df = table(spark, [(None, vector) for vector in vectors], "embeddings")
    df = with_conflicting_columns(df, "whitened size count place entry")
    valid_df = filter_valid_vectors(df)
    model = fit_whitening(valid_df)
    assert model.variances == pytest.approx([1 / 8] * 8, rel=1e-14)
    assert identity_error(valid_df, model) < 1e-14
    whitened = [row.whitened for row in with_whitened(df, model).collect()]
    assert [vector is None for vector in whitened] == [False] * 32 + [True] * len(
        EDGE_CASE_VECTORS
    )


def test_drops_zero_variance_components(spark, tmp_path, no_corpus):
    assert whitened_components(spark, no_corpus).collect() == []
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0])]
    assert (
        whitened_components(spark, write_corpus(tmp_path, embeddings=rows)).collect()
        == []
    )
    rows.append((3, [0.5, 1e9]))
    result = whitened_components(spark, write_corpus(tmp_path, embeddings=rows))
    assert collect_sorted_rows(result, "vec_id", "component", "n", "deviation") == [
        (id, 1, 2, None) for id in (1, 2, 3)
    ]
