from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from footfall.llm.queries import compressed_vectors
from footfall.llm.slice_search import SlicedCodebook
from footfall.llm.vector_codes import (
    Codebooks,
    train_codebooks,
    with_codes,
    with_decoded,
)
from footfall.llm.vectors import quantize_embeddings, filter_valid_vectors
from tests.llm.corpora import (
    EDGE_CASE_VECTORS,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, read_table


def all_distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def compute_expected_codes(rows):
    ids, vectors, labels = zip(*sorted(rows))
    subspaces = np.split(np.floor(1024 * np.array(vectors)).astype(np.int64), 4, axis=1)
    codebooks = [subvectors[:256].copy() for subvectors in subspaces]
    for subvectors, entries in [*zip(subspaces, codebooks)] * 4:
        nearest = all_distances(subvectors, entries).argmin(axis=1)
        for index in set(nearest):
            entries[index] = (
                subvectors[nearest == index].sum(axis=0) // (nearest == index).sum()
            )

    distances = np.array(list(map(all_distances, subspaces, codebooks)))
    codes = [bytes(indices).hex() for indices in distances.argmin(axis=2).T.tolist()]
    errors = distances.min(axis=2).sum(axis=0).tolist()
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode()).hexdigest()
    return [
        (*row, error_by_label[label], digest)
        for *row, label in zip(ids, codes, errors, labels)
    ]


@pytest.mark.parametrize("n_rows", [9, 500])
def test_codes_match_brute_force_product_quantization(
    spark, corpus_data, tmp_path, n_rows
):
    rows = [tuple(row.values()) for row in read_table(corpus_data, "embeddings")][
        :n_rows
    ]
    rows += [
        (id, rows[0][1], None) for id in (*range(-9, 0), *range(1000, 1000 + n_rows))
    ]
    invalid_rows = [(-100, vector and vector * 8, 1) for vector in EDGE_CASE_VECTORS]
    result = compressed_vectors(
        spark, write_corpus(tmp_path, embeddings=rows + invalid_rows)
    )
    assert_rows(result, compute_expected_codes(rows))


@pytest.mark.parametrize("spread", [1, 3, 200, 10**8])
def test_range_and_nearest_neighbour_search_are_exact_with_ties_and_outliers(spread):
    rng = np.random.default_rng(spread)
    for n_entries, dimensions in [(1, 3), (2, 0), (63, 1), (64, 2), (65, 5), (256, 16)]:
        entries = rng.integers(-spread, spread, (n_entries, dimensions))
        points = rng.integers(-spread, spread, (200, dimensions))
        points[:5] += 1000
        codebook = SlicedCodebook(entries)
        radii = rng.integers(0, 2 * spread, len(points))
        in_cube = (
            abs(points[:, None] - entries).max(axis=2, initial=0) <= radii[:, None]
        )
        assert (codebook.members(codebook.within(points, radii)) == in_cube).all()

        indices, distances = codebook.nearest(points)
        assert (indices == all_distances(points, entries).argmin(axis=1)).all()
        assert (distances == all_distances(points, entries).min(axis=1)).all()


def test_reconstruction_error_is_exact_and_codebooks_are_partition_independent(spark):
    vectors = np.random.default_rng(2).normal(size=(90, 8)).tolist()
    df = table(
        spark, [(n % 7 or None, v) for n, v in enumerate(vectors * 2)], "embeddings"
    )
    df = quantize_embeddings(
        filter_valid_vectors(with_conflicting_columns(df, "code error decoded row")),
        100,
    )
    codebooks = train_codebooks(df, n_parts=3, size=16)
    assert (
        train_codebooks(df.repartition(3), 3, 16).entries == codebooks.entries
    ).all()

    invalid_df = quantize_embeddings(
        table(spark, [(0, vector) for vector in EDGE_CASE_VECTORS], "embeddings"), 100
    )
    encoded_df = with_codes(
        df.unionByName(invalid_df, allowMissingColumns=True), codebooks
    )
    for row in with_decoded(encoded_df, codebooks).collect():
        if row.vec_id == 0:
            assert row.code is row.error is row.decoded is None
        else:
            assert (len(row.code), row.row) == (3, "mine")
            assert np.square(np.subtract(row.embedding, row.decoded)).sum() == row.error


def test_encode_raises_on_distance_overflow():
    with pytest.raises(OverflowError):
        Codebooks(np.zeros((1, 4), np.int64), 2).encode(np.full((1, 4), -(2**63)))


def test_empty_or_invalid_input_returns_no_codes(spark, no_corpus, tmp_path):
    invalid_corpus = write_corpus(tmp_path, embeddings=[(1, None), (2, [None])])
    for data_dir in (no_corpus, invalid_corpus):
        assert compressed_vectors(spark, data_dir).collect() == []
