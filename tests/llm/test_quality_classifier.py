from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import quality_classifier
from footfall.llm.quality_classifier import (
    NeighbourModel,
    train_neighbour_model,
    with_quality_score,
)
from footfall.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import read_table, collect_sorted_rows


def test_predicts_held_out_labels(spark, corpus_data):
    quality = {
        row["doc_id"]: row["quality"] for row in read_table(corpus_data, "labels")
    }
    rows = [row for row in quality_scores(spark, corpus_data).collect() if row.held_out]
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        correct = [
            row.predicted == label for row in rows if quality.get(row.doc_id) == label
        ]
        assert sum(correct) > 0.9 * len(correct)


def test_scores_match_reference_svd_and_brute_force_knn(spark, tmp_path):
    texts = [f"{prose(n, 90 - n)} {junk(n, n + 1)}" for n in range(90)]
    labels = {id: int(id + 25 * (id % 3) < 70) for id in range(90)}
    train_ids = [id for id in labels if crc32(str(id).encode()) % 4 != 2]

    tfidf = quality_classifier._term_frequencies(pa.array(texts)).astype(float)
    tfidf *= np.log1p(
        (len(train_ids) + 1) / (np.count_nonzero(tfidf[train_ids], axis=0) + 1)
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    latent = tfidf @ np.linalg.svd(tfidf[train_ids], full_matrices=False).Vh[:48].T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    nearest = [
        sorted((latent[id] @ query, labels[id]) for id in train_ids)[-7:]
        for query in latent
    ]
    expected = [
        sum(c * label for c, label in top_k) / sum(c for c, _ in top_k)
        for top_k in nearest
    ]

    data_dir = write_corpus(tmp_path, documents=enumerate(texts), labels=labels.items())
    scores = [
        score
        for _, score in collect_sorted_rows(
            quality_scores(spark, data_dir), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(expected, abs=1e-3)


def test_blockwise_voting_matches_brute_force_knn(monkeypatch):
    monkeypatch.setattr(quality_classifier, "_PRODUCTS_PER_BLOCK", 700)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(140, 6))
    vectors, queries = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [100]
    )
    labels = rng.integers(0, 2, 100).astype(float)
    nearest = [
        sorted(zip(vectors @ query, labels), reverse=True)[:5] for query in queries
    ]
    expected = [
        sum(c * label for c, label in top_k) / sum(c for c, _ in top_k)
        for top_k in nearest
    ]
    assert NeighbourModel(np.eye(6), vectors, labels).vote(queries, 5) == pytest.approx(
        expected
    )


def test_vote_includes_all_neighbours_tied_at_rank_k():
    model = NeighbourModel(
        np.eye(2), np.array([[1.0, 0]] * 4), np.array([1.0, 0, 0, 0])
    )
    assert model.vote(np.array([[1.0, 0], [-1.0, 0]]), 1).tolist() == [0.25, 0]


def test_scores_edge_cases_after_training_on_bounded_sample_of_dirty_labels(spark):
    docs = [(n, prose(n, 60) if n % 2 else junk(n, 60)) for n in range(200)]
    labels = [*((n, n % 2) for n in range(300)), (1, 1), (3, None), (None, 0)]
    model = train_neighbour_model(
        table(spark, [*docs, *docs, (None, "no id")]),
        table(spark, labels, "labels"),
        120,
    )
    assert len(model.labels) == 120

    mostly_junk = f"{prose(900, 500)} {junk(901, 100_000)}"
    texts = [prose(902, 100_000), mostly_junk, *EDGE_CASE_TEXTS * 2]
    scored_df = with_quality_score(
        with_conflicting_columns(table(spark, enumerate(texts)), "score label"), model
    )
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert scores[:2] == pytest.approx([1, 0])
    assert scores[2 : 2 + len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[2 + len(EDGE_CASE_TEXTS) :], abs=1e-5
    )
    assert all(
        0 <= score <= bool(split_words(text)) for text, score in zip(texts, scores)
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path, no_corpus):
    ids = [id for id in range(40) if crc32(str(id).encode()) % 4 == 2]
    tables = {
        "documents": [(id, prose(id, 50)) for id in ids],
        "labels": [(id, 1) for id in ids],
    }
    result = quality_scores(spark, write_corpus(tmp_path, **tables))
    assert collect_sorted_rows(result) == [(id, True, 0.0, 0) for id in ids]
    assert quality_scores(spark, no_corpus).collect() == []
