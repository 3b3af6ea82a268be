import re
from collections import Counter
from functools import cache
from itertools import combinations
from random import Random

import numpy as np
import pytest

from footfall.llm.covariance import consistency_factor, robust_estimates
from footfall.llm.quality_rules import NOISE, drop_outliers, evaluate_documents
from footfall.llm.queries import rule_verdicts
from footfall.llm.text_statistics import text_statistics
from footfall.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import (
    assert_rows,
    get_physical_plan,
    read_table,
    collect_sorted_rows,
)


def base_statistics(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def compute_feature_vector(text):
    words = text.split()
    characters = text.replace(" ", "")
    patterns = (r"[#*$%&|<>]", "[A-Z]", "[^a-zA-Z]")
    ratios = [
        len(re.findall(pattern, characters)) / len(characters) for pattern in patterns
    ]
    lexical_diversity = np.log(len(set(words))) / np.log(len(words))
    return [np.log(len(characters) / len(words)), *np.sqrt(ratios), lexical_diversity]


def brute_force_min_cov_det(points, noise):
    """Return the mean and precision of the 60% subset with the minimum covariance determinant."""
    subsets = np.array(list(combinations(points, -(-3 * len(points) // 5))))
    centred = subsets - subsets.mean(axis=1, keepdims=True)
    covariances = (
        centred.mT @ centred / subsets.shape[1] * consistency_factor(len(noise), 0.6)
    )
    covariances += np.diag(np.square(noise))
    best = np.linalg.det(covariances).argmin()
    return subsets[best].mean(axis=0), np.linalg.inv(covariances[best])


def test_outlier_detection_matches_brute_force_min_cov_det(spark, tmp_path):
    cohort_keys = [("en", "a")] * 14 + [("en", None)] * 2 + [("de", "a")] * 3
    docs = [
        (n, (prose if n % 6 else junk)(n, 40 + 9 * n), *key)
        for n, key in enumerate(cohort_keys)
    ]

    @cache
    def fit_cohort(*cohort):
        points = [
            compute_feature_vector(text)
            for _, text, *key in docs
            if tuple(key[: len(cohort)]) == cohort
        ]
        estimate = brute_force_min_cov_det(points, list(NOISE.values()))
        weight = len(points) ** 2 / (len(points) ** 2 + 100)
        parent_estimate = fit_cohort(*cohort[:-1]) if cohort else estimate
        return [
            weight * a + (1 - weight) * b for a, b in zip(estimate, parent_estimate)
        ]

    expected = []
    for id, text, *cohort in docs:
        centre, precision = fit_cohort(*cohort)
        offset = compute_feature_vector(text) - centre
        distance = float(np.sqrt(offset @ precision @ offset))
        expected.append((id, distance, distance <= 10))
    assert [id for id, _, kept in expected if not kept] == [0, 6, 12, 18]
    result = rule_verdicts(spark, write_corpus(tmp_path, documents=docs))
    assert_rows(result.select("doc_id", "distance", "kept"), expected, tolerance=1e-7)


def test_shrinkage_decreases_smoothly_with_source_size(spark):
    docs = [(None, prose(n, 60), "en", "articles") for n in range(500)]
    sizes = [2, 10, *range(27, 34)]
    docs += [
        (n, junk(3 * n, 60), "en", f"{size:02}") for size in sizes for n in range(size)
    ]
    evaluated_df = evaluate_documents(table(spark, docs)).where("doc_id = 0")
    distances = [
        distance
        for _, distance in collect_sorted_rows(evaluated_df, "source", "distance")
    ]
    assert distances[0] > distances[1] > 10 > distances[2]
    assert abs(np.diff(distances[2:])).max() < 0.05 * (distances[0] - distances[-1])


def test_base_statistics_match_reference_implementation(spark, tmp_path):
    rng = Random(2)
    repetitive_texts = [
        " ".join(rng.choices(["a", "b\n"], k=rng.randint(1, 60))) for _ in range(99)
    ]
    boundary_texts = [f"{prose(1, 15)} {prose(2, n)} {prose(1, 15)}" for n in (69, 70)]
    long_text = f"{prose(3, 60_000)} {prose(3, 500)}"
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *repetitive_texts,
        *boundary_texts,
        prose(4, 19),
        prose(4, 20),
        long_text,
    ]
    data_dir = write_corpus(tmp_path, documents=[(None, text) for text in texts])
    result = rule_verdicts(spark, data_dir)
    assert_rows(result.drop("doc_id", "kept", "distance"), map(base_statistics, texts))
    assert result.where("base_failed AND kept").isEmpty()
    for df in (result, table(spark, []).select(text_statistics("text"))):
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(df))


def test_estimate_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([5, 0, -5], covariance, 6000)
    contaminated = np.concatenate(
        [inliers[:4000], rng.normal([9, -4, -5], 0.3, (2000, 3))]
    )
    cohorts = {1: inliers, 2: contaminated, 3: np.ones((50, 3)), 4: inliers[:9]}
    rows = [
        (cohort, point)
        for cohort, points in cohorts.items()
        for point in points.tolist()
    ]
    points = create_literal_df(spark, rows, "cohort bigint, point array<double>")
    estimates = dict(robust_estimates(points, [0.01] * 3).drop("n").collect())

    centre, precision = brute_force_min_cov_det(cohorts[4], [0.01] * 3)
    assert estimates[4].centre == pytest.approx(centre)
    assert estimates[4].precision == pytest.approx(precision.ravel())
    for cohort in (1, 2):
        assert estimates[cohort].centre == pytest.approx([5, 0, -5], abs=0.15)
    estimated_covariance = np.linalg.inv(np.reshape(estimates[1].precision, (3, 3)))
    assert estimated_covariance == pytest.approx(covariance, rel=0.2, abs=0.2)
    assert estimates[1].log_determinant == pytest.approx(
        np.log(np.linalg.det(estimated_covariance))
    )
    assert estimates[3].precision == pytest.approx(np.eye(3).ravel() * 10**4, abs=1e-3)


def test_concentration_step_refits_on_exact_nearest_points_in_large_cohort(
    spark, monkeypatch
):
    monkeypatch.setattr("footfall.llm.covariance._LEAST_GAIN", float("inf"))
    samples = np.random.default_rng(3).normal(size=(20_001, 2)) * [1, 3]
    rows = [(1, point) for point in samples.tolist()]
    points = create_literal_df(spark, rows, "cohort bigint, point array<double>")
    estimate = robust_estimates(points, [0.04] * 2, starts=1).first().estimate

    medians = np.median(np.rint(samples / 0.01), axis=0) * 0.01
    nearest = samples[np.argsort(((samples - medians) ** 2).sum(axis=1))[:12_001]]
    covariance = np.cov(nearest.T, bias=True) * consistency_factor(
        2, 0.6
    ) + 0.04**2 * np.eye(2)
    assert estimate.centre == pytest.approx(nearest.mean(axis=0), abs=1e-12)
    assert estimate.precision == pytest.approx(
        np.linalg.inv(covariance).ravel(), rel=1e-9
    )


def test_detects_outliers_per_source_with_language_fallback(spark):
    docs = [(n, prose(n, 100), "en", "articles") for n in range(90)]
    docs += [(100 + n, junk(3 * n, 100), "en", None) for n in range(30)]
    docs += [(200, prose(200, 100), "en", "rare"), (201, prose(201, 100), None, None)]
    outliers = [(300 + n, junk(300 + n, 100), "en", "articles") for n in range(3)]
    outliers += [
        (310, prose(310, 100), "en", None),
        (311, junk(311, 100), "en", "rare"),
    ]
    duplicates = outliers[:1] * 500
    input_df = with_conflicting_columns(
        table(spark, docs + outliers + duplicates), "kept point cohort n text_hash"
    )
    filtered_df = drop_outliers(input_df)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (id, "mine") for id, *_ in docs
    ]


def test_rejects_low_quality_and_keeps_high_quality_documents(spark, corpus_data):
    quality = {
        row["doc_id"]: row["quality"] for row in read_table(corpus_data, "labels")
    }
    results = collect_sorted_rows(
        rule_verdicts(spark, corpus_data).where("NOT base_failed"), "doc_id", "kept"
    )
    confusion_matrix = Counter(
        (quality[id], kept) for id, kept in results if id in quality
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_handles_tiny_corpora_and_max_distance_is_inclusive(spark, no_corpus):
    docs = table(spark, [(1, prose(1, 50)), (2, junk(2, 50)), (3, prose(3, 50))])
    assert collect_sorted_rows(evaluate_documents(docs), "doc_id", "kept") == [
        (1, True),
        (2, False),
        (3, True),
    ]
    single_doc_df = evaluate_documents(docs.where("doc_id = 1"), max_distance=0.0)
    assert collect_sorted_rows(single_doc_df, "distance", "kept") == [(0.0, True)]
    assert rule_verdicts(spark, no_corpus).collect() == []
