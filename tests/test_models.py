"""Evaluate the models on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from math import log

import numpy as np
import pytest

from footfall.plans import predictions
from footfall.plans.predictions import CUTOFF
from footfall.plans.timeouts import learn_session_timeout
from footfall.sources.tables import FolderTable
from tests import brute_force
from tests.support import (
    assert_rows,
    make_event,
    read_table,
    collect_sorted_rows,
    write_dataset,
)


def area_under_roc(labels_and_scores):
    positive, negative = (
        np.array([score for label, score in labels_and_scores if label == target_label])
        for target_label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def weighted_densities(x, components):
    return [
        weight / sd * np.exp(-(((x - mean) / sd) ** 2) / 2)
        for weight, mean, sd in components
    ]


def read_output_table(spark, folder, name):
    return FolderTable(spark, f"{folder}/{name}").read()


@pytest.mark.parametrize("dataset", ["shop_data", "odd_data"])
def test_timeout_model_matches_em_fit_on_individual_gaps(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    log_gaps = np.log(
        [
            (later - earlier).total_seconds()
            for timeline in brute_force.load_customer_timelines(data_dir).values()
            for earlier, later in pairwise(
                sorted({row["timestamp"] for row in timeline})
            )
        ]
    )
    components = [(0.5, log(60), 1.0), (0.5, log(86_400), 1.0)]
    for _ in range(30):
        densities = weighted_densities(log_gaps, components)
        components = []
        for responsibilities in densities / sum(densities):
            mean = np.average(log_gaps, weights=responsibilities)
            sd = np.average((log_gaps - mean) ** 2, weights=responsibilities) ** 0.5
            components.append((responsibilities.mean(), mean, max(sd, 0.01)))

    ((gap_count, *fitted_params, timeout),) = collect_sorted_rows(
        learn_session_timeout(spark, data_dir)
    )
    assert gap_count == len(log_gaps)
    assert fitted_params == pytest.approx(
        [*components[0], *components[1][1:]], rel=1e-9
    )

    grid = np.linspace(components[0][1], components[1][1], 10**6)
    short_density, long_density = weighted_densities(grid, components)
    crossings = grid[np.flatnonzero(np.diff(short_density > long_density))]
    expected = (
        pytest.approx(np.exp(crossings[0]) / 60, rel=1e-4)
        if len(crossings) == 1
        else None
    )
    assert timeout == expected


@pytest.mark.parametrize(
    ("times", "gaps"), [([], 0), (["10:00", "10:01", "10:01", "10:02"], 2)]
)
def test_timeout_is_null_with_fewer_than_two_distinct_gaps(
    spark, tmp_path, times, gaps
):
    events = [make_event(event_id, 1, time) for event_id, time in enumerate(times)]
    result = learn_session_timeout(spark, write_dataset(tmp_path, shop_events=events))
    assert collect_sorted_rows(result) == [(gaps, *[None] * 6)]


def test_order_scores_cover_held_out_sessions(spark, data_dir, shop_data, tmp_path):
    rows = collect_sorted_rows(
        predictions.predict_session_order(spark, data_dir, str(tmp_path))
    )
    assert [row[:3] for row in rows] == sorted(
        (customer, session_id, any(map(brute_force.is_order, session)))
        for customer, sessions in brute_force.sessions_by_customer(data_dir).items()
        for session_id, session in enumerate(sessions, 1)
        if session[0]["timestamp"] >= CUTOFF and not brute_force.is_order(session[0])
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    if data_dir == shop_data:
        auc = area_under_roc([row[2:] for row in rows])
        assert auc > 0.7
        metrics = read_output_table(spark, tmp_path, "order_model_quality").first()
        assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


def test_order_score_ignores_data_after_first_event(spark, odd_data, tmp_path):
    events = read_table(odd_data, "shop_events")
    train_events = [
        row for row in events if row["timestamp"] and row["timestamp"] < CUTOFF
    ]
    first_event = make_event(10**6, 999, "2025-03-20T10:00")
    order = make_event(10**7, 999, "2025-03-20T10:01", "placed_order")
    scores = [
        predictions.predict_session_order(
            spark, write_dataset(tmp_path / name, shop_events=rows)
        )
        .where("customer_id = 999")
        .select("score")
        for name, rows in (
            ("past", [*train_events, first_event]),
            ("all", [*events, first_event, order]),
        )
    ]
    assert_rows(scores[0], collect_sorted_rows(scores[1]), tolerance=1e-6)


def test_return_scores_cover_customers_seen_before_cutoff(
    spark, data_dir, shop_data, tmp_path
):
    rows = collect_sorted_rows(
        predictions.predict_customer_return(spark, data_dir, str(tmp_path))
    )
    horizon_end = CUTOFF + timedelta(days=14)
    assert [row[:2] for row in rows] == sorted(
        (customer, any(CUTOFF <= row["timestamp"] < horizon_end for row in timeline))
        for customer, timeline in brute_force.load_customer_timelines(data_dir).items()
        if timeline[0]["timestamp"] < CUTOFF
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    if data_dir == shop_data:
        auc = area_under_roc([row[1:] for row in rows])
        assert auc > 0.65
        metrics = read_output_table(spark, tmp_path, "return_model_quality").first()
        assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


def test_return_scores_ignore_events_at_or_after_cutoff(spark, odd_data, tmp_path):
    events = read_table(odd_data, "shop_events")
    train_events = [
        row for row in events if row["timestamp"] and row["timestamp"] < CUTOFF
    ]
    with_future, without_future = (
        predictions.predict_customer_return(spark, data_dir).drop("returned")
        for data_dir in (odd_data, write_dataset(tmp_path, shop_events=train_events))
    )
    assert_rows(with_future, collect_sorted_rows(without_future), tolerance=1e-6)


@pytest.mark.parametrize("dataset", ["shop_data", "odd_data"])
def test_segments_have_low_within_cluster_variance(spark, request, dataset, tmp_path):
    data_dir = request.getfixturevalue(dataset)
    rows = collect_sorted_rows(
        predictions.segment_sessions(spark, data_dir, str(tmp_path))
    )
    assert [row[:6] for row in rows] == sorted(
        (
            customer,
            session_id,
            len(session),
            brute_force.duration_minutes(session),
            type_counts["search"],
            cart_adds,
        )
        for customer, sessions in brute_force.sessions_by_customer(data_dir).items()
        for session_id, session in enumerate(sessions, 1)
        for type_counts in [Counter(row["event_type"] for row in session)]
        for cart_adds in [type_counts["add_product_to_cart"]]
    )

    log_features = np.log1p([row[2:6] for row in rows])
    segments = np.array([row[6] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()
    segment_sizes = collect_sorted_rows(
        read_output_table(spark, tmp_path, "segments"), "segment", "sessions"
    )
    assert dict(segment_sizes) == Counter(segments.tolist())


@pytest.mark.parametrize("kinds", [0, 1, 2, 4])
def test_few_distinct_feature_vectors_get_separate_segments(spark, tmp_path, kinds):
    session_sizes = [*[1] * 3000, *range(1, kinds + 1)] if kinds else []
    events = [
        make_event(n, n, "10:00")
        for n, size in enumerate(session_sizes)
        for _ in range(size)
    ]
    result = predictions.segment_sessions(
        spark, write_dataset(tmp_path, shop_events=events)
    )
    assert set(collect_sorted_rows(result, "events", "segment")) == {
        (n + 1, n) for n in range(kinds)
    }


def products_by_customer(data_dir):
    train_products = defaultdict(set)
    test_products = defaultdict(set)
    for customer, timeline in brute_force.load_customer_timelines(data_dir).items():
        for row in timeline:
            if row["product"] is not None:
                (train_products if row["timestamp"] < CUTOFF else test_products)[
                    customer
                ].add(row["product"])
    return train_products, test_products


def recommendations_by_customer(df):
    recommendations = defaultdict(list)
    for customer, *recommendation in collect_sorted_rows(df):
        recommendations[customer].append(recommendation)
    return recommendations


def test_recommends_top_ten_unseen_products_by_descending_score(spark, data_dir):
    train_products, _ = products_by_customer(data_dir)
    catalogue = set().union(*train_products.values())
    recommendations = recommendations_by_customer(
        predictions.recommend_products(spark, data_dir)
    )
    assert set(recommendations) == {
        customer for customer, seen in train_products.items() if seen != catalogue
    }
    for customer, rows in recommendations.items():
        ranks, products, scores = map(list, zip(*rows, strict=True))
        unseen = catalogue - train_products[customer]
        assert ranks == list(range(1, min(10, len(unseen)) + 1))
        assert len(set(products) & unseen) == len(ranks)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_recommendations_outperform_popularity_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    train_products, test_products = products_by_customer(data_dir)
    popularity = Counter(
        sorted(product for seen in train_products.values() for product in seen)
    ).most_common()
    baseline_hits = sum(
        not test_products[customer].isdisjoint(
            [p for p, _ in popularity[: len(seen) + 10] if p not in seen][:10]
        )
        for customer, seen in train_products.items()
    )
    recommendations = recommendations_by_customer(
        predictions.recommend_products(spark, data_dir, str(tmp_path))
    )
    hits = sum(
        any(p in test_products[customer] for _, p, _ in rows)
        for customer, rows in recommendations.items()
    )
    assert hits > 1.2 * baseline_hits
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path, "recommendation_hits")
    ) == [(hits, baseline_hits)]
