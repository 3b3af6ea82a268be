"""Test the graph jobs against in-memory reference solutions."""

from collections import Counter, defaultdict
from itertools import pairwise, takewhile
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators import propagation
from footfall.operators.graphs import breadth_first_search, connected_components
from footfall.operators.pages import count_page_transitions
from footfall.operators.propagation import propagate
from footfall.operators.timeline import count_steps
from footfall.plans import navigation, referrers
from footfall.sources.dataset import read_shop_events
from footfall.sources.literals import create_single_column_df, create_literal_df
from tests import brute_force
from tests.support import (
    assert_rows,
    make_event,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    count_rows_read,
    write_dataset,
)

START = object()
SUCCESS = object()
FAILURE = object()


def build_transition_matrix(transitions, nodes):
    """Return the transition probabilities between nodes, with SUCCESS as the last column."""
    node_index = {node: n for n, node in enumerate([*nodes, SUCCESS])}
    outgoing_counts = Counter(source for source, _ in transitions)
    matrix = np.zeros((len(nodes), len(nodes) + 1))
    for source, target in transitions:
        if source in node_index and target in node_index:
            matrix[node_index[source], node_index[target]] += (
                1 / outgoing_counts[source]
            )
    return matrix


def compute_success_probabilities(transitions, nodes):
    matrix = build_transition_matrix(transitions, nodes)
    probabilities = np.linalg.solve(np.eye(len(nodes)) - matrix[:, :-1], matrix[:, -1])
    return dict(zip(nodes, probabilities.tolist(), strict=True))


def test_page_importance_matches_stationary_distribution(spark, data_dir):
    visits = list(map(brute_force.viewed_pages, brute_force.all_sessions(data_dir)))
    pages = sorted({page for visit in visits for page in visit})
    edges = [(a, b) for visit in visits for a, b in pairwise(visit) if a != b]
    damped = 0.85 * build_transition_matrix(edges, pages)[:, :-1]
    matrix = damped + (1 - damped.sum(axis=1, keepdims=True)) / len(pages)
    stationary = np.linalg.solve(np.eye(len(pages)) - matrix.T + 1, np.ones(len(pages)))
    expected = zip(pages, stationary.tolist(), strict=True)
    assert_rows(navigation.page_importance(spark, data_dir), expected)


def test_order_probabilities_match_direct_solution(spark, data_dir):
    transitions = []
    for session in brute_force.all_sessions(data_dir, distinct=True):
        before_order = list(
            takewhile(lambda row: not brute_force.is_order(row), session)
        )
        outcome = FAILURE if before_order == session else SUCCESS
        transitions += pairwise([*brute_force.viewed_pages(before_order), outcome])
    views = Counter(page for page, _ in transitions)
    expected = [
        (page, views[page], p)
        for page, p in compute_success_probabilities(transitions, list(views)).items()
    ]
    assert_rows(navigation.order_probability_by_page(spark, data_dir), expected)


def brute_force_removal_effects(data_dir):
    transitions = []
    for sessions in brute_force.sessions_by_customer(data_dir).values():
        has_order = [any(map(brute_force.is_order, session)) for session in sessions]
        path = sessions[: has_order.index(True) + 1] if any(has_order) else sessions
        outcome = SUCCESS if any(has_order) else FAILURE
        transitions += pairwise([START, *map(brute_force.host, path), outcome])
    touches = Counter(host for host, _ in transitions if host is not START)

    def compute_conversion(removed_host=None):
        return compute_success_probabilities(
            transitions, [START, *(set(touches) - {removed_host})]
        )[START]

    return [
        (host, n, 1 - compute_conversion(host) / compute_conversion())
        for host, n in touches.items()
    ]


def test_removal_effects_match_brute_force(spark, data_dir):
    expected = brute_force_removal_effects(data_dir)
    assert_rows(
        referrers.referrer_removal_effect(spark, data_dir), expected, tolerance=1e-8
    )


def test_long_tail_hosts_need_no_extra_solves(spark, tmp_path, monkeypatch):
    def propagate_spy(edges, seeds):
        recorded_seeds.extend(seeds.collect())
        return propagate(edges, seeds)

    recorded_seeds, events = [], []
    monkeypatch.setattr("footfall.operators.referrers.propagate", propagate_spy)
    for customer in range(200):
        path = ["big", f"rare{customer}", f"rare{customer}", "large"][customer % 3 :]
        for hour, host in enumerate(path, 10):
            event_type = (
                "placed_order" if host == "large" and customer % 2 else "page_view"
            )
            events.append(
                make_event(
                    len(events),
                    customer,
                    f"{hour}:00",
                    event_type,
                    referrer=f"a://{host}",
                )
            )
    data_dir = write_dataset(tmp_path, shop_events=events)
    expected = brute_force_removal_effects(data_dir)
    assert_rows(
        referrers.referrer_removal_effect(spark, data_dir), expected, tolerance=1e-8
    )
    assert len(recorded_seeds) == 4


def test_non_converting_host_has_no_removal_effect(spark, tmp_path, monkeypatch):
    page_view = make_event(1, 1, "10:00", referrer="https://idle.example")
    order = make_event(2, 2, "10:00", "placed_order")
    without_buyer = write_dataset(tmp_path / "without", shop_events=[page_view])
    with_buyer = write_dataset(tmp_path / "with", shop_events=[page_view, order])
    job = referrers.referrer_removal_effect
    assert_rows(job(spark, without_buyer), [("idle.example", 1, None)])
    monkeypatch.setattr("footfall.operators.referrers.HOSTS_PER_SOLVE", 2)
    assert_rows(job(spark, with_buyer), [("idle.example", 1, 0.0), ("(none)", 1, 1.0)])


def test_order_probability_converges_on_heavily_repeated_cycle(spark, tmp_path):
    cycle_events = [make_event(n, 1, "10:00", page="ab"[n % 2]) for n in range(60_000)]
    events = [
        *cycle_events,
        make_event(60_000, 1, "10:01", "placed_order"),
        make_event(-1, 2, "10:00", page="c"),
    ]
    data_dir = write_dataset(tmp_path, shop_events=events)
    result = navigation.order_probability_by_page(spark, data_dir)
    assert_rows(result, [("a", 30_000, 1.0), ("b", 30_000, 1.0), ("c", 1, 0.0)])


def test_page_depths_are_shortest_paths(spark, data_dir):
    visits = list(
        filter(None, map(brute_force.viewed_pages, brute_force.all_sessions(data_dir)))
    )
    edges = {edge for visit in visits for edge in pairwise(visit)}
    entry_counts = Counter(sorted(visit[0] for visit in visits))
    visited = {root: (0, None) for root, _ in entry_counts.most_common(1)}
    frontier = set(visited)
    while frontier:
        parents = defaultdict(list)
        for source, target in edges:
            if source in frontier and target not in visited:
                parents[target].append(source)
        visited |= {
            page: (visited[sources[0]][0] + 1, min(sources))
            for page, sources in parents.items()
        }
        frontier = set(parents)
    expected = {
        (page, *visited.get(page, (None, None))) for visit in visits for page in visit
    }
    assert_rows(navigation.page_depth_from_entry(spark, data_dir), expected)


def test_breadth_first_search_traverses_long_chain(spark):
    edges = create_literal_df(
        spark, [*pairwise(range(20)), (19, 0), (30, 0)], "source int, target int"
    )
    visited = breadth_first_search(
        edges, create_single_column_df(spark, [0], "node int")
    )
    assert collect_sorted_rows(visited) == [
        (0, 0, None),
        *((n, n, n - 1) for n in range(1, 20)),
    ]


def test_connected_components_span_long_chains_and_hubs(spark):
    chain = Random(6).sample(range(1000, 1300), 300)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(-5, 200)), (700, 700)]
    components = connected_components(
        create_literal_df(spark, edges, "source bigint, target bigint")
    )
    expected = dict.fromkeys(range(1001, 1300), 1000) | dict.fromkeys(
        [*range(-4, 200), 500], -5
    )
    assert dict(collect_sorted_rows(components)) == expected


@pytest.mark.parametrize("links_per_lane", [1, 100], ids=["hubs in lanes", "no hubs"])
def test_propagate_solves_each_linear_system(spark, monkeypatch, links_per_lane):
    monkeypatch.setattr("footfall.operators.propagation.LINKS_PER_LANE", links_per_lane)
    edges = [("a", "b", 0.25), ("b", "a", 0.125), ("b", "c", 0.5)]
    edges += [("c", "c", 0.999), ("unreached", "a", 1.0)]
    seeds = [("p", "a", 1.0), ("p", "c", 2.0), ("p", "alone", 3.0), ("q", "b", 1.0)]
    values = propagate(
        create_literal_df(spark, edges, "source string, target string, weight double"),
        create_literal_df(spark, seeds, "problem string, node string, value double"),
    )
    expected = [("p", "a", 32 / 31), ("p", "b", 8 / 31), ("p", "c", 66_000 / 31)]
    expected += [("q", "a", 4 / 31), ("q", "b", 32 / 31), ("q", "c", 16_000 / 31)]
    assert_rows(values, [*expected, ("p", "alone", 3.0)])


def test_propagate_solves_nearly_singular_cycle(spark):
    exit_probability = 2**-20
    edges = [*((n, n + 1, 1.0) for n in range(6)), (6, 0, 1 - exit_probability)]
    values = propagate(
        create_literal_df(spark, edges, "source int, target int, weight double"),
        create_literal_df(
            spark, [("ring", 0, 1.0)], "problem string, node int, value double"
        ),
        wanted=F.col("node") > 4,
    )
    assert_rows(
        values, [("ring", 5, 1 / exit_probability), ("ring", 6, 1 / exit_probability)]
    )


@pytest.fixture
def basis_sizes(monkeypatch):
    """Cap the solver's basis at five vectors and record its size on each iteration."""
    sizes = []
    original_with_image = propagation._with_image

    def with_image_spy(state, size, edges):
        sizes.append(size)
        return original_with_image(state, size, edges)

    monkeypatch.setattr(propagation, "MAX_BASIS", 5)
    monkeypatch.setattr(propagation, "_with_image", with_image_spy)
    return sizes


def assert_solved(spark, weights, seeds):
    edges = [(int(a), int(b), weights[a, b].item()) for a, b in np.argwhere(weights)]
    values = propagate(
        create_literal_df(spark, edges, "source int, target int, weight double"),
        create_literal_df(
            spark, [(n, n, 1.0) for n in seeds], "problem int, node int, value double"
        ),
    )
    actual = np.zeros_like(weights)
    for problem, node, value in values.collect():
        actual[problem, node] += value
    expected = np.linalg.inv(np.eye(len(weights)) - weights)
    assert actual[seeds] == pytest.approx(expected[seeds], rel=1e-9, abs=1e-11)


def test_long_chain_converges_in_few_iterations(spark, basis_sizes):
    weights = 0.999 * np.eye(1001, k=1)
    weights[500:600] = (0.5 * np.eye(1001, k=1) + 0.3 * np.eye(1001, k=-1))[500:600]
    weights[range(500, 600), range(500, 600)] = weights[1000, 0] = 0.2
    assert_solved(spark, weights, seeds=[0, 700])
    assert max(basis_sizes) <= 5 and len(basis_sizes) <= 25


def test_graph_without_chains_converges_with_restarts(spark, basis_sizes):
    weights = sum(np.roll(np.eye(40), offset, axis=1) for offset in (1, 2, 3)) * 0.2
    assert_solved(spark, weights, seeds=[0])
    assert max(basis_sizes) == 5 and basis_sizes.count(1) > 2


@pytest.mark.parametrize("events_per_slice", [1, 50_000], ids=["sliced", "whole cells"])
def test_transitions_span_time_buckets_and_end_at_timeout_or_stop(
    spark, monkeypatch, events_per_slice
):
    monkeypatch.setattr(
        "footfall.operators.timeline.EVENTS_PER_SLICE", events_per_slice
    )
    views = [
        ("10:00", "a"),
        ("10:00", "b"),
        ("10:08", None),
        ("10:16", "a"),
        ("10:17", "stop"),
    ]
    views += [
        ("10:18", "c"),
        ("10:25", "c"),
        ("10:26", "d"),
        ("10:35", "a"),
        ("10:36", "b"),
    ]
    events = create_df(
        spark, [make_event(n, 1, time, page=p) for n, (time, p) in enumerate(views)] * 2
    )
    transitions = count_steps(events, F.col("page"), until=F.col("page") == "stop")
    assert_rows(
        transitions, [(None, "a", 2), ("a", "b", 2), ("b", "a", 1), ("a", "stop", 1)]
    )


def test_propagation_step_on_small_graph_avoids_shuffle(spark):
    edges = create_literal_df(
        spark, [(0, 1, 0.5), (1, 0, 0.5)], "source int, target int, weight double"
    )
    seeds = create_literal_df(
        spark, [(0, 0, 1.0)], "problem int, node int, value double"
    )
    with propagation._partition_edges(edges, seeds) as (edges, seeds):
        result = propagation._sum_values(propagation._propagate_values(seeds, edges))
        assert collect_sorted_rows(result) == [(0, 1, 1, 0.5)]
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(result)


def test_propagate_falls_back_to_shuffle_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(propagation, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(propagation, "LINKS_PER_LANE", 1)
    monkeypatch.setattr(propagation, "LINKS_PER_TASK", 2)
    assert_solved(
        spark, np.array([[0, 0.5, 0.25], [0.125, 0, 0.5], [0, 0, 0.9]]), seeds=[0, 1]
    )


def test_page_transitions_scan_events_at_most_twice(spark, tmp_path):
    views = [make_event(n, 1, "10:00", page="ab"[n % 2]) for n in range(1000)]
    events = read_shop_events(spark, write_dataset(tmp_path, shop_events=views))
    transitions = []
    assert (
        count_rows_read(
            spark,
            lambda: transitions.extend(
                collect_sorted_rows(count_page_transitions(events))
            ),
        )
        < 2100
    )
    assert transitions == [
        ("a", "b", 500),
        ("b", "a", 499),
        ("b", None, 1),
        (None, "a", 1),
    ]
