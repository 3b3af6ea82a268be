"""Crowded cells, long sessions and large baskets take other routes than ordinary ones.

The limits that choose the route are lowered here, and the results must not change.
"""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from footfall import plans
from footfall.operators import baskets
from footfall.sources.literals import create_literal_df
from tests.support import assert_rows, run_sql

LOWER_LIMITS = {
    "sessions.CROWDED_CELL": 2,
    "sessions.MAX_BROADCAST_CELLS": 20,
    "timeline.EVENTS_PER_SLICE": 3,
    "timeline.COPIES_PER_PARCEL": 7,
    "timeline._MAX_CUTS": 150,
    "timeline._MAX_CUTS_PER_CELL": 10,
    "paths.USUAL_PATH_CHARACTERS": 30,
    "paths.EVENTS_PER_PIECE": 2,
    "paths._SHORT_WORD": 0,
    "baskets.SMALL_BASKET": 2,
    "baskets.PRODUCTS_PER_TILE": 2,
    "baskets.BASKETS_PER_TILE": 10,
}
JOBS = [
    "sessionize_events",
    "device_switch_sessions",
    "search_conversion",
    "event_gaps",
    "stitch_anonymous_events",
    "page_engagement",
    "cart_outcomes",
    "export_session_documents",
    "top_session_paths",
    "frequent_event_sequences",
    "products_seen_together",
    "stream_session_ids",
]


@pytest.mark.parametrize("name", JOBS)
def test_lower_limits_give_the_same_result(spark, odd_data, monkeypatch, name):
    for limit, value in LOWER_LIMITS.items():
        monkeypatch.setattr(f"footfall.operators.{limit}", value)
    job = plans.all_jobs()[name]
    _, expected = run_sql(odd_data, plans.get_reference_sql(job))
    assert expected
    assert_rows(job(spark, odd_data), expected)


@pytest.mark.parametrize(
    "baskets_per_tile", [2, 7, 1000], ids=["sums of sums", "shards", "whole"]
)
def test_top_partners_are_exact(spark, monkeypatch, baskets_per_tile):
    monkeypatch.setattr(baskets, "SMALL_BASKET", 4)
    monkeypatch.setattr(baskets, "PRODUCTS_PER_TILE", 20)
    monkeypatch.setattr(baskets, "BASKETS_PER_TILE", baskets_per_tile)
    monkeypatch.setattr(baskets, "SHARDS_PER_SUM", 3)
    random = Random(7)
    contents = [random.sample(range(-30, 30), random.randint(5, 60)) for _ in range(15)]
    contents += [random.sample(range(40), random.randint(1, 4)) for _ in range(300)]

    shared = Counter(
        pair for products in contents for pair in permutations(products, 2)
    )
    partners = defaultdict(list)
    for (product, other), n in sorted(
        shared.items(), key=lambda item: (-item[1], item[0])
    ):
        partners[product].append((product, len(partners[product]) + 1, other, n))

    rows = [
        (basket, product)
        for basket, products in enumerate(contents)
        for product in products
    ]
    touches = create_literal_df(spark, rows, "basket int, product bigint")
    top = baskets.top_cooccurring_products(
        baskets.get_basket_items(touches, ["basket"]), ["basket"], 3
    )
    assert_rows(
        top.drop("cosine"), [row for own in partners.values() for row in own[:3]]
    )


def test_a_tile_of_many_shards_gives_only_its_best_pairs(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BASKETS_PER_TILE", 5)
    large = spark.range(20 * 100).selectExpr(
        "id div 100 AS basket", "id % 100 AS product"
    )
    wanted = create_literal_df(
        spark, [(7, 99, 1)], "product long, other_product long, shared long"
    )
    pairs = baskets._count_large_basket_pairs(large, ["basket"], 3, wanted)
    assert_rows(pairs.groupBy("shared").count(), [(20, 100 * 3 + 1)])
