from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from footfall.llm import jaccard_join
from footfall.llm.divide_skip import InvertedIndex, merge_skip
from footfall.llm.jaccard_join import (
    drop_near_duplicates,
    group_documents,
    link_documents,
)
from footfall.llm.queries import near_duplicate_groups
from footfall.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_near_duplicate,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, read_table


def brute_force_jaccard_join(texts, shingle_size, min_percent):
    """Compare all pairs and return ``(doc_id, n_shingles, component_id, n_links)`` per document."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = Counter()
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if 100 * min(len(a), len(b)) >= min_percent * max(len(a), len(b), 1):
            overlap = len(a & b)
            if 100 * overlap >= min_percent * (len(a) + len(b) - overlap):
                link_counts.update([id_a, id_b])
                merged = components[id_a] | components[id_b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    ]


def test_near_duplicate_groups_match_brute_force(spark, corpus_data):
    texts = {row["doc_id"]: row["text"] for row in read_table(corpus_data, "documents")}
    expected = [
        (*row, n_links > 0) for *row, n_links in brute_force_jaccard_join(texts, 4, 85)
    ]
    assert_rows(near_duplicate_groups(spark, corpus_data), expected)


def test_finds_all_links_with_chains_large_clusters_and_small_cells(spark):
    rng = Random(5)
    words = prose(1, 200).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 100, 7)]
    at_threshold = [" ".join(prose(2, 104).split()[:n]) for n in (104, 84)]
    below_threshold = [" ".join(prose(3, 104).split()[:n]) for n in (104, 83)]
    cluster = [
        make_near_duplicate(prose(4, 120), seed, seed % 4) for seed in range(120)
    ]
    shared_prefix = [f"{prose(5, 70)} {prose(100 + n, n)}" for n in range(30)]
    repetitive = [" ".join(rng.choices("ab", k=rng.randint(3, 70))) for _ in range(80)]
    long_texts = [
        prose(6, 30_000),
        make_near_duplicate(prose(6, 30_000), 1, 100).upper(),
    ]
    texts = [
        *chain,
        *at_threshold,
        *below_threshold,
        *cluster,
        *shared_prefix,
        *repetitive,
        *long_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [f"{prose(7, 104)} {prose(200 + n, 12 + n // 4)}" for n in range(12)]
    texts += [" ".join(prose(8, 150).split()[:n]) for n in (54, 66, 81, 101, 125, 150)]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))

    docs_df = table(spark, texts.items())
    expected = brute_force_jaccard_join(texts, 5, 80)
    linked_df = link_documents(docs_df, shingles_per_cell=4000)
    assert_rows(
        linked_df.select("doc_id", "n_shingles", "component_id", "n_links"), expected
    )
    grouped_df = group_documents(docs_df, shingles_per_cell=1000)
    assert_rows(
        grouped_df.select("doc_id", "n_shingles", "component_id", "is_linked"),
        [(*row, n_links > 0) for *row, n_links in expected],
    )


TEMPLATE = prose(4, 255)
# Each case is (text generator, whether the documents form a single connected component).
LARGE_CLUSTER_CASES = {
    "near copies": (lambda doc_id: make_near_duplicate(TEMPLATE, doc_id, 2), True),
    "template pages": (lambda doc_id: f"{TEMPLATE} {prose(10 + doc_id, 45)}", False),
    "pages of many lengths": (
        lambda doc_id: f"{TEMPLATE} {doc_id} {prose(10 + doc_id, 31 + doc_id % 40)}",
        False,
    ),
    "pages that link only through a few bare ones": (
        lambda doc_id: f"{TEMPLATE} {prose(10 + doc_id, 45 if doc_id % 50 else 5)}",
        True,
    ),
}


@pytest.mark.parametrize("crowd", LARGE_CLUSTER_CASES)
def test_tile_row_count_grows_at_most_linearly_with_cluster_size(
    spark, monkeypatch, crowd
):
    make_text, is_single_component = LARGE_CLUSTER_CASES[crowd]
    original_map_groups = jaccard_join.map_groups
    row_counts = Counter()

    def map_groups_spy(tiles_df, *args):
        row_counts[size] += (tiles_df := materialize(tiles_df)).count()
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    # These sizes produce about 50 and 100 cells, so comparing all cell pairs would search
    # each document that many times.
    for size in (1000, 2000):
        docs_df = table(spark, [(doc_id, make_text(doc_id)) for doc_id in range(size)])
        grouped_df = group_documents(docs_df, shingles_per_cell=6000).select(
            "doc_id", "component_id"
        )
        assert_rows(
            grouped_df,
            [(doc_id, 0 if is_single_component else doc_id) for doc_id in range(size)],
        )
        assert row_counts[size] <= (6 * size if is_single_component else size / 100)
    assert not is_single_component or row_counts[2000] <= 2.3 * row_counts[1000]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text, null_id_text = prose(1, 200), prose(2, 50)
    expected = [
        (3, text),
        (3, prose(3, 50)),
        (None, null_id_text),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicates = [
        (3, text),
        (4, text),
        (None, text),
        (5, make_near_duplicate(text, 1, 2)),
        (None, null_id_text),
    ]
    docs_df = with_conflicting_columns(
        table(spark, duplicates + expected), "text_hash set_id first count is_first"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_corpus_returns_no_groups(spark, no_corpus):
    assert near_duplicate_groups(spark, no_corpus).collect() == []
    assert group_documents(table(spark, [])).collect() == []


def test_merge_skip_matches_brute_force_counts():
    rng = Random(6)
    for _ in range(300):
        posting_lists = [
            sorted(rng.sample(range(25), rng.randint(1, 20))) for _ in range(7)
        ]
        threshold, counts = rng.randint(1, 8), Counter(sum(posting_lists, []))
        expected = sorted(item for item in counts.items() if item[1] >= threshold)
        assert list(merge_skip(posting_lists, threshold)) == expected


def test_inverted_index_returns_exactly_the_sets_meeting_min_overlap():
    rng = np.random.default_rng(7)
    for n_sets in (1, 5, 60):
        probabilities = rng.choice([0.02, 0.4, 0.95], 150)
        sets = [
            np.flatnonzero(rng.random(150) < probabilities) for _ in range(n_sets + 40)
        ]
        index = InvertedIndex(sets[:n_sets])
        for query in sets:
            overlaps = np.array(
                [len(np.intersect1d(query, candidate)) for candidate in sets[:n_sets]]
            )
            min_overlaps = overlaps + rng.integers(-2, 3, n_sets)
            start = rng.integers(n_sets)
            expected = start + np.flatnonzero((overlaps >= min_overlaps)[start:])
            assert (
                index.search(query, min_overlaps, start).tolist() == expected.tolist()
            )
