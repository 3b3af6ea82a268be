from collections import defaultdict
from random import Random

import duckdb
import pytest

from footfall.llm import substring_dedup
from footfall.llm.queries import DEDUPLICATED_PASSAGES_SQL, deduplicated_passages
from footfall.llm.substring_dedup import find_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, collect_sorted_rows


def find_duplicate_word_positions(docs, min_words):
    """Return each row's word positions covered by an n-gram also found in a lower-ID document."""
    ngrams_by_doc, min_ids = [], {}
    for id, text in docs:
        words = split_words(text) if id is not None else []
        starts = range(len(words) - min_words + 1)
        ngrams_by_doc.append(
            [" ".join(words[start : start + min_words]) for start in starts]
        )
        min_ids |= {
            ngram: min(id, min_ids.get(ngram, id)) for ngram in ngrams_by_doc[-1]
        }
    return [
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if min_ids[ngram] < id
            for k in range(min_words)
        }
        for (id, _), ngrams in zip(docs, ngrams_by_doc)
    ]


def test_deduplication_matches_reference_sql(spark, corpus_data):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_data}/documents.parquet'")
        expected = conn.execute(DEDUPLICATED_PASSAGES_SQL).fetchall()
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows(deduplicated_passages(spark, corpus_data), expected)


@pytest.mark.parametrize("min_words", [1, 9, 14])
def test_duplicate_spans_match_source_and_cover_all_duplicate_ngrams(spark, min_words):
    rng = Random(min_words)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(150)]
    texts += ["a " * 30, "a " * 1000, "a b " * 700, "b a " * 900]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    words = {id: text.split() for id, text in docs}
    covered = defaultdict(set)
    for row in find_repeats(
        table(spark, docs), min_words, words_per_parcel=700
    ).collect():
        passage = words[row.doc_id][row.start :][: row.n_words]
        assert passage == words[row.source_id][row.source_start :][: row.n_words]
        assert row.source_id < row.doc_id and len(passage) == row.n_words >= min_words
        covered[row.doc_id].update(range(row.start, row.start + row.n_words))
    assert [covered[id] for id, _ in docs] == find_duplicate_word_positions(
        docs, min_words
    )


def test_removes_50_word_duplicates_at_any_offset_and_handles_edge_cases(spark):
    docs = []
    for offset in range(26):
        at_threshold = prose(offset, 50)
        below_threshold = prose(100 + offset, 49)
        docs.append(
            (
                offset,
                f"{prose(200 + offset, offset)} {at_threshold} x {below_threshold}",
            )
        )
        docs.append(
            (
                100 + offset,
                f"{below_threshold} {prose(300 + offset, 7)}\n{at_threshold}",
            )
        )
    # The first document containing the block is not the source of the duplicate span.
    prefix, suffix = prose(400, 30), prose(401, 20)
    docs += [(200, f"{prefix} {prose(402, 40)}"), (201, f"{prefix} {suffix}")]
    docs += [(202, f"y {prefix} {suffix}")]
    long_text = prose(500, 60_000)
    null_id_text = prose(501, 80)
    docs += [
        (300, long_text),
        (301, make_near_duplicate(long_text, 1, 400)),
        (302, long_text.upper()),
        (303, long_text),
    ]
    docs += [
        (None, null_id_text),
        (400, null_id_text),
        (None, null_id_text),
        (400, f"{null_id_text} z"),
    ]
    docs += [*docs[:4] * 3, *enumerate(EDGE_CASE_TEXTS * 2, 500)]

    input_df = with_conflicting_columns(
        table(spark, docs), "spans start row text_hash n_removed parcel"
    )
    result = remove_repeats(input_df, words_per_parcel=20_000)
    assert set(result.columns) == set(input_df.columns)
    actual = [
        (row.doc_id, row.n_removed, split_words(row.text), row.row)
        for row in result.collect()
    ]
    expected = [
        (
            id,
            len(removed),
            [word for n, word in enumerate(split_words(text)) if n not in removed],
            "mine",
        )
        for (id, text), removed in zip(docs, find_duplicate_word_positions(docs, 50))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_removes_maximal_span_and_preserves_surrounding_whitespace(spark):
    passage = prose(1, 1234)
    docs = table(
        spark, [(1, f"a b c {passage} d"), (2, f" \te\n\n{passage}  f\r\n"), (3, None)]
    )
    assert collect_sorted_rows(find_repeats(docs).drop("text_hash")) == [
        (2, 1, 1234, 1, 3)
    ]
    deduplicated_df = remove_repeats(docs).where("doc_id > 1")
    assert collect_sorted_rows(deduplicated_df, "text", "n_removed") == [
        (" \te\n\nf\r\n", 1234),
        (None, 0),
    ]


def test_passage_shared_by_all_documents_yields_one_candidate_pair_per_duplicate(
    spark, monkeypatch
):
    pair_counts, lookup = [], substring_dedup.lookup

    def lookup_spy(df, *args):
        if "source_places" in df.columns:
            pair_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr(substring_dedup, "lookup", lookup_spy)
    passage = prose(0, 70)
    docs = [(n, f"{prose(n, n % 40)} {n} {passage} end{n}") for n in range(1, 2001)]
    repeats = find_repeats(table(spark, docs), words_per_parcel=10_000)
    assert collect_sorted_rows(repeats.groupBy("source_id", "n_words").count()) == [
        (1, 70, 1999)
    ]
    assert pair_counts == [1999]


def test_empty_corpus_returns_no_rows(spark, no_corpus):
    assert deduplicated_passages(spark, no_corpus).collect() == []
