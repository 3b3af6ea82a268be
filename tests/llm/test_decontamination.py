from collections import defaultdict
from hashlib import sha256
from random import Random

from footfall.llm.decontamination import drop_contaminated, find_contamination
from footfall.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    prose,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_rows, read_table, collect_sorted_rows


def brute_force_contamination(data_dir):
    def tokenize(row):
        return tuple(
            split_words(ascii_lower(row["text"]), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        )

    ngram_index = defaultdict(set)
    for item in read_table(data_dir, "benchmark"):
        words = tokenize(item)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item["item_id"])
    ngram_sizes = set(map(len, ngram_index))
    for doc in read_table(data_dir, "documents"):
        words = tokenize(doc)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        yield doc["doc_id"], len(words), len(hit_positions), len(
            item_ids
        ), digest, bool(hit_positions)


def test_benchmark_overlap_matches_brute_force(spark, corpus_data):
    expected = list(brute_force_contamination(corpus_data))
    assert any(contaminated for *_, contaminated in expected)
    assert_rows(benchmark_overlap(spark, corpus_data), expected)


def test_short_duplicate_and_overlapping_items_with_saturated_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("footfall.llm.decontamination._MAX_FILTER_BITS", 512)
    rng = Random(8)

    def make_repetitive_text(n_words):
        return " ".join(rng.choices(["a", "B,"], k=n_words))

    question = prose(1, 30)
    items = [
        *enumerate(map(make_repetitive_text, (5, 9, 10, 11, 25, 25)), 7),
        (20, question),
        (100, question),
    ]
    items += [
        (20, question),
        (None, "one"),
        (30, "ünïcödé Ünïcödé"),
        (31, None),
        (32, " ?! "),
    ]
    texts = [
        *(make_repetitive_text(n) for n in range(70)),
        *EDGE_CASE_TEXTS,
        "ünïcödé_Ünïcödé",
    ]
    texts += [" ".join(question.split()[:n]) for n in (9, 10)]
    texts += [f"{prose(2, 50_000)} {question.upper()}"]
    docs = [*enumerate(texts), (5, question), (None, question), (None, question)]
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    assert_rows(benchmark_overlap(spark, data_dir), brute_force_contamination(data_dir))


def test_lower_containment_threshold_allows_word_substitutions(spark):
    benchmark_df = table(spark, [(1, "a b c d e f g h i j")], "benchmark")
    texts = ["x a b c d X f g h i j x", "a b X d e f g X i j", "b c d e f g h i j"]
    result_df = find_contamination(
        table(spark, enumerate(texts)), benchmark_df, min_percent=60
    )
    assert collect_sorted_rows(result_df, "doc_id", "hit_words") == [
        (0, list(range(1, 11))),
        (1, []),
        (2, []),
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = table(spark, [(1, "the answer"), (1, "no answer"), (2, None), (2, None)])
    docs_df = with_conflicting_columns(docs_df, "text_hash words hit_words scan")
    clean_df = drop_contaminated(
        docs_df, table(spark, [(1, "The answer!")], "benchmark")
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.where("NOT text <=> 'the answer'")
    )


def test_empty_benchmark_or_corpus_has_no_contamination(spark, tmp_path, no_corpus):
    data_dir = write_corpus(tmp_path, documents=[(1, "two words")])
    assert_rows(
        benchmark_overlap(spark, data_dir), [(1, 2, 0, 0, sha256().hexdigest(), False)]
    )
    assert benchmark_overlap(spark, no_corpus).collect() == []


def test_ngram_shared_by_thousands_of_items_reports_all_item_ids(spark):
    instruction = prose(1, 10)
    benchmark_df = table(
        spark,
        [(item_id, f"{instruction} q{item_id}") for item_id in range(3000)],
        "benchmark",
    )
    row = find_contamination(
        table(spark, [(1, f"so {instruction} then")]), benchmark_df
    ).first()
    assert (row.hit_words, row.item_ids) == (list(range(1, 11)), list(range(3000)))
