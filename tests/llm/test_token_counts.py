from itertools import accumulate, product
from random import Random
from time import monotonic

import pytest
from tokenizers import Tokenizer, normalizers

from footfall.llm.queries import token_counts
from footfall.llm.token_counts import tokens_of_prefix, truncated, with_prefix_tokens
from footfall.llm.tokenizer import WordTokenizer, load_tokenizer, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, read_table

FRAGMENTS = [
    *"a e t I 7 ' . ! < | > é ß İ Σ 日 🎁 ½ 's 'll 'RE the ing <|endoftext|>".split(),
    *" \n\0\x1c\x85\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH SPACE}",
    *"\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}\N{COMBINING LONG SOLIDUS OVERLAY}",
    *[
        "  ",
        "\n\n",
        " \t ",
        "<s>",
        "\N{LOWER ONE EIGHTH BLOCK}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
    ],
]
# Covers several Unicode combining classes, decomposable and newly added marks, and class 0 signs.
COMBINING_MARKS = [
    *"\u0301\u0308\u0323\u0327\u031b\u0338\u0345\u0313\u0302\u0307\u0344\u0f73\u064e\u0651\u0e48",
    *"\u094d\u093c\u0dca\u3099\u1df9\u0489\ufe0f\u034f\u09be\u0dcf\u1161\u11a8",
]
BASE_STRINGS = [
    "",
    "'",
    "'r",
    "we'll",
    *"aeoIİJα7=!か\u1100\u09c7\u0dd9\u0928\u0958\xa0",
]


def test_prefix_token_counts_match_encoding_each_prefix(spark, any_tokenizer):
    vocabulary, encode = any_tokenizer
    rng = Random(3)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 9))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "x" * 300,
        " " * 70 + "a",
        prose(1, 80),
        *random_texts,
    ]
    docs = with_conflicting_columns(
        table(spark, enumerate(texts)), "prefix_tokens"
    ).coalesce(2)
    for row in with_prefix_tokens(docs, vocabulary).collect():
        text = row.text or ""
        assert row.prefix_tokens == [
            len(encode(text[:n])) for n in range(len(text) + 1)
        ], text


def test_prefix_token_counts_handle_combining_sequences(spark, vocabulary, encode):
    rng = Random(4)

    def make_combining_sequence():
        marks = rng.sample(COMBINING_MARKS, rng.randint(1, 5))
        return rng.choice(BASE_STRINGS) + "".join(
            rng.choices(marks, k=rng.randrange(30))
        )

    texts = [
        "".join(make_combining_sequence() for _ in range(rng.randint(1, 3)))
        for _ in range(1200)
    ]
    for row in with_prefix_tokens(table(spark, enumerate(texts)), vocabulary).collect():
        assert row.prefix_tokens[1:] == [
            len(encode(prefix)) for prefix in accumulate(row.text)
        ], row.text


def test_counts_long_combining_sequences_within_time_limit(spark, vocabulary, encode):
    mixed_marks = "".join(Random(5).choices(COMBINING_MARKS[:8], k=100_000))
    texts = [
        f"e{COMBINING_MARKS[0] * 100_000}",
        f"it'l{mixed_marks}x",
        f"x{COMBINING_MARKS[0]}{'!?' * 50_000}",
    ]
    start_time = monotonic()
    rows = with_prefix_tokens(table(spark, enumerate(texts)), vocabulary).collect()
    assert monotonic() - start_time < 60
    for row, n in product(rows, (777, 54_321, 100_001)):
        assert row.prefix_tokens[n] == len(encode(row.text[:n]))


def test_truncation_returns_longest_prefix_within_token_budget(
    spark, vocabulary, encode
):
    texts = [None, "", "unbelievable information  overload 🎁", prose(2, 30)]
    docs = with_prefix_tokens(table(spark, enumerate(texts)).coalesce(1), vocabulary)
    budgets = (0, 1, 2, 17, 1000)
    for text, prefix_token_count, *truncated_texts in docs.select(
        "text", tokens_of_prefix(10), *map(truncated, budgets)
    ).collect():
        prefixes = [None] if text is None else [text[:n] for n in range(len(text) + 1)]
        assert prefix_token_count == len(encode(prefixes[:11][-1]))
        assert truncated_texts == [
            [p for p in prefixes if len(encode(p)) <= n][-1] for n in budgets
        ]


def test_full_text_token_counts_match_reference_tokenizer(
    spark, corpus_data, tmp_path, encode
):
    texts = [row["text"] for row in read_table(corpus_data, "documents")[:200]]
    texts += [*EDGE_CASE_TEXTS * 2, "a " * 2048, "a " * 2049, prose(4, 500) * 100]
    texts += [
        fragment * 20_000 for fragment in ("a1", "İ", "e\N{COMBINING ACUTE ACCENT}")
    ]
    expected = [
        (None, len((text or "").encode()), n, n > 2048)
        for text in texts
        for n in [len(encode(text))]
    ]
    data_dir = write_corpus(tmp_path, documents=[(None, text) for text in texts])
    assert_rows(token_counts(spark, data_dir), expected)


def test_counts_tokens_in_long_texts_without_word_boundaries(spark, any_tokenizer):
    vocabulary, encode = any_tokenizer
    texts = [fragment * 20_000 for fragment in ("ab", " ", "日本語", "<|endoftext|>")]
    counts_df = with_prefix_tokens(
        table(spark, enumerate(texts)).coalesce(2), vocabulary
    )
    assert_rows(
        counts_df.select("doc_id", tokens_of_prefix(19_999)),
        [(id, len(encode(text[:19_999]))) for id, text in enumerate(texts)],
    )


def test_rejects_tokenizers_that_would_miscount_prefixes(tmp_path):
    hf_tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(hf_tokenizer)
    hf_tokenizer.normalizer = normalizers.NFKC()
    hf_tokenizer.save(f"{tmp_path}/normalising.json")
    with pytest.raises(ValueError, match="plain byte-level"):
        load_tokenizer(f"{tmp_path}/normalising.json")


def test_empty_corpus_returns_no_counts(spark, no_corpus):
    assert token_counts(spark, no_corpus).collect() == []
