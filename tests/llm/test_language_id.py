from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest

from footfall.llm.language_id import BUCKETS, train_language_model, with_languages
from footfall.llm.queries import document_languages
from footfall.llm.words import mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import read_table, collect_sorted_rows

ALPHABETS = {"aa": "aeibcd", "bb": "ouklmn", "cc": "αεικλμ"}


def make_multilingual_text(*parts):
    return " ".join(prose(n_words, n_words, ALPHABETS[lang]) for lang, n_words in parts)


@pytest.fixture(scope="module")
def model(spark):
    docs = [(1, make_multilingual_text((lang, 3000)), lang) for lang in ALPHABETS]
    invalid_docs = [(2, None, "dd"), (3, "123", "ee"), (None, "no language", None)]
    return train_language_model(table(spark, docs + invalid_docs))


def test_predicts_language_of_held_out_documents(spark, corpus_data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(corpus_data, "documents")
    }
    rows = document_languages(spark, corpus_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_estimates_language_proportions_and_ignores_loanwords(spark, model):
    texts = [
        make_multilingual_text(("aa", 240), ("bb", 560)),
        make_multilingual_text(("cc", 400), ("aa", 160), ("bb", 240)),
        make_multilingual_text(("aa", 400), ("bb", 2), ("aa", 300)),
        make_multilingual_text(("aa", 50_000), ("cc", 150_000)),
    ]
    rows = (
        with_languages(table(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [(lang, round(proportion, 2)) for lang, proportion in row.languages]
        for row in rows
    ] == [
        [("bb", 0.7), ("aa", 0.3)],
        [("cc", 0.5), ("bb", 0.3), ("aa", 0.2)],
        [("aa", 1.0)],
        [("cc", 0.75), ("aa", 0.25)],
    ]
    assert [row.lang_pred for row in rows] == ["bb", "cc", "aa", "cc"]
    assert [round(row.score, 2) for row in rows] == [0.7, 0.5, 1.0, 0.75]


def hash_to_buckets(words):
    padded = [f" {word.lower()} ".encode() for word in words]
    ngrams = [
        token[i : i + n]
        for token in padded
        for i in range(len(token) - 1)
        for n in (2, 3, 4)
    ]
    values = np.array([int.from_bytes(ngram, "little") for ngram in ngrams], np.uint64)
    return (mix64(values) % BUCKETS).astype(int)


def brute_force_language_mixture(text, log_probs_by_lang):
    """Fit every language subset by expectation-maximisation; return the best fit's proportions."""
    words = split_words(text, "[a-zA-Z]+")
    segments = [
        hash_to_buckets(words[start : start + 8]) for start in range(0, len(words), 8)
    ]
    log_likelihoods = np.array(
        [
            [log_probs[segment].sum() for segment in segments]
            for log_probs in log_probs_by_lang.values()
        ]
    )
    relative_likelihoods = dict(
        zip(
            log_probs_by_lang,
            np.exp(((log_likelihoods - log_likelihoods.max(axis=0)) / 9).clip(min=-40)),
        )
    )
    fits = []
    for langs in (
        subset
        for n in range(len(log_probs_by_lang))
        for subset in combinations(log_probs_by_lang, n + 1)
    ):
        likelihoods = np.array([relative_likelihoods[lang] for lang in langs])
        proportions = np.full(len(langs), 1 / len(langs))
        for _ in range(300):
            proportions = proportions * (
                likelihoods / (proportions @ likelihoods)
            ).mean(axis=1)
        penalty = 10 * len(langs) * np.log1p(len(segments))
        fits.append(
            (
                np.log(proportions @ likelihoods).sum() - penalty,
                dict(zip(langs, proportions)),
            )
        )
    return max(fits, key=lambda fit: fit[0])[1]


def test_mixture_matches_brute_force_for_six_related_languages(spark, tmp_path):
    rng = Random(9)
    alphabets = dict(zip("uvwxyz", "aebcdf aebcgh aiklmn oukmpr oustvw eiostz".split()))
    train_docs = [
        (None, prose(1, 4000, alphabet), lang) for lang, alphabet in alphabets.items()
    ]
    log_probs_by_lang = {}
    for _, text, lang in train_docs:
        counts = np.bincount(
            hash_to_buckets(split_words(text, "[a-zA-Z]+")), minlength=BUCKETS
        )
        log_probs_by_lang[lang] = np.log(0.99 * counts / counts.sum() + 0.01 / BUCKETS)

    texts = []
    for i in range(36):
        sizes = [160] if i < 6 else [3, 9, 14, 25, 60, 300]
        sampled_alphabets = rng.sample(list(alphabets.values()), i % 6 + 1)
        texts.append(
            " ".join(
                prose(2 + i, rng.choice(sizes), alphabet)
                for alphabet in sampled_alphabets
            )
        )
    data_dir = write_corpus(tmp_path, documents=[*train_docs, *enumerate(texts)])
    rows = document_languages(spark, data_dir).dropna().orderBy("doc_id").collect()
    assert [len(row.languages) for row in rows[:6]] == [1, 2, 3, 4, 5, 6]
    for row, text in zip(rows, texts, strict=True):
        assert dict(row.languages) == pytest.approx(
            brute_force_language_mixture(text, log_probs_by_lang), abs=1e-4
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == tuple(ALPHABETS)
    texts = [*EDGE_CASE_TEXTS, "🎁 — ½"] * 2
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "score languages n"
    )
    rows = with_languages(docs_df, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred != "und")
            == (row.score > 0)
            == bool(row.languages)
            == has_letter
        )
        assert row.score <= 1 and row.n == "mine"


def test_breaks_ties_alphabetically_and_excludes_held_out_labels_from_training(
    spark, tmp_path
):
    held_out_id = next(
        doc_id for doc_id in range(99) if crc32(str(doc_id).encode()) % 4 == 2
    )
    docs = [
        (None, "same words", "zz"),
        (None, "same words", "yy"),
        (held_out_id, "other", "aa"),
    ]
    result_df = document_languages(spark, write_corpus(tmp_path, documents=docs))
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("yy", 0.5)] * 3


def test_language_is_undetermined_without_training_data(spark, no_corpus, tmp_path):
    assert document_languages(spark, no_corpus).collect() == []
    result_df = document_languages(
        spark, write_corpus(tmp_path, documents=[(1, "words")])
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]
