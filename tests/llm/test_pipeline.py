import numpy as np

import corpus_pipeline
from footfall.llm.corpus import read_table
from footfall.sources.scratch import materialize
from tests.llm.corpora import (
    make_near_duplicate,
    junk,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_each_stage_filters_expected_documents_and_remainder_is_packed(
    spark, tmp_path, encode
):
    clean_texts = {id: prose(id, 150) for id in range(60)}
    question = prose(900, 25)
    dropped_by_stage = [
        {100 + n: junk(n, 150) for n in range(45)} | {150: None, 151: ""},
        {200: prose(200, 19), 201: " ".join([prose(201, 50)] * 3)},
        {300: clean_texts[1], 301: make_near_duplicate(clean_texts[2], 1, 2)},
        {400: f"{prose(400, 150)} {question}"},
    ]
    texts = clean_texts | {
        id: text for group in dropped_by_stage for id, text in group.items()
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[(id, texts[id], "en", ["a", None][id % 2]) for id in [*texts, 3]],
        labels=[(id, int(id in clean_texts)) for id in [*range(40), *range(100, 140)]],
        benchmark=[(1, question)],
    )

    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score kept row text_hash ids"
    )
    columns, remaining_ids = docs.columns, set(texts)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped in zip(filters, dropped_by_stage, strict=True):
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids -= set(dropped)
        assert docs.columns == columns
        assert set(collect_sorted_rows(docs, "doc_id", "score")) == {
            (id, "mine") for id in remaining_ids
        }, name

    tokens = {}
    for id, _, ids in collect_sorted_rows(
        pack(spark, docs, data_dir), "doc_id", "start", "ids"
    ):
        tokens.setdefault(id, []).extend(np.frombuffer(ids, "<u4"))
    assert tokens == {id: [*encode(text), 1] for id, text in clean_texts.items()}


def test_end_to_end_run_packs_long_texts_and_rows_with_null_ids(
    spark, tmp_path, encode
):
    question = prose(900, 25)
    null_id_text = prose(500, 150)
    clean_texts = {id: prose(id, 150) for id in range(40)} | {
        99: prose(99, 60_000),
        None: null_id_text,
    }
    rejected_docs = [(100 + n, junk(n, 150)) for n in range(30)]
    rejected_docs += [
        (None, null_id_text),
        (None, None),
        (None, f"{prose(501, 150)} {question}"),
    ] * 2
    rejected_docs += [
        (200, make_near_duplicate(clean_texts[99], 1, 50)),
        (201, f"{prose(201, 60_000)} {question}"),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*clean_texts.items(), *rejected_docs],
        labels=[(id, int(id in clean_texts)) for id in [*range(30), *range(100, 130)]],
        benchmark=[(1, question)],
    )
    tokens = {}
    for id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    ):
        tokens.setdefault(id, []).extend(np.frombuffer(ids, "<u4"))
    assert tokens == {id: [*encode(text), 1] for id, text in clean_texts.items()}


def test_classifier_keeps_all_documents_when_labels_are_empty(spark, no_corpus):
    docs = table(spark, [(1, prose(1, 50)), (2, None)])
    assert collect_sorted_rows(
        corpus_pipeline.keep_well_rated(spark, docs, no_corpus)
    ) == collect_sorted_rows(docs)


def test_empty_corpus_returns_no_rows(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).collect() == []
